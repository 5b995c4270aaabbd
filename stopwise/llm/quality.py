"""Text quality from how well two dictionaries compress a text.

One dictionary is built from good and one from bad labelled texts.  Each text
is compressed in short pieces with both.  The difference in size, as a part of
the whole, and the compression ratio, which shows noise and repetition, become
a probability by a logistic curve that is fitted on labelled texts kept out of
the dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from stopwise.llm.word_hashes import text_bytes

#: Short enough that the dictionary matters more than what the text itself repeats.
PIECE = 1024
LEVEL = 9
#: Bytes of every compressed piece that say nothing about its text.
FRAME = 6


@dataclass(frozen=True)
class Model:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def pieces(text: bytes) -> list[bytes]:
    return [text[i : i + PIECE] for i in range(0, len(text), PIECE)]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_checksum=False)
    held = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_checksum=False, write_dict_id=False)


def features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: normalised difference of the two compressed sizes, compression ratio, its square, and 1.

    Both are drawn toward the middle for very short texts, which show little.
    """
    by_good, by_bad = compressor(good), compressor(bad)
    out = np.zeros((len(texts), 4))
    for i, text in enumerate(texts):
        parts = pieces(text)
        g, b = (sum(len(c.compress(p)) - FRAME for p in parts) for c in (by_good, by_bad))
        ratio = ((g + b) / 2 + 45) / (len(text) + 100)
        out[i] = (b - g) / (b + g + 100), ratio, ratio * ratio, 1
    return out


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of the logistic regression of ``y`` (0 or 1) on ``x``, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = probability(x, w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.clip(np.linalg.solve(hessian, x.T @ (y - p) - ridge * w), -50, 50)
    return w


def train(labelled: DataFrame, most: int = 1500, dictionary_bytes: int = 400_000) -> Model:
    """Fit on ``labelled(doc_id, text, label)``, with at most ``most`` texts of each label.

    Texts are chosen by a hash of their ids, so that reruns agree and only the
    chosen ones are read; rows without an id are not learned from.  Half of
    them fill the dictionaries with pieces from all over the texts, half fit
    the curve.  Without texts of both labels every score is the share of good
    ones, or one half.
    """
    order, rows = [F.xxhash64("doc_id"), F.col("doc_id")], []
    for label in (0, 1):
        own = labelled.where(F.col("label") == label)
        ids = own.where("doc_id is not null").select("doc_id").orderBy(*order).limit(most).collect()
        # At most ``most`` ids, sent as they are, so that texts are filtered where they are read.
        chosen = own.where(F.col("doc_id").isin([r[0] for r in ids]))
        rows += chosen.orderBy(*order, F.xxhash64("text")).limit(most).select("text", "label").collect()
    texts, y = [(r.text or "").encode() for r in rows], np.array([r.label for r in rows], dtype=float)
    if len(set(y)) < 2:
        share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
        return Model(b"", b"", (0.0, 0.0, 0.0, float(np.log(share / (1 - share)))))
    dictionaries, rng = {}, np.random.default_rng(0)
    for label in (1, 0):
        parts = [p for i in np.flatnonzero(y == label)[::2] for p in pieces(texts[i])]
        chosen = rng.permutation(len(parts))[: dictionary_bytes // PIECE]
        dictionaries[label] = b"".join(parts[i] for i in chosen)
    rest = np.concatenate([np.flatnonzero(y == label)[1::2] for label in (0, 1)])
    rest = rest if len(set(y[rest])) == 2 else np.arange(len(y))
    x = features([texts[i] for i in rest], dictionaries[1], dictionaries[0])
    return Model(dictionaries[1], dictionaries[0], tuple(fit_logistic(x, y[rest])))


def score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add the chance that a text is good, as column ``name``, to all columns of ``docs``, which has ``text``.

    Null texts are scored as empty ones.  A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            p = probability(features(text_bytes(batch.column("text")), m.good, m.bad), np.array(m.weights))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DoubleType())]))
