"""Log-probabilities of texts under two models learned from a corpus.

The first counts words.  The second predicts bytes by partial matching: a trie
of byte contexts, in which a context that has not seen the next byte escapes
to the context one byte shorter, with the bytes it has seen excluded there.

Counts come from all training texts.  What is sent to every task is bounded by
a share, not by a cut: at most ``1 / share`` words or byte sequences can each
make up ``share`` of the corpus.  Rarer words and byte sequences stay in Spark
tables and are joined to the texts that have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.llm.word_hashes import blocks, text_bytes, words
from stopwise.session import settle

#: No word or byte sequence rarer than this is held in memory, so a table has at most 2^20 entries.
SHARE = 2.0**-20
#: Bytes of context.
ORDER = 4
#: Stands before and after a text; UTF-8 never uses it.
EDGE = b"\xff"
#: Contexts up to this length have a table entry for every next byte.
DENSE = 2
#: Byte sequences whose probabilities are computed at once.
CHUNK = 1 << 18
#: The bytes before the last one that sequences are dealt out by.
MIDDLE = (1 << 8 * (DENSE + 1)) - 1


def grams(texts: list[bytes]) -> np.ndarray:
    """Each byte of the texts and each text's end, with the ``ORDER`` bytes before it, as one number."""
    data = np.frombuffer(EDGE * ORDER + b"".join(t + EDGE * ORDER for t in texts), dtype=np.uint8).astype(np.int64)
    n = len(data) - ORDER
    out = np.zeros(n, dtype=np.int64)
    for k in range(ORDER + 1):
        out = (out << 8) | data[k : k + n]
    # Of the edge bytes after a text, the first is its end and the others belong to the next context.
    ends = np.cumsum([len(t) + ORDER for t in texts])
    inner = np.ones(n, dtype=bool)
    for k in range(1, ORDER):
        inner[ends - k] = False
    return out[inner]


def _tally(values: DataFrame, column: str) -> DataFrame:
    return values.groupBy(column).agg(F.sum("n").alias("n"))


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word hash occurs in all of ``texts(text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = text_bytes(batch.column("text"))
            found = [words(held[a:b])[0] for a, b in blocks(held)]
            word, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word.astype(np.int64), "n": n})

    return _tally(texts.select("text").mapInArrow(run, "word bigint, n bigint"), "word")


def count_grams(texts: DataFrame) -> DataFrame:
    """``(gram, n)``: how often each byte occurs after each context in all of ``texts(text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = text_bytes(batch.column("text"))
            keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
            for a, b in blocks(held, 4 << 20):
                key, n = np.unique(grams(held[a:b]), return_counts=True)
                both, place = np.unique(np.concatenate([keys, key]), return_inverse=True)
                keys, counts = both, np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"gram": keys, "n": counts})

    return _tally(texts.select("text").mapInArrow(run, "gram bigint, n bigint"), "gram")


class ByteModel:
    """Byte probabilities by partial matching, as tables for array lookups."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels[k]``: sorted sequences of k context bytes and a next byte, and their counts."""
        self.hit: list[tuple[np.ndarray, np.ndarray]] = []
        self.miss: list[tuple[np.ndarray, np.ndarray]] = []
        self.dense = np.full(256, -np.log10(256), dtype=np.float32)
        self._add(levels, 0)

    def extended(self, levels: list[tuple[np.ndarray, np.ndarray]]) -> ByteModel:
        """This model of contexts up to ``DENSE`` bytes, with the levels above them."""
        model = copy(self)
        model.hit, model.miss = [], []
        model._add(levels, DENSE + 1)
        return model

    def _add(self, levels: list[tuple[np.ndarray, np.ndarray]], lowest: int) -> None:
        for k, (gram, n) in enumerate(levels, lowest):
            context, first, seen = np.unique(gram >> 8, return_index=True, return_counts=True)
            total = np.add.reduceat(n, first) if len(n) else np.zeros(0)
            room = np.repeat(total + seen, seen)
            shorter = 10.0 ** self.at(gram & ((1 << 8 * max(k, 1)) - 1), k - 1)
            # What follows an escape is none of the bytes seen here, so the rest shares their part.
            rest = 1 - np.add.reduceat(shorter, first) if len(n) else np.zeros(0)
            full = (seen == 256) | (rest < 1e-9)
            escape = np.where(full, -99.0, np.log10(seen / (total + seen)) - np.log10(np.maximum(rest, 1e-9)))
            value = np.log10(np.where(np.repeat(full, seen), n / np.repeat(np.maximum(total, 1), seen), n / room))
            if k <= DENSE:
                table = np.tile(self.dense, (1 << 8 * (k + 1)) // len(self.dense))
                by_context = np.zeros(1 << 8 * k, dtype=np.float32)
                by_context[context] = escape
                table.reshape(-1, 256)[:] += by_context[:, None]
                table[gram] = value
                self.dense = table
            else:
                self.hit.append((gram, value.astype(np.float32)))
                self.miss.append((context, escape.astype(np.float32)))

    def at(self, gram: np.ndarray, k: int) -> np.ndarray:
        """log10 of the probability of each sequence's last byte after the ``k`` bytes before it."""
        if k <= DENSE:
            return self.dense[gram & (len(self.dense) - 1)].astype(np.float64)
        keys, value = self.hit[k - DENSE - 1]
        contexts, escape = self.miss[k - DENSE - 1]
        out = np.zeros(len(gram))
        place = np.minimum(np.searchsorted(keys, gram), max(len(keys) - 1, 0))
        found = keys[place] == gram if len(keys) else np.zeros(len(gram), dtype=bool)
        out[found] = value[place[found]]
        lost = np.flatnonzero(~found)
        if len(lost):
            context = gram[lost] >> 8
            out[lost] = self.at(gram[lost] & ((1 << 8 * k) - 1), k - 1)
            if len(contexts):
                place = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
                out[lost] += np.where(contexts[place] == context, escape[place], 0)
        return out

    def log10(self, texts: list[bytes]) -> np.ndarray:
        """log10 of the probability of each whole text, its end included."""
        size = np.array([len(t) + 1 for t in texts], dtype=np.int64)
        return np.add.reduceat(self.at(grams(texts), ORDER), np.cumsum(size) - size)


def byte_levels(counted: DataFrame, order: int = ORDER) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each context length up to ``order`` all sequences, sorted, with their counts."""
    mask = F.lit((1 << 8 * (order + 1)) - 1)
    got = _tally(counted.select(F.col("gram").bitwiseAND(mask).alias("gram"), "n"), "gram").toArrow()
    return _levels(got["gram"].to_numpy(), got["n"].to_numpy(), range(order + 1))


def _levels(gram: np.ndarray, n: np.ndarray, orders: range) -> list[tuple[np.ndarray, np.ndarray]]:
    out = []
    for k in orders:
        level, place = np.unique(gram & ((1 << 8 * (k + 1)) - 1), return_inverse=True)
        out.append((level, np.bincount(place, n, len(level)).astype(np.int64)))
    return out


def gram_values(counted: DataFrame, short: Broadcast) -> DataFrame:
    """``(gram, n, value)``: log10 of the probability of each sequence's last byte after the others.

    ``counted(gram, n)`` holds all sequences of the training texts, and with a
    count of 0 any others whose value is asked for.  ``short`` is the model of
    contexts up to ``DENSE`` bytes.  All that a value depends on besides has
    the same ``DENSE + 1`` bytes before the last one, so sequences are dealt
    out by these; no more than 65,536 sequences can share them.
    """

    def values(gram: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        gram, place = np.unique(gram, return_inverse=True)
        n = np.bincount(place, n, len(gram)).astype(np.int64)
        seen = n > 0
        model = short.value.extended(_levels(gram[seen], n[seen], range(DENSE + 1, ORDER + 1)))
        return pa.RecordBatch.from_pydict({"gram": gram, "n": n, "value": model.at(gram, ORDER)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append((batch["gram"].to_numpy(), batch["n"].to_numpy()))
            size += len(batch)
            if size >= CHUNK:
                gram, n = (np.concatenate(x) for x in zip(*held, strict=True))
                middle = gram >> 8 & MIDDLE
                # The last group may go on in the next batch.
                end = np.searchsorted(middle, middle[-1])
                if end:
                    yield values(gram[:end], n[:end])
                held, size = [(gram[end:], n[end:])], len(gram) - end
        if size:
            yield values(*(np.concatenate(x) for x in zip(*held, strict=True)))

    middle = F.shiftright("gram", 8).bitwiseAND(F.lit(MIDDLE))
    dealt = counted.select("gram", "n", middle.alias("middle")).repartition("middle").sortWithinPartitions("middle")
    return dealt.select("gram", "n").mapInArrow(run, "gram bigint, n bigint, value double")


def _sorted(table: pa.Table, key: str, value: str) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(table[key].to_numpy())
    return table[key].to_numpy()[order], table[value].to_numpy()[order]


def _look_up(asked: np.ndarray, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``asked`` are among the sorted ``keys``, and the running sum of their values from 0 on."""
    if not len(keys):
        return np.zeros(len(asked), dtype=bool), np.zeros(len(asked) + 1)
    place = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    hit = keys[place] == asked
    return hit, np.concatenate([[0], np.cumsum(np.where(hit, values[place], 0.0))])


def _lists(values: np.ndarray, kept: np.ndarray, first: np.ndarray) -> pa.Array:
    """The kept values between each two places of ``first``, as one list each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)])[first], pa.int32()), pa.array(values[kept], pa.int64()))


def score(docs: DataFrame, training: DataFrame, prior: float = 0.1) -> DataFrame:
    """Score every row of ``docs(doc_id, text, ...)`` by models of ``training(text)``; other columns are dropped.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are the words and one end for each text; ``base_score`` sums
    log10((count + prior) / (all + prior * (distinct + 1))) over them.
    ``score`` is log10 of the text's probability under the byte model.  Null
    texts count as empty.  Without any training text, all bytes are equally
    likely, and ``base_score`` is log10 of one for each token.
    """
    spark = docs.sparkSession
    counted = settle(count_words(training))
    ends = training.count()
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    words_held = _sorted(counted.where(F.col("n") >= total * SHARE).toArrow(), "word", "n")
    sequences = settle(count_grams(training))
    short = spark.sparkContext.broadcast(ByteModel(byte_levels(sequences, DENSE)))
    least = (sequences.agg(F.sum("n")).first()[0] or 0) * SHARE
    grams_held = _sorted(gram_values(sequences, short).where(F.col("n") >= least).toArrow(), "gram", "value")
    shared = spark.sparkContext.broadcast((words_held, grams_held))
    end_value = float(np.log10(ends + prior))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (keys, n), (gram_keys, gram_value) = shared.value
        value = np.log10(n + prior)
        for batch in batches:
            texts = text_bytes(batch.column("text"))
            for a, b in blocks(texts):
                found, first, _, _ = words(texts[a:b])
                found = found.view(np.int64)
                hit, sums = _look_up(found, keys, value)
                hits = np.concatenate([[0], np.cumsum(hit)])
                gram = grams(texts[a:b])
                gram_first = np.cumsum([0, *(len(t) + 1 for t in texts[a:b])])
                gram_hit, gram_sums = _look_up(gram, gram_keys, gram_value)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        pa.array(np.diff(first) + 1, pa.int64()),
                        pa.array(np.diff(hits[first]) + (ends > 0), pa.int64()),
                        pa.array(np.diff(sums[first]) + end_value),
                        pa.array(np.diff(gram_sums[gram_first])),
                        _lists(found, ~hit, first),
                        _lists(gram, ~gram_hit, gram_first),
                    ],
                    names=["doc_id", "n_tokens", "n_known", "sum", "score", "rare", "rare_grams"],
                )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, sum double, score double, rare array<bigint>, rare_grams array<bigint>"
    rows = docs.select("doc_id", "text").mapInArrow(run, schema)
    # The row number is fixed by the checkpoint, since ids may repeat or be null.
    rows = settle(rows.withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.explode("rare").alias("word")).join(counted, "word", "left")
    known = F.coalesce("n", F.lit(0))
    rare = rare.groupBy("row").agg(F.sum(F.log10(known + prior)).alias("more"), F.count("n").alias("more_known"))
    base = float(np.log10(total + prior * (distinct + 1)))
    occurring = rows.select("row", F.explode("rare_grams").alias("gram"))
    asked = sequences.unionByName(occurring.select("gram").distinct().withColumn("n", F.lit(0).cast("long")))
    rare_grams = occurring.join(gram_values(asked, short).select("gram", "value"), "gram")
    rare_grams = rare_grams.groupBy("row").agg(F.sum("value").alias("more_score"))
    rows = rows.drop("rare", "rare_grams").join(rare, "row", "left").join(rare_grams, "row", "left")
    return rows.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("sum") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * base).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
