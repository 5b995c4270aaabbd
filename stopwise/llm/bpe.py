"""Byte-level byte-pair encoding and decoding by SQL inside each partition.

The distinct words of a batch become rows of (word, position, token).  A
recursive query joins neighbours with the merge table and contracts each
word's leftmost pair of least rank until no pair is left; an ordered
aggregation turns ids back into bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from stopwise.llm.chat import PATTERN
from stopwise.llm.word_hashes import blocks

#: A word yields up to (bytes^2 / 2) rows over all turns; longer words are left to the tiktoken library.
LONGEST_WORD = 500
#: Rows over all turns that one query may make.
TURN_ROWS = 1_000_000

# A pair is one number: its rank, then its place, then how far its second token is, so that
# the least number of a word is its leftmost pair of least rank.
CONTRACT = """
WITH RECURSIVE turn(word, pos, token, done) AS (
    SELECT word, pos, token, false FROM start
    UNION ALL (
        WITH paired AS MATERIALIZED (
            SELECT word, pos, token, (merged::BIGINT << 33) + (pos::BIGINT << 10) + (next_pos - pos) AS pair
            FROM (
                SELECT *, lead(word) OVER along AS next_word, lead(pos) OVER along AS next_pos, lead(token) OVER along AS following
                FROM turn WHERE NOT done WINDOW along AS (ORDER BY pos)
            ) AS t
            LEFT JOIN merges ON token = lft AND following = rgt AND word = next_word
        ),
        least AS (SELECT word, min(pair) AS best FROM paired GROUP BY word)
        SELECT word, pos, CASE WHEN pos = (best >> 10) & 8388607 THEN (best >> 33)::INT ELSE token END, best IS NULL
        FROM paired JOIN least USING (word)
        WHERE best IS NULL OR pos <> ((best >> 10) & 8388607) + (best & 1023)
    )
)
SELECT word, token FROM turn WHERE done ORDER BY word, pos
"""
DECODE = """
SELECT string_agg(piece, '' ORDER BY pos) AS text
FROM tokens JOIN pieces USING (token)
GROUP BY doc ORDER BY doc
"""


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens whose bytes together are a token; its rank is its id."""
    found = [
        (ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
    ]
    lft, rgt, merged = np.array(found, dtype=np.int32).reshape(-1, 3).T
    return pa.table({"lft": lft, "rgt": rgt, "merged": merged})


def connect() -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET threads = 1")
    con.execute("SET memory_limit = '250MB'")
    return con


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


def encode_words(con: duckdb.DuckDBPyConnection, words: list[bytes], ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all words in one array, and where each word's tokens begin (with the end of the last)."""
    single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
    size = np.array([len(w) for w in words], dtype=np.int64)
    order = np.argsort(size, kind="stable")
    order = order[: np.searchsorted(size[order], LONGEST_WORD, side="right")]
    batch = np.cumsum(size[order] * (size[order] + 1) // 2) // TURN_ROWS
    tokens, owners = [], []
    for group in np.split(order, np.flatnonzero(np.diff(batch)) + 1):
        word = np.repeat(group, size[group]).astype(np.int32)
        token = single[np.frombuffer(b"".join(words[i] for i in group), dtype=np.uint8)]
        con.register("start", pa.table({"word": word, "pos": np.arange(len(word), dtype=np.int32), "token": token}))
        got = con.sql(CONTRACT).to_arrow_table()
        con.unregister("start")
        owners.append(got["word"].to_numpy())
        tokens.append(got["token"].to_numpy())
    if len(order) < len(words):
        coder = tiktoken.Encoding("long", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        for i in np.flatnonzero(size > LONGEST_WORD):
            tokens.append(np.array(coder.encode_ordinary(words[i].decode()), dtype=np.int32))
            owners.append(np.full(len(tokens[-1]), i, dtype=np.int32))
    owner = np.concatenate([np.zeros(0, np.int32), *owners])
    by_word = np.argsort(owner, kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))]).astype(np.int64)
    return np.concatenate([np.zeros(0, np.int32), *tokens])[by_word], first


def stretches(first: np.ndarray, pick: np.ndarray) -> np.ndarray:
    """The places ``first[i]`` to ``first[i + 1]`` for each i in ``pick``, joined."""
    size = first[pick + 1] - first[pick]
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[pick] - ends + size, size)


def ragged(values: np.ndarray, first: np.ndarray, pick: np.ndarray) -> np.ndarray:
    """The stretches ``values[first[i]:first[i + 1]]`` for each i in ``pick``, joined."""
    return values[stretches(first, pick)]


Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _encoder(docs: DataFrame, ranks: dict[bytes, int]) -> Batches:
    shared = docs.sparkSession.sparkContext.broadcast((ranks, merge_table(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(PATTERN).findall
        con = connect()
        con.register("given", shared.value[1])
        con.execute("CREATE TABLE merges AS SELECT * FROM given")
        for batch in batches:
            numbers = Numbers()
            number = numbers.__getitem__
            docs_ = []
            for at in range(0, batch.num_rows, 500):  # few texts at once are held as strings
                for text in batch.column("text").slice(at, 500).to_pylist():
                    docs_.append(np.array([number(w) for w in split(text or "")], dtype=np.int32))
            tokens, first = encode_words(con, [w.encode() for w in numbers], shared.value[0])
            del numbers, number
            for at in range(0, len(docs_), 1000):
                ids = [ragged(tokens, first, d) for d in docs_[at : at + 1000]]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, 1000), pa.array(ids, pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return run


def _decoder(encoded: DataFrame, ranks: dict[bytes, int]) -> Batches:
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        con = connect()
        # A byte is written as the character 256 places above it, since text may not hold any byte.
        pieces = {"token": pa.array(shared.value.values(), pa.int32()), "piece": ["".join(chr(b + 256) for b in t) for t in shared.value]}
        con.register("given", pa.table(pieces))
        con.execute("CREATE TABLE pieces AS SELECT * FROM given")
        for batch in batches:
            lists = batch.column("ids")
            size = np.diff(lists.offsets.to_numpy())
            for a, b in blocks([range(n) for n in size.tolist()]):
                part = lists.slice(a, b - a)
                tokens = part.flatten().to_numpy()
                doc = np.repeat(np.arange(b - a, dtype=np.int32), size[a:b])
                con.register("tokens", pa.table({"doc": doc, "pos": np.arange(len(doc), dtype=np.int32), "token": tokens}))
                texts = iter(con.sql(DECODE).to_arrow_table()["text"].to_pylist())
                con.unregister("tokens")
                out = [(np.frombuffer(next(texts).encode("utf-16-le"), "<u2") - 256).astype(np.uint8).tobytes() if n else b"" for n in size[a:b]]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), part, pa.array(out, pa.binary())], names=["doc_id", "ids", "decoded"])

    return run


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``(doc_id, ids)`` for each row of ``docs(doc_id, text)``: the ids that tiktoken gives, without special tokens.

    Null and empty texts have no ids; repeated rows and null ids are kept.
    """
    return docs.select("doc_id", "text").mapInArrow(_encoder(docs, ranks), "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that the tokens in ``ids`` stand for, to ``encoded(doc_id, ids)``."""
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(encoded, ranks), "doc_id bigint, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``decode(encode(docs))`` in one Python process for each task instead of two, which halves the memory it takes."""
    encoder, decoder = _encoder(docs, ranks), _decoder(docs, ranks)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: decoder(encoder(batches)), "doc_id bigint, ids array<int>, decoded binary")
