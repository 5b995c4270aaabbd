"""Exact top-k search by BM25 over an inverted index in shards.

Every few thousand documents that a task reads are a shard with an index of its own.
Many queries are scored together: the postings of a shard's most frequent terms
are kept as rows with a place for every document, so that one matrix product
adds them up for all queries at once, and those of other terms are added one by
one.  These sums are rough, being partly of single precision; documents that
could by them be among a query's k best are scored exactly.  A task hands its
k-th best scores from shard to shard.  Term statistics come from all documents,
which makes scores of different shards comparable; merging them is then exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopwise.llm.bpe import stretches
from stopwise.llm.word_hashes import blocks, text_bytes, words
from stopwise.session import checkpoint_dir

K1, B = 1.2, 0.75
#: Documents of a shard.
SHARD = 4096
#: Terms in more than one of so many documents of a shard are kept as rows, but no more than ``MOST_ROWS``.
FREQUENT, MOST_ROWS = 32, 2048
#: Greatest error of rough scores in proportion: many times that of a sum of ``MOST_ROWS`` products in single precision.
ROUGH = 1e-3
#: Scores and postings held at once in a search.
SCORES_AT_ONCE = 1 << 20
#: Queries sent to the shards at once.
QUERIES_AT_ONCE = 16384


def term_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(document, term, times, words per document)``, sorted by document and term."""
    document, term, times, lengths = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in blocks(texts):
        found, first, _, _ = words(texts[a:b])
        for i in range(b - a):
            t, n = np.unique(found[first[i] : first[i + 1]].view(np.int64), return_counts=True)
            document.append(np.full(len(t), a + i, dtype=np.int32))
            term.append(t)
            times.append(n)
        lengths.append(np.diff(first))
    return tuple(np.concatenate(x) for x in (document, term, times, lengths))


@dataclass
class Asked:
    """Queries in flat arrays: query ``i`` has the terms ``vocabulary[term[first[i]:first[i + 1]]]``, ascending."""

    ids: np.ndarray
    first: np.ndarray
    vocabulary: np.ndarray
    term: np.ndarray
    weight: np.ndarray


def flat_queries(table: pa.Table) -> Asked:
    """The queries of ``table(query_id, term, weight)``, which has lists of terms and weights."""
    term, weight = (table.column(c).combine_chunks() for c in ("term", "weight"))
    first = np.append(0, np.cumsum(pc.list_value_length(term).to_numpy(zero_copy_only=False))).astype(np.int64)
    vocabulary, number = np.unique(term.flatten().to_numpy(), return_inverse=True)
    return Asked(table.column("query_id").to_numpy(), first, vocabulary, number, weight.flatten().to_numpy())


class Shard:
    """The index of some documents, for the terms of ``vocabulary``."""

    def __init__(self, texts: list[bytes], ids: np.ndarray, mean_length: float, vocabulary: np.ndarray):
        # Documents in order of id, so that the first of equal scores has the smallest id.
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        document, term, times, lengths = term_counts([texts[i] for i in order])
        impact = (times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[document] / mean_length))).astype(np.float32)
        place = np.minimum(np.searchsorted(vocabulary, term), max(len(vocabulary) - 1, 0))
        asked = np.flatnonzero(vocabulary[place] == term) if len(vocabulary) else np.zeros(0, np.int64)
        document, self.term, self.term_impact = document[asked], place[asked], impact[asked]
        self.document_first = np.searchsorted(document, np.arange(len(ids) + 1))
        by_term = np.argsort(self.term, kind="stable")
        self.document, self.impact = document[by_term], self.term_impact[by_term]
        self.count = np.bincount(self.term, minlength=len(vocabulary))
        self.term_first = np.append(0, np.cumsum(self.count))
        frequent = np.argsort(-self.count, kind="stable")[:MOST_ROWS]
        frequent = frequent[self.count[frequent] * FREQUENT > len(ids)]
        self.row = np.full(len(vocabulary), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.rows = np.zeros((len(frequent), len(ids)), dtype=np.float32)
        row = self.row[self.term]
        self.rows[row[row >= 0], document[row >= 0]] = self.term_impact[row >= 0]

    def search(self, asked: Asked, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of each query's ``k`` best documents with a score of ``least`` or more; a score of 0 is none."""
        scores, ids = np.zeros((len(asked.ids), k)), np.zeros((len(asked.ids), k), dtype=np.int64)
        weights = np.zeros(len(asked.vocabulary))
        postings = np.append(0, np.cumsum(np.where(self.row[asked.term] < 0, self.count[asked.term], 0)))
        part = np.cumsum(np.diff(postings[asked.first]) + len(self.ids)) // SCORES_AT_ONCE
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else part
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            near = self._rough_scores(asked, a, b)
            enough = least[a:b]
            if len(self.ids) > k and not enough.all():
                enough = np.maximum(enough, np.partition(near, len(self.ids) - k, axis=1)[:, -k])
            query, document = np.nonzero((near > 0) & (near >= enough[:, None] * (1 - ROUGH)))
            cut = np.searchsorted(query, np.arange(b - a + 1))
            for i in np.flatnonzero(np.diff(cut)):
                own = slice(asked.first[a + i], asked.first[a + i + 1])
                found = document[cut[i] : cut[i + 1]]
                weights[asked.term[own]] = asked.weight[own]
                at = stretches(self.document_first, found)
                size = self.document_first[found + 1] - self.document_first[found]
                # Added up in order of terms, so that equal texts score the same in every shard.
                exact = np.bincount(np.repeat(np.arange(len(found)), size), weights.take(self.term.take(at)) * self.term_impact.take(at))
                weights[asked.term[own]] = 0
                best = np.lexsort((found, -exact))[:k]
                scores[a + i, : len(best)], ids[a + i, : len(best)] = exact[best], self.ids[found[best]]
        return scores, ids

    def _rough_scores(self, asked: Asked, a: int, b: int) -> np.ndarray:
        """Scores of all documents for the queries ``a`` to ``b``, right to a share of ``ROUGH``."""
        own = slice(asked.first[a], asked.first[b])
        term, weight = asked.term[own], asked.weight[own]
        query = np.repeat(np.arange(b - a), np.diff(asked.first[a : b + 1]))
        row = self.row[term]
        often, rare = np.flatnonzero(row >= 0), np.flatnonzero(row < 0)
        frequent = np.zeros((b - a, len(self.rows)), dtype=np.float32)
        frequent[query[often], row[often]] = weight[often]
        at, size = stretches(self.term_first, term[rare]), self.count[term[rare]]
        cell = self.document.take(at) + np.repeat(query[rare] * len(self.ids), size)
        total = np.bincount(cell, self.impact.take(at) * np.repeat(weight[rare], size), minlength=(b - a) * len(self.ids))
        return total.reshape(b - a, len(self.ids)) + frequent @ self.rows


def top_k(docs: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``k`` best of ``docs(doc_id, text)`` for each of ``queries(query_id, text)``.

    A query is the set of its text's words.  Equal scores are ranked by
    ``doc_id``.  Queries without words, or whose words no document has, return
    nothing.  Documents and queries without an id are left out; rows that
    repeat an id are documents of their own.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.where("doc_id is not null").select("doc_id", "text")

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, term, _, _ = term_counts(text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_pydict({"query_id": batch.column("query_id").take(pa.array(document)), "term": term})

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, term, _, lengths = term_counts(text_bytes(batch.column("text")))
            term, n = np.unique(term, return_counts=True)
            # The null term carries the number of documents and words.
            yield pa.RecordBatch.from_pydict(
                {"term": pa.array([None, *term], pa.int64()), "n": [len(lengths), *n], "words": [int(lengths.sum()), *[0] * len(n)]}
            )

    counted = docs.mapInArrow(statistics, "term bigint, n bigint, words bigint").groupBy("term").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    counted = counted.checkpoint()
    total = counted.where("term is null").first()
    n_docs, n_words = (total.n, total.words) if total else (0, 0)
    asked = queries.where("query_id is not null").select("query_id", "text").mapInArrow(terms_of, "query_id bigint, term bigint").distinct()
    rarity = F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = asked.join(counted.where("term is not null"), "term").select("query_id", "term", rarity.alias("weight"))
    asked = asked.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("terms"))
    parts = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts))).checkpoint()
    results = [_search(docs, asked.where(F.col("part") == part), n_words / max(n_docs, 1), k) for part in range(parts)]
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def _search(docs: DataFrame, asked: DataFrame, mean_length: float, k: int) -> DataFrame:
    """The ``k`` best of what each task reads, for one part of the queries."""
    asked = asked.select("query_id", F.col("terms.term").alias("term"), F.col("terms.weight").alias("weight"))
    shared = docs.sparkSession.sparkContext.broadcast(flat_queries(asked.toArrow()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = shared.value
        scores, ids = np.zeros((len(asked.ids), k)), np.zeros((len(asked.ids), k), dtype=np.int64)
        for docs_ in (batch.slice(i, SHARD) for batch in batches for i in range(0, batch.num_rows, SHARD)):
            texts, doc_ids = text_bytes(docs_.column("text")), docs_.column("doc_id").to_numpy()
            more, more_ids = Shard(texts, doc_ids, mean_length, asked.vocabulary).search(asked, k, scores[:, -1])
            scores, ids = np.hstack([scores, more]), np.hstack([ids, more_ids])
            top = np.lexsort((ids, -scores))[:, :k]
            scores, ids = np.take_along_axis(scores, top, 1), np.take_along_axis(ids, top, 1)
        found = scores > 0
        yield pa.RecordBatch.from_pydict({"query_id": np.repeat(asked.ids, found.sum(axis=1)), "doc_id": ids[found], "score": scores[found]})

    return docs.mapInArrow(run, "query_id bigint, doc_id bigint, score double")
