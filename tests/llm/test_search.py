"""Search results against scores worked out for every document."""

from __future__ import annotations

import math
import random

import pytest

from stopwise.llm import search


@pytest.mark.parametrize(("at_once", "rows"), [(4096, 2048), (7, 2048), (4096, 3)])
def test_equals_scoring_everything(spark, monkeypatch, at_once, rows):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(search, "MOST_ROWS", rows)
    rnd = random.Random(1)
    vocabulary = [f"w{int(rnd.expovariate(0.03))}" for _ in range(400)] + ["É"]
    texts = [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(0, 60))) for _ in range(900)]
    texts += [None, "", " "] + texts[:40] + ["w1 " * 5000]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id bigint, text string, score double").repartition(3)
    queries = docs.where("doc_id % 50 = 0").withColumnRenamed("doc_id", "query_id")
    got: dict[int, list] = {}
    for r in search.top_k(docs, queries, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    split = [(t or "").lower().replace("É".lower(), "é").split() for t in texts]
    count = [{w: s.count(w) for w in set(s)} for s in split]
    mean = sum(map(len, split)) / len(split)
    df = {}
    for c in count:
        for w in c:
            df[w] = df.get(w, 0) + 1
    for q in range(0, len(texts), 50):
        scores = []
        for i, c in enumerate(count):
            s = sum(
                math.log(1 + (len(texts) - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * len(split[i]) / mean))
                for w in count[q] if w in c
            )
            if s:
                scores.append((-s, i))
        want = sorted(scores)[:5]
        assert [round(s, 3) for _, s in got.get(q, [])] == pytest.approx([round(-s, 3) for s, _ in want], abs=2e-3)
        assert {i for i, s in got.get(q, []) if s > -want[-1][0] + 1e-3} == {i for s, i in want if -s > -want[-1][0] + 1e-3}


def test_tasks_return_only_their_best(spark):
    """What a task hands on does not grow with the number of batches that it reads."""
    docs = spark.range(0, 400, 1, 1).selectExpr("id as doc_id", "concat('a b', id % 7) as text")
    asked = docs.limit(0).selectExpr("doc_id as query_id", "array(struct(0L as term, 1d as weight)) as terms")
    term = int(search.term_counts([b"a"])[1][0])
    asked = asked.union(spark.range(3).selectExpr("id", f"array(struct({term}L as term, 1d as weight))"))
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "20")
    try:
        found = search._search(docs, asked, 2.0, 5).collect()
    finally:
        spark.conf.set(name, before)
    assert sorted((r.query_id, r.doc_id) for r in found) == [(q, d) for q in range(3) for d in range(5)]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a b"), (1, "a b"), (2, None)], "doc_id bigint, text string")
    queries = docs.withColumnRenamed("doc_id", "query_id")
    assert [(r.query_id, r.doc_id) for r in search.top_k(docs, queries).collect()] == [(1, 1), (1, 1)]
    assert search.top_k(docs.limit(0), queries).count() == 0 and search.top_k(docs, queries.limit(0)).count() == 0
