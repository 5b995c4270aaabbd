"""Mixing against targets worked out by repeated sharing, and the order it gives."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from stopwise.llm.mixing import mix, training_documents, training_order

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shared_out(sizes, weights, total, most):
    target, open_ = {}, set(sizes)
    while open_:
        level = (total - sum(target.values())) / sum(weights[s] for s in open_)
        over = {s for s in open_ if level * weights[s] > most * sizes[s]}
        target |= {s: most * sizes[s] for s in over} if over else {s: level * weights[s] for s in open_}
        open_ -= over or open_
    return target


def test_targets_and_taken(spark):
    rnd = random.Random(3)
    rows = [(i, " ".join(["w"] * rnd.randint(0, 90)), rnd.choice(["a", "a", "a", "b", "c", "é", "d", None])) for i in range(400)]
    rows += [(7, None, "b"), (7, None, "b"), (None, "x y", "b"), (1, "only \n\tone", "z")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id bigint, text string, source string, size int")
    got = mix(docs, [5.0, 2.0, 1.0]).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    names = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    want = shared_out(sizes, weights, 1.5 * sum(sizes.values()), 2)
    taken = defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)
    assert sorted(map(str, got)) == sorted(map(str, mix(docs.repartition(3), [5.0, 2.0, 1.0]).collect()))


def test_sources_shift_over_time(spark):
    docs = spark.range(4000).selectExpr("id as doc_id", "'one two three' as text", "if(id % 2 = 0, 'a', 'b') as source")
    order = [r.source for r in training_order(mix(docs, [1.0], share=1.0)).collect()]
    assert 0.68 < order[:1000].count("a") / 1000 < 0.78 and 0.22 < order[-1000:].count("a") / 1000 < 0.32


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], "doc_id bigint, text string, source string"), [1.0]).count() == 0


def test_documents_are_repeated_as_taken(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "'a b c d' as text", "if(id < 30, 'a', 'b') as source", "1 as size")
    got = [r.source for r in training_documents(docs, [5.0, 1.0]).collect()]
    assert (got.count("a"), got.count("b")) == (60, 390)
    assert training_documents(docs.limit(0), [1.0]).count() == 0
