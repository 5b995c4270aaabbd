"""The compression classifier on held-out texts and on odd tables."""

from __future__ import annotations

import random

from stopwise.llm.quality import score, train


def test_held_out_accuracy(spark):
    rnd = random.Random(7)
    syllables = ["the", "re", "tion", "and", "ou", "st", "er", "in"]
    word = lambda: "".join(rnd.choice(syllables) for _ in range(rnd.randint(1, 4)))
    plain = lambda: " ".join(word() for _ in range(rnd.randint(20, 200)))
    noise = lambda: " ".join(word() + rnd.choice(["***", "$$$", "###"]) for _ in range(rnd.randint(20, 200)))
    rows = [(i, plain() if i % 4 else noise(), int(i % 4 > 0)) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = train(docs.where("doc_id < 800"))
    got = score(docs.where("doc_id >= 800"), model).collect()
    assert all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.5) == (r.label == 1) for r in got) / len(got) > 0.97
    assert train(docs.where("doc_id < 800").repartition(3)) == model


def test_odd_tables(spark):
    schema = "doc_id bigint, text string, label int, score string"
    docs = spark.createDataFrame([(None, None, None, "x"), (1, "", 1, "y"), (1, "é" * 300_000, 1, "z")], schema)
    got = score(docs, train(docs)).collect()
    assert len(got) == 3 and all(0.5 < r.score <= 1 for r in got)
    assert score(docs.limit(0), train(docs.limit(0))).count() == 0
