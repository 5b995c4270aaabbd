"""Word scores against plain counting; the byte model's probabilities must add up to one."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stopwise.llm import language_model as lm

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def tokens(text):
    return [w.lower() for w in WORD.findall((text or "").encode())] + [None]


@pytest.mark.parametrize("share", [lm.SHARE, 0.01])
def test_word_scores(spark, monkeypatch, share):
    monkeypatch.setattr(lm, "SHARE", share)
    rnd = random.Random(3)
    texts = [" ".join(rnd.choice("The the é A b") * rnd.randint(1, 3) for _ in range(rnd.randint(0, 40))) for _ in range(200)] + [None, "", "x " * 9999]
    train, score = texts[:100], texts
    make = lambda rows: spark.createDataFrame([(i % 7, t, 1) for i, t in enumerate(rows)], "doc_id bigint, text string, n int")
    count = Counter(t for x in train for t in tokens(x))
    total, distinct = sum(count.values()), len(count)
    want = []
    for i, t in enumerate(score):
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens(t))
        want.append((i % 7, len(tokens(t)), sum(count[w] > 0 for w in tokens(t)), total, round(base, 4)))
    got = lm.score(make(score).repartition(3), make(train)).collect()
    assert sorted((*r[:4], round(r.base_score, 4)) for r in got) == sorted(want)
    assert all(r.score < 0 for r in got)


def test_byte_probabilities_add_up(spark):
    rnd = random.Random(4)
    texts = ["".join(rnd.choice(["the ", "then ", "é", "and "]) for _ in range(30)) for _ in range(60)]
    levels = lm.byte_levels(lm.count_grams(spark.createDataFrame([(t,) for t in texts], "text string")))
    model = lm.ByteModel(levels)
    for context in (b"the ", b"then", b"\xff\xff\xffa", b"zzzz", b"xthe"):
        at = int.from_bytes(context, "big") << 8
        assert (10 ** model.at(at + np.arange(256), lm.ORDER)).sum() == pytest.approx(1, abs=1e-3)
    like, unlike = model.log10([b"then and the ", b"xq!7 0#zz kk "])
    assert like > unlike / 4


def byte_probability(counts, context, byte):
    """Partial matching in plain steps: ``counts[context][byte]``, with escape to the context one byte shorter."""
    shorter = (lambda b: byte_probability(counts, context[1:], b)) if context else (lambda b: 1 / 256)
    seen = counts[context]
    if not seen:
        return shorter(byte)
    room = sum(seen.values()) + len(seen)
    return seen[byte] / room if byte in seen else len(seen) / room * shorter(byte) / (1 - sum(map(shorter, seen)))


@pytest.mark.parametrize("share, chunk", [(lm.SHARE, lm.CHUNK), (0.01, 50), (2.0, 1)])
def test_rare_byte_sequences_keep_their_probabilities(spark, monkeypatch, share, chunk):
    monkeypatch.setattr(lm, "SHARE", share)
    monkeypatch.setattr(lm, "CHUNK", chunk)
    rnd = random.Random(5)
    train = [" ".join(rnd.choice(["the", "then", "and"]) for _ in range(20)) for _ in range(40)] + ["Zoë Quixley", "Ünal then"]
    texts = [*train, "Zoë and Quix", "0#the", "", "Ünal Ünal"]
    counts = defaultdict(Counter)
    cut = lambda t: [(x[i : i + 4], x[i + 4]) for x in [b"\xff" * 4 + t.encode() + b"\xff"] for i in range(len(x) - 4)]
    for context, byte in (g for t in train for g in cut(t)):
        for k in range(5):
            counts[context[k:]][byte] += 1
    make = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    got = {r.doc_id: r.score for r in lm.score(make(texts), make(train)).collect()}
    want = {i: sum(math.log10(byte_probability(counts, *g)) for g in cut(t)) for i, t in enumerate(texts)}
    assert got == pytest.approx(want, abs=1e-3)


def test_no_training_text(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id bigint, text string")
    r = lm.score(docs, docs.limit(0)).first()
    assert r.score == pytest.approx(-3 * math.log10(256), abs=1e-4) and r.n_known == 0 and r.train_tokens == 0
    assert lm.score(docs.limit(0), docs).count() == 0
