"""Fingerprints: neighbours and edits against plain Python, estimates against true similarity."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from stopwise.llm.fingerprints import containment, edited_comparison, fingerprint, likeness, united


def test_edited_texts_and_neighbours(spark):
    rnd = random.Random(2)
    texts = [" ".join(rnd.choice(["é", "le", "x😀", "de", "la"]) + str(rnd.randint(0, 40)) for _ in range(rnd.randint(0, 200))) for _ in range(60)]
    texts[5], texts[6] = None, texts[7]
    rows = list(zip(rnd.sample(range(-900, 900), 60), texts, strict=True))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id bigint, text string, print string")
    got = {r.doc_id: r for r in edited_comparison(docs.repartition(4)).collect()}
    assert len(got) == 60
    rows.sort(reverse=True)
    by_text = {}
    for k, (i, text) in enumerate(rows):
        text, after = text or "", rows[(k + 1) % 60][1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        r = got[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and (r.fingerprint == "") == (not text)
        assert (r.near_next == 1) == (got[rows[(k + 1) % 60][0]].fingerprint == r.fingerprint)


def test_part_is_contained_in_the_whole(spark):
    rnd = random.Random(4)
    words = [str(rnd.random()) for _ in range(20_000)]
    pair = spark.createDataFrame([(" ".join(words[:2000]), " ".join(words))], "part string, whole string")
    prints = pair.select(fingerprint(F.col("part"), one_in=8).alias("p"), fingerprint(F.col("whole"), one_in=8).alias("w"))
    part, whole, held, back = prints.select(F.size("p"), F.size("w"), containment(F.col("p"), F.col("w"), 8), containment(F.col("w"), F.col("p"), 8)).first()
    assert 180 < part < 320 and 2200 < whole < 2800 and held == 1 and 0.07 < back < 0.13


def test_short_part_is_contained_or_unknown(spark):
    rnd = random.Random(9)
    words = [str(rnd.random()) for _ in range(2000)]
    rows = [(" ".join(words[i : i + 5]), " ".join(words[max(i - 50, 0) : i + 60])) for i in range(0, 1900, 5)]
    prints = spark.createDataFrame(rows, "part string, whole string").select(fingerprint(F.col("part")).alias("p"), fingerprint(F.col("whole")).alias("w"))
    held = [r[0] for r in prints.select(containment(F.col("p"), F.col("w"))).collect()]
    assert set(held) == {1.0, None} and 100 < held.count(1.0) < 280


def test_union_is_the_fingerprint_of_both(spark):
    rnd = random.Random(10)
    # Four words are one shingle, so the shingles of both texts are known.
    texts = [" ".join(str(rnd.random()) for _ in range(4)) for _ in range(60)] + ["", None]
    rows = [(a, b) for a, b in zip(texts, texts[1:])]
    prints = spark.createDataFrame(rows, "a string, b string").select(fingerprint(F.col("a"), one_in=3).alias("a"), fingerprint(F.col("b"), one_in=3).alias("b"))
    for r in prints.select("a", "b", united(F.col("a"), F.col("b"), 3).alias("u")).collect():
        both = sorted({*r.a, *r.b})
        assert r.u == ([x for x in both if x < (1 << 48) // 3] or both[:1])


def test_edited_short_texts_stay_alike(spark):
    rnd = random.Random(6)
    pairs = []
    for _ in range(400):
        words = [str(rnd.randint(0, 10**6)) for _ in range(rnd.randint(10, 60))]
        kept = len(words) - len(words) // 4
        pairs.append((" ".join(words), " ".join(words[:kept] + [f"new{i}" for i in range(len(words) - kept)])))
    prints = [fingerprint(F.col(c)) for c in ("text", "edited")]
    near = [r[0] for r in spark.createDataFrame(pairs, "text string, edited string").select(likeness(*prints)).collect()]
    assert sum(x == 0 for x in near) < 12


def test_odd_rows(spark):
    schema = "doc_id bigint, text string"
    assert edited_comparison(spark.createDataFrame([], schema)).count() == 0
    one = edited_comparison(spark.createDataFrame([(None, "a b")], schema)).first()
    assert one.near_next == 1 and one.n_chars == 3
    assert edited_comparison(spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, None)], schema)).count() == 4
