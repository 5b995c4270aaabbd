"""The shingle join against all pairs compared one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

from stopwise.llm.ngram_join import near_duplicates, without_near_duplicates

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def brute(rows, width, percent):
    sets = []
    for _, text in rows:
        w = [x.lower() for x in WORD.findall((text or "").encode())]
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    top = {i: i for i in range(len(rows))}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)), key=lambda k: rows[k][0])
                top[b] = a
    return sorted((rows[i][0], len(sets[i]), rows[root(i)][0]) for i in range(len(rows)))


def test_equals_all_pairs(spark):
    rnd = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "a b"]
    texts = [None, "", " \n", "one", "ONE", "one two", "One\ttwo ", "É", "é"]
    common = [rnd.choice(vocabulary) for _ in range(30)]
    for _ in range(12):
        base = [rnd.choice(vocabulary) for _ in range(rnd.randint(3, 150))] + common * rnd.randint(0, 1)
        for _ in range(rnd.randint(1, 14)):
            edited = list(base)
            for _ in range(rnd.randint(0, 3)):
                edited[rnd.randrange(len(edited))] = f"new{rnd.random()}"
            texts.append(rnd.choice([" ", "\n", "  "]).join(edited))
    ids = rnd.sample(range(-500, 500), len(texts))
    rows = list(zip(ids, texts, strict=True))
    docs = spark.createDataFrame([(i, t, "x", [1]) for i, t in rows], "doc_id bigint, text string, n string, prefix array<int>")
    for width, percent in ((3, 90), (5, 80)):
        got = sorted(tuple(r[:3]) for r in near_duplicates(docs.repartition(5), width, percent).collect())
        assert got == brute(rows, width, percent)


def test_odd_rows(spark):
    schema = "doc_id bigint, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (1, "d e f g h i"), (2, "d e f g h i"), (3, "x " * 200_000)]
    got = Counter(tuple(r[:3]) for r in near_duplicates(spark.createDataFrame(rows, schema)).collect())
    assert got == Counter([(None, 1, None), (1, 1, 1), (1, 1, 1), (1, 2, 1), (2, 2, 1), (3, 1, 3)])


def test_one_of_each_group_stays(spark):
    rows = [(4, "a b c", 1), (2, "a b c", 2), (2, "a b c", 2), (2, "other text", 3), (None, "a b c", 4), (7, None, 5), (8, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, text_hash int")
    got = sorted(r.text_hash for r in without_near_duplicates(docs).collect())
    assert got == [2, 3, 4, 5, 6]
