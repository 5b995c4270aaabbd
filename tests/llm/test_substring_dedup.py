"""Removed bytes against a direct search for every string."""

from __future__ import annotations

import random

import numpy as np

from stopwise.llm.substring_dedup import remove_repeats, repeated_strings, sort_suffixes
from stopwise.llm.word_hashes import prefix_hashes


def brute(rows, length):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            piece = data[k : k + length]
            if piece in seen:
                gone[k : k + length] = [True] * length
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[i] = (len(data), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), kept)
    return out


def test_equals_direct_search(spark):
    rnd = random.Random(12)
    passages = ["".join(rnd.choice("ab cdé\n") for _ in range(n)) for n in (60, 90, 99, 100, 101, 130, 250, 700)]
    make = lambda: "".join(rnd.choice([*passages, "".join(rnd.choice("abcd ") for _ in range(rnd.randint(0, 80)))]) for _ in range(rnd.randint(0, 7)))
    texts = [make() for _ in range(120)] + [None, "", "x" * 99, "x" * 100, "x" * 400, "ab" * 300, "é" * 200, *passages]
    texts += texts[:10] + [t[30:-1] for t in texts[:20]]
    rows = list(zip(rnd.sample(range(-999, 999), len(texts)), texts, strict=True))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, start int, bytes string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs.repartition(4)).collect()}
    assert got == brute(rows, 100)


def test_suffix_order():
    rnd = random.Random(2)
    data = np.frombuffer(bytes(rnd.choice(b"ab") for _ in range(900)), dtype=np.uint8)
    at = np.array(rnd.sample(range(860), 333))
    size = np.array([rnd.randint(1, 40) for _ in at])
    order = sort_suffixes(data, prefix_hashes(data), at, size)
    text = [data[a : a + n].tobytes() for a, n in zip(at, size, strict=True)]
    assert order.tolist() == sorted(range(len(at)), key=lambda i: text[i])
    assert repeated_strings([b"x" * 100, b"x" * 100], np.array([0, 0]), np.array([1, 1]), 100).tolist() == [[False], [True]]


def test_odd_rows(spark):
    schema = "doc_id bigint, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "y" * 100), (3, "y" * 100), (3, "z" * 50), (3, "z" * 50)]
    got = sorted(r.n_removed for r in remove_repeats(spark.createDataFrame(rows, schema)).collect())
    assert got == [0, 0, 0, 100]
