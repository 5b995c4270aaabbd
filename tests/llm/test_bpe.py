"""Tokens against the tiktoken library, and exact round trips."""

from __future__ import annotations

import random

import tiktoken

from stopwise.llm.bpe import decode, encode, encode_and_decode
from stopwise.llm.chat import PATTERN, ranks_in


def test_equals_tiktoken(spark):
    rnd = random.Random(6)
    ranks = ranks_in(None, "byte_bpe_multi_50k")
    coder = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    bits = ["the", " of", "tion", "é", "ß", "中文", "😀", " ", " ", "\x1c", "\x85", "\x00", " ", "  ", "\n", "\r\n", "'s", "12", "٣", "a" * 30, "=", "<|endoftext|>"]
    texts = ["".join(rnd.choice(bits) for _ in range(rnd.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "ab" * 3000, "word " * 30_000, *(chr(c) + "a" for c in range(0x250))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    got = {r.doc_id: r for r in decode(encode(docs.repartition(3), ranks), ranks).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert got[i].ids == coder.encode_ordinary(t or ""), repr(t)[:80]
        assert bytes(got[i].decoded).decode() == (t or "")
    assert {r.doc_id: r for r in encode_and_decode(docs.repartition(3), ranks).collect()} == got


def test_empty_table(spark):
    ranks = ranks_in(None, "byte_bpe_50k")
    assert decode(encode(spark.createDataFrame([], "doc_id bigint, text string"), ranks), ranks).count() == 0
