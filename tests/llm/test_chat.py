"""Formatted conversations read back exactly, whatever their texts hold."""

from __future__ import annotations

import hashlib
import random

from stopwise.llm.chat import escape, format_turns, ranks_in, read_back, unescape


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    rnd = random.Random(1)
    # Invented turns, many of which hold the template's own control strings.
    bits = ["<turn>", "</turn>", "<\\/turn>", "<body>", "<\\\\body>", "\\", "<", " ok", "é😀", "\n", "assistant", ""]
    say = lambda: rnd.choice([None, "".join(rnd.choice(bits) for _ in range(rnd.randint(0, 12)))])
    rows = [(c, t, rnd.choice(["user", "assistant", "system", None, "<body>"]), say()) for c in range(80) for t in range(rnd.randint(1, 6))]
    rows += [(None, None, "assistant", "x"), (5, 0, "assistant", "long " * 50_000)]
    order = lambda r: tuple((x is not None, x or 0 if i < 2 else (x or "").encode()) for i, x in enumerate(r))
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id bigint, turn int, role string, text string, ids int")
    ranks = ranks_in(None, "byte_bpe_50k")
    got = {r.conv_id: r for r in read_back(format_turns(turns.repartition(3), ranks), ranks).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        own = sorted((x for x in rows if x[0] == conv), key=order)
        loss = "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == sha("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
        assert r.formatted_chars == sum(19 + len(escape(x[2] or "")) + len(escape(x[3] or "")) for x in own)


def test_escaping():
    for text in ("<turn>", "<\\turn>", "<\\\\\\/turn> <body>", "<<turn>>", "\\"):
        assert unescape(escape(text)) == text and "<turn>" not in escape(text)


def test_empty_table(spark):
    ranks = ranks_in(None, "byte_bpe_50k")
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert read_back(format_turns(turns, ranks), ranks).count() == 0
