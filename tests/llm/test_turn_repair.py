"""Repairs are the cheapest ones with the least audit, as an exhaustive recursion finds them."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

from stopwise.llm import jobs
from stopwise.llm.turn_repair import apply_repairs, best_repair, plan_repairs


def exhaustive(turns):
    """Least (cost, audit) over all ways to edit the turns, by plain recursion on what is written so far."""

    @lru_cache(None)
    def rest(p, written, inserted):
        options = []
        if p == len(turns) and re.fullmatch("(s?(ua)+)?", written):
            options.append((0, ""))
        # Only the last letter matters from then on, and more than two insertions in a row never pay.
        add = lambda letter: written[-1:] + letter if written else letter
        fits = lambda letter: letter != "" and add(letter) in ("s", "u", "su", "ua", "au")
        take = lambda cost, edit, tail: options.append((cost + tail[0], edit + tail[1]))
        keep = lambda letter: {"ua": "ua", "au": "uau"}.get(add(letter), add(letter))
        short = lambda w: w if len(w) < 3 else w[-1]
        nxt = lambda letter: "ua" if keep(letter).endswith("a") else short(keep(letter))
        if inserted < 2:
            for letter in "ua":
                if fits(letter):
                    take(5, "I", rest(p, nxt(letter), inserted + 1))
        if p < len(turns):
            initial, fault = turns[p]
            take(2, "D", rest(p + 1, written, 0))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                if fits(initial):
                    take(more, "K", rest(p + 1, nxt(initial), 0))
                for letter in "ua":
                    if fits(letter):
                        take(more + 1, "R", rest(p + 1, nxt(letter), 0))
        return min(options, default=(10**9, ""))

    return rest(0, "", 0)


def test_equals_exhaustive_search():
    rnd = random.Random(2)
    for n in [0, 1, 2, 3, 5, 8, 13] * 60:
        turns = [(rnd.choice("suaaux "), rnd.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(n)]
        want = exhaustive(tuple(turns))
        for block in (1, 2, 5, 256):
            assert best_repair(iter(turns), block) == want, (turns, block)


def damaged(rnd, conv):
    """Made-up turns with missing numbers, repeated and empty texts and odd roles."""
    texts = ["Yes.", "No!", "", " \n", "cut off", "What now?  ", None, "é."]
    rows = [(conv, rnd.choice([None, *range(12)]), rnd.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]), rnd.choice(texts), 1) for _ in range(rnd.randint(1, 9))]
    return rows + [r for r in rows if rnd.random() < 0.1]


def plain_repair(rows):
    """All columns of one conversation, by plain Python."""
    clean = [(t, " " if r is None else r, " " if x is None else x) for _, t, r, x, _ in rows]
    clean.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, seen = [], set()
    for _, role, text in clean:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {t for t, _, _ in clean if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    initials = [r[1][:1] for r in clean]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = exhaustive(tuple(zip(initials, faults, strict=True)))
    lines, own = [], iter(clean)
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(own)
        if edit in "IR":
            role = "assistant" if lines and lines[-1].startswith("u") else "user"
        if edit != "D":
            lines.append(f"{role}:{text}")
    sha = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, sha)


def test_whole_conversations(spark):
    rnd = random.Random(6)
    convs = {c: damaged(rnd, c) for c in [*range(250), None]}
    kinds = "conv_id bigint, turn bigint, role string, text string, audit int"
    turns = spark.createDataFrame([r for rows in convs.values() for r in rows], kinds).repartition(7)
    ids = spark.createDataFrame([(c,) for c in [*convs, 999]], "conv_id bigint")
    got = {r[0]: tuple(r)[1:] for r in jobs.conversation_repairs(turns, ids).collect()}
    assert len(got) == len(convs) + 1
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    for conv, rows in convs.items():
        assert got[conv] == plain_repair(rows), rows


def test_long_conversation_and_empty_table(spark):
    kinds = "conv_id bigint, turn bigint, role string, text string"
    rows = [(1, i, "assistant" if i % 2 else "user", f"Turn {i}.") for i in range(6000) if i != 3001]
    turns = spark.createDataFrame(rows, kinds)
    plans = plan_repairs(turns)
    plan = plans.first()
    # Two users stand next to each other where a turn is missing; the first of them goes.
    assert (plan.gaps, plan.illegal, plan.cost) == (1, 1, 2)
    assert plan.audit == "K" * 3000 + "D" + "K" * 2998
    roles = "".join(r.role[0] for r in apply_repairs(turns, plans).orderBy("place").collect())
    assert re.fullmatch("(ua)+", roles)
    assert plan_repairs(turns.limit(0)).count() == 0
