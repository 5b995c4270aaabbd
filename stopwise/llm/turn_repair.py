"""Cheapest repair of conversations whose turns are out of order, missing or damaged.

A sound conversation has an optional system turn and then user and assistant
turns in pairs.  A repair reads the turns in order and gives each one an edit:

========  =======================================================  ====
``K``     keep the turn, if its role may stand here                0
``R``     change its role to user or assistant                     1
``D``     delete it; blank and repeated turns must be deleted      2
``I``     insert an empty user or assistant turn (before or after)  5
========  =======================================================  ====

A truncated turn that stays costs 5 more.  Repairs are ways through a lattice
whose nodes are (turns read, last role written).  Two searches, from the start
and from the end, meet in the middle; all crossings of the least cost are
finished, and the least audit (the edits' letters in order) among them wins.

Long conversations are searched in blocks of turns.  What a block hands on is
the best repair so far for each role that can be last.  A block never ends
with an insertion, so no audit handed on is the beginning of another, and the
least audit of the whole is made of least parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\v\f\r"
#: Last role written: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
WRITTEN = {NONE: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
#: Turns searched at once.
BLOCK = 256
#: A repair that is dearer than another by more than this never wins later: two insertions and a role make up for any last role.
MARGIN = 20


def lattice(turns: list[tuple[str, str]], last: bool) -> tuple[dict, dict]:
    """Edges leaving and entering each node ``(turns read, last role)``, as ``(node, cost, edit)``.

    ``turns`` are pairs of a role's first letter and a fault.  Only the last
    block may insert after its last turn.
    """
    leaving, entering = {}, {}

    def edge(a: tuple, b: tuple, cost: int, edit: str) -> None:
        leaving.setdefault(a, []).append((b, cost, edit))
        entering.setdefault(b, []).append((a, cost, edit))

    for p in range(len(turns) + 1):
        for q in range(4):
            if p < len(turns):
                initial, fault = turns[p]
                edge((p, q), (p + 1, q), DELETE, "D")
                if fault not in ("blank", "duplicate"):
                    extra = TRUNCATED if fault else 0
                    if (q, initial) in KEPT:
                        edge((p, q), (p + 1, KEPT[q, initial]), extra, "K")
                    edge((p, q), (p + 1, WRITTEN[q]), REROLE + extra, "R")
            if p < len(turns) or last:
                edge((p, q), (p, WRITTEN[q]), INSERT, "I")
    return leaving, entering


def meet(edges: tuple[dict, dict], starts: dict, goals: list, limit: float) -> tuple | None:
    """Least ``(cost, audit)`` from any start to any goal, or None above ``limit``.

    ``starts`` gives each start node the cost and text to begin with.  Nodes
    of equal cost are settled in the order of turns, since an edge that costs
    nothing always reads a turn; so a node's text is final once it is settled.
    """
    labels = (dict(starts), {node: (0, "") for node in goals})
    settled: tuple[dict, dict] = ({}, {})
    heaps: tuple[list, list] = ([], [])
    for side, sign in ((0, 1), (1, -1)):
        for node, (cost, _) in labels[side].items():
            heappush(heaps[side], (cost, sign * node[0], node))
    best = (limit, "~")
    while heaps[0] or heaps[1]:
        # A search that has run out has settled all it can reach; the other one then goes on alone.
        if sum(heap[0][0] for heap in heaps if heap) > best[0]:
            break
        side = int(not heaps[0] or (heaps[1] != [] and heaps[1][0][0] <= heaps[0][0][0]))
        cost, _, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        text = labels[side][node][1]
        settled[side][node] = cost, text
        if side == 1 and node in starts:  # starts have costs of their own, so the first search may not have come to this one
            best = min(best, (starts[node][0] + cost, starts[node][1] + text))
        joined = [(node, 0, "")] + edges[side].get(node, [])
        for other, more, edit in joined:
            if other in settled[1 - side]:
                far, rest = settled[1 - side][other]
                best = min(best, (cost + more + far, text + edit + rest if side == 0 else rest + edit + text))
            label = (cost + more, text + edit if side == 0 else edit + text)
            if other not in settled[side] and (other not in labels[side] or label < labels[side][other]):
                labels[side][other] = label
                heappush(heaps[side], (label[0], (1, -1)[side] * other[0], other))
    return None if best[1] == "~" else best


def advance(states: dict[int, tuple[int, str]], turns: list[tuple[str, str]], last: bool) -> dict[int, tuple[int, str]]:
    """Best ``(cost, audit)`` for each last role after ``turns``; after the last block, of the whole repair."""
    edges = lattice(turns, last)
    low = min(cost for cost, _ in states.values())
    # Audits so far stand as one character each, in their order.
    held = sorted(states.items(), key=lambda s: s[1][1])
    starts = {(0, q): (cost - low, chr(i)) for i, (q, (cost, _)) in enumerate(held)}
    n = len(turns)
    found, limit = {}, float("inf")
    for goals in [[ASSISTANT, NONE]] if last else [[ASSISTANT], [USER], [SYSTEM], [NONE]]:
        best = meet(edges, starts, [(n, q) for q in goals], limit)
        if best:
            found[goals[0]] = best[0] + low, held[ord(best[1][0])][1][1] + best[1][1:]
            limit = min(limit, best[0] + MARGIN)
    return found


def best_repair(turns: Iterator[tuple[str, str]], block: int = BLOCK) -> tuple[int, str]:
    """``(cost, audit)`` of the cheapest repair of a conversation; the least audit among equally cheap ones."""
    states = {NONE: (0, "")}
    held = list(islice(turns, block))
    while following := list(islice(turns, block)):
        states, held = advance(states, held, False), following
    return advance(states, held, True)[ASSISTANT]


def fault_of(role: str, text: str, seen: set[bytes]) -> str:
    """The first fault of a turn: blank, duplicate, truncated, or an empty string; ``seen`` holds the turns before it."""
    digest = hashlib.blake2b(f"{role}\0{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
    repeated = digest in seen
    seen.add(digest)
    body = text.rstrip(SPACE)
    return "blank" if not body else "duplicate" if repeated else "" if body[-1] in ".!?" else "truncated"


def _turns_of(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Consecutive rows of one ``conv_id`` as ``(conv_id, rows)``; rows that are not read are skipped."""
    row = next(rows, None)
    while row:
        conv = row[0]

        def own() -> Iterator[tuple]:
            nonlocal row
            while row and row[0] == conv:
                current, row = row, next(rows, None)
                yield current

        turns = own()
        yield conv, turns
        for _ in turns:
            pass


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def _clean(turns: DataFrame) -> DataFrame:
    return turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    )


PLAN = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])


def plan_repairs(turns: DataFrame, block: int = BLOCK) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns(conv_id, turn, role, text)``.

    Turns are read in order of turn, role and text, nulls first; null roles and
    texts count as one space, and other columns are ignored.  ``gaps`` counts
    the missing numbers between the first and last turn, and ``illegal`` the
    neighbours whose roles do not follow each other.  Rows without ``conv_id``
    are one conversation.  A conversation is read as a stream, of which only
    its audits and a digest of each turn are held.
    """

    def plan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in _turns_of(rows):
            numbers: list[int] = []
            seen: set[bytes] = set()
            count = dict.fromkeys(("blank", "duplicate", "truncated", "", "illegal", "numbers"), 0)

            def marked() -> Iterator[tuple[str, str]]:
                before = None
                for _, turn, role, text in own:
                    if turn is not None and (not numbers or turn != numbers[-1]):
                        count["numbers"] += 1
                        numbers[1:] = [turn]
                    initial, fault = role[:1], fault_of(role, text, seen)
                    count[fault] += 1
                    count["illegal"] += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    yield initial, fault

            cost, audit = best_repair(marked(), block)
            gaps = numbers[-1] - numbers[0] + 1 - count["numbers"] if numbers else 0
            yield conv, gaps, count["blank"], count["duplicate"], count["truncated"], count["illegal"], cost, audit

    ordered = _clean(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kinds = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    return ordered.mapInArrow(lambda batches: _batches(plan(_rows(batches)), PLAN), kinds)


REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns ``(conv_id, place, role, text)``, numbered from 1 in each conversation.

    ``plans`` comes from ``plan_repairs`` on the same turns.  The rows of a
    conversation lie together in order.
    """

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in _turns_of(rows):
            audit = next(own)[3]
            place, last = 0, NONE
            for edit in audit:
                role, text = ("", "") if edit == "I" else next(own)[2:4]
                if edit == "D":
                    continue
                last = KEPT[last, role[:1]] if edit == "K" else WRITTEN[last]
                place += 1
                yield conv, place, role if edit == "K" else ("user", "assistant")[last == ASSISTANT], text

    head = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("_kind"))
    both = head.unionByName(_clean(turns).withColumn("_kind", F.lit(1)))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "_kind", "turn", "role", "text").drop("_kind")
    return ordered.mapInArrow(lambda batches: _batches(repaired(_rows(batches)), REPAIRED), "conv_id bigint, place bigint, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; ``repaired`` must come straight from ``apply_repairs``."""

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, own in _turns_of(rows):
            code = hashlib.sha256()
            for _, place, role, text in own:
                code.update(("\n" * (place > 1) + f"{role}:{text}").encode())
            yield conv, code.hexdigest()

    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    return repaired.mapInArrow(lambda batches: _batches(digest(_rows(batches)), schema), "conv_id bigint, repaired_sha256 string")
