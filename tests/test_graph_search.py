"""Shortest paths, flow ranks, recurring patterns and the model audit, against brute force on small inputs."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import functions as F

from stopwise.operators.audit import model_violations
from stopwise.operators.flow_rank import page_rank
from stopwise.operators.graph import Graph
from stopwise.operators.patterns import day_sequences, frequent_patterns
from stopwise.operators.shortest_paths import all_shortest_paths
from stopwise.schemas import EDGES, VERTICES

EDGE_TYPE = "src bigint, dst bigint"
PAIR_TYPE = "from_id bigint, to_id bigint"


def brute_paths(edges, pairs):
    """Every shortest path of each pair, by a search that keeps whole paths."""
    after = {}
    for a, b in set(edges):
        after.setdefault(a, []).append(b)
    found = set()
    for a, b in set(pairs):
        layer, seen = [(a,)], {a}
        while layer and not any(p[-1] == b for p in layer):
            layer = [p + (x,) for p in layer for x in after.get(p[-1], []) if x not in seen]
            seen |= {p[-1] for p in layer}
        found |= {(a, b, len(p) - 1, p) for p in layer if p[-1] == b and a != b}
    return found


def spark_paths(spark, edges, pairs):
    got = all_shortest_paths(spark.createDataFrame(edges, EDGE_TYPE), spark.createDataFrame(pairs, PAIR_TYPE)).collect()
    found = {(r.from_id, r.to_id, r.hops, tuple(r.path)) for r in got}
    assert len(found) == len(got)
    return found


def test_shortest_paths_on_chains_branches_and_loops(spark):
    chain = [(i, i + 1) for i in range(300)]
    # Two ways of equal length around a detour, a longer one, a loop back, a ring of its own and a node that leads to itself.
    detours = [(50, 900), (900, 901), (901, 53), (50, 910), (910, 911), (911, 912), (912, 913), (913, 53), (120, 60), (950, 951), (951, 950), (7, 7)]
    pairs = [(0, 300), (40, 60), (100, 70), (60, 40), (5, 6), (950, 951), (9, 9), (3, 999), (40, 60)]
    edges = chain + detours + chain[:20]
    got = spark_paths(spark, edges, pairs)
    assert got == brute_paths(edges, pairs)
    assert sum(p[:2] == (0, 300) for p in got) == 2


def test_shortest_paths_on_random_graphs(spark):
    rnd = random.Random(4)
    for nodes, links in ((30, 45), (12, 40)):
        edges = [(rnd.randrange(nodes), rnd.randrange(nodes)) for _ in range(links)]
        pairs = [(rnd.randrange(nodes), rnd.randrange(nodes)) for _ in range(25)]
        assert spark_paths(spark, edges, pairs) == brute_paths(edges, pairs)
    assert spark_paths(spark, [], [(1, 2)]) == set() == spark_paths(spark, [(1, 2)], [])


def test_page_rank_equals_the_solved_equations(spark):
    rnd = np.random.default_rng(3)
    n = 40
    weights = np.where(rnd.random((n, n)) < 0.1, rnd.integers(1, 30, (n, n)), 0)
    weights[:, 0] += 50  # a hub
    weights[[3, 0]] = 0  # no move leaves these
    out = weights.sum(axis=1)
    step = np.where(out[:, None] > 0, weights / np.maximum(out, 1)[:, None], 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * step.T, np.full(n, 0.15 / n))
    moves = [(f"v{a}", f"v{b}", int(weights[a, b])) for a, b in zip(*np.nonzero(weights), strict=True)]
    nodes = spark.createDataFrame([(f"v{i}",) for i in range(n)], "node string")
    got = {r.node: r.rank for r in page_rank(nodes, spark.createDataFrame(moves, "src string, dst string, moves bigint")).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[f"v{i}"] / exact[i] - 1) < 0.001 for i in range(n))


def test_page_rank_without_moves(spark):
    nodes = spark.createDataFrame([("a",), ("b",)], "node string")
    none = spark.createDataFrame([], "src string, dst string, moves bigint")
    assert [r.rank for r in page_rank(nodes, none).collect()] == [0.5, 0.5]
    assert page_rank(nodes.limit(0), none).count() == 0


def brute_patterns(sequences, one_in):
    held = Counter(p for s in sequences for p in {tuple(c) for n in range(2, len(s) + 1) for c in itertools.combinations(s, n)})
    return {p: n for p, n in held.items() if n * one_in >= len(sequences)}


def test_frequent_patterns(spark):
    rnd = random.Random(8)
    days = [[rnd.choice("AAABBCDE") for _ in range(rnd.randint(1, 8))] for _ in range(400)] + [["Z"]] * 50
    df = spark.createDataFrame([(d,) for d in days], "items array<string>")
    got = {tuple(r.pattern): r.days for r in frequent_patterns(df, one_in=20).collect()}
    assert got == brute_patterns(days, 20)
    nested = df.select(F.transform("items", lambda x: F.array(x)).alias("sequence"))
    mined = PrefixSpan(minSupport=22.5 / len(days), maxPatternLength=20).findFrequentSequentialPatterns(nested).collect()
    assert got == {tuple(x[0] for x in r.sequence): r.freq for r in mined if len(r.sequence) > 1}
    assert frequent_patterns(df.limit(0)).count() == 0
    assert frequent_patterns(df.where("items[0] = 'Z'")).count() == 0


def test_day_sequences_leave_out_unknown_types(spark):
    rows = [(1, 3, "2020-01-01 09:00:00", "b"), (1, 2, "2020-01-01 10:00:00", None), (1, 1, "2020-01-01 11:00:00", "a"), (1, 4, "2020-01-02 00:00:00", "a")]
    stops = spark.createDataFrame(rows, "user_id bigint, tpos bigint, ts string, cattype string").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    assert sorted(r["items"] for r in day_sequences(stops).collect()) == [["a"], ["a", "b"]]


def test_each_fault_of_a_graph_is_found(spark):
    stop = lambda i, user, tpos: (i, None, user, None, tpos, "Stop")
    named = lambda i, label: (i, f"n{i}", None, None, None, label)
    vertices = [stop(i, 1, i) for i in range(1, 9)] + [stop(9, 2, 90), stop(10, None, None)]
    vertices += [named(20, "Venue"), named(21, "Venue"), named(22, "Venue"), named(30, "Categories"), named(31, "Categories"), named(40, "Category"), named(41, "Category")]
    at = {i: 20 for i in range(1, 11)} | {2: 21}
    edges = [(a, b, "isVenue") for a, b in at.items() if a != 1] + [(3, 21, "isVenue"), (4, 30, "isVenue")]
    edges += [(20, 30, "hasCategory"), (21, 30, "hasCategory"), (21, 31, "hasCategory"), (30, 40, "subCategoryOf"), (31, 41, "subCategoryOf")]
    edges += [(1, 2, "trajStep"), (2, 3, "trajStep"), (2, 4, "trajStep"), (3, 5, "trajStep"), (4, 5, "trajStep")]
    edges += [(6, 9, "trajStep"), (8, 7, "trajStep"), (7, 10, "trajStep"), (5, 20, "trajStep")]
    graph = Graph(spark.createDataFrame(vertices, VERTICES), spark.createDataFrame(edges, EDGES))
    got = sorted((r.issue, r.id) for r in model_violations(graph).collect())
    assert got == [
        ("many_cattypes", 21), ("many_next", 2), ("many_previous", 5), ("many_venues", 3),
        ("no_cattype", 22), ("no_venue", 1), ("not_later", 8), ("other_user", 6),
    ]
