"""Dense numbering and the shapes of pattern the matcher supports."""

from __future__ import annotations

import datetime as dt
import re

from fixture_data import checkins_df, venues_df
from pyspark.sql import functions as F

from stopwise.operators import graph
from stopwise.schemas import EDGES, VERTICES
from stopwise.sources import graph_store


def test_dense_number_over_many_partitions(spark):
    values = [f"k{i:05d}" for i in range(0, 3000, 3)] + ["K", "a", "é", None]
    df = spark.createDataFrame([(v,) for v in values] * 2, "v string").repartition(7)
    got = {r.v: r.n for r in graph.dense_number(df, "v").collect()}
    expected = sorted({v for v in values if v is not None}, key=lambda s: s.encode())
    assert got == {v: i + 1 for i, v in enumerate(expected)}


def test_pattern_shapes(spark):
    g = graph.build_graph(checkins_df(spark), venues_df(spark))
    lone = graph.match_pattern(g, {"s": graph.Node("Stop", F.col("user_id") == 26)}, [])
    assert lone.count() == 5
    step = graph.match_pattern(g, {"s": graph.Node("Stop")}, [("s", "trajStep", "t")])
    assert step.count() == 18
    one_hop = graph.match_pattern(g, {"s": graph.Node("Stop"), "v": graph.Node("Venue", F.col("name") == "a")}, [("s", "isVenue", "v")])
    assert one_hop.count() == 6
    untyped = graph.match_pattern(
        g,
        {"s": graph.Node("Stop"), "x": graph.Node(), "k": graph.Node("Categories", F.col("name") == "Regional Airfield")},
        [("x", None, "k"), ("s", None, "x")],
    )
    assert untyped.count() == 6
    same = graph.match_pattern(g, {"a": graph.Node("Stop"), "b": graph.Node("Stop")}, [("a", "trajStep", "b"), ("a", "trajStep", "b")])
    assert same.count() == 18


def test_ids_unique_and_edges_resolve(spark):
    g = graph.build_graph(checkins_df(spark), venues_df(spark))
    ids = g.vertices.select("id")
    assert ids.distinct().count() == ids.count()
    ends = g.edges.select(F.col("src").alias("id")).union(g.edges.select(F.col("dst").alias("id"))).distinct()
    assert ends.join(ids, "id", "left_anti").count() == 0


def test_ids_of_growing_tables_are_not_broadcast(spark, tmp_path):
    nodes = spark.createDataFrame([(1, "Stop"), (2, "Stop")], "node_id long, label string")
    nodes = nodes.selectExpr("node_id", "'x' second_id", "7L user_id", "'2018-12-01' utctimestamp", "node_id tpos", "label")
    edges = spark.createDataFrame([(1, "trajStep", 2), (1, "trajStep", 3)], "src long, label string, dst long")
    # Read from files, whose size the planner goes by.
    nodes.write.parquet(f"{tmp_path}/nodes")
    edges.write.parquet(f"{tmp_path}/edges")
    nodes, edges = spark.read.parquet(f"{tmp_path}/nodes"), spark.read.parquet(f"{tmp_path}/edges")
    imported = graph_store.import_property_graph(nodes, edges)
    stepped = graph.match_pattern(imported, {"a": graph.Node("Stop"), "b": graph.Node("Stop")}, [("a", "trajStep", "b")])
    dangling = graph_store.dangling_edges(nodes, edges)
    for frame in (imported.edges, stepped, dangling):
        assert "Broadcast" not in frame._jdf.queryExecution().executedPlan().toString()
        assert frame.count() == 1


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stops_of_a_pattern_are_not_broadcast(spark):
    g = graph.build_graph(checkins_df(spark), venues_df(spark))
    found = graph.motif_sequence_starts(g)
    assert found.count() > 0
    assert "Broadcast" not in plan_of(found)


def test_round_trips_are_shared_by_the_tasks_of_the_graph(spark):
    stop = lambda i, tpos: (i, None, 1, dt.date(2020, 1, 1), tpos, "Stop")
    # Two stops share the first position, and the last stop is at a venue without a name as well.
    vertices = [stop(1, 1), stop(2, 1), stop(3, 2), stop(4, 3), (9, "v", None, None, None, "Venue"), (8, None, None, None, None, "Venue")]
    edges = [(i, 9, "isVenue") for i in (1, 2, 3, 4)] + [(4, 8, "isVenue"), (1, 8, "isVenue")]
    g = graph.Graph(spark.createDataFrame(vertices, VERTICES), spark.createDataFrame(edges, EDGES), tasks=5)
    found = graph.graph_daily_round_trips(g)
    assert sorted(map(tuple, found.collect())) == [(1, 4), (2, 4)]
    assert re.search(r"hashpartitioning\(user_id#\d+L?, day#\d+, 5\)", plan_of(found))
