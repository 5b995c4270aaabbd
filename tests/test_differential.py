"""The path questions equal plain filters over the relation of all run pieces."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stopwise.operators import cleaning, paths
from stopwise.plans import jobs


@pytest.fixture(scope="module")
def stops(spark, small_dir):
    return cleaning.enrich(jobs.stops(spark, small_dir), jobs.read_venues(spark, small_dir)).cache()


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sequence_starts_are_pieces_of_the_pattern(stops):
    pieces = paths.subpaths(stops, "cattype", day_key=None, max_len=3)
    want = pieces.where((F.col("length") == 3) & (F.col("path") == F.array(*map(F.lit, ["Home", "Station", "Airport"]))))
    assert rows(paths.sequence_starts(stops)) == rows(want.select("user_id", "start_tpos"))


def test_best_path_is_the_greatest_qualifying_piece(stops):
    pieces = paths.subpaths(stops, "cattype")
    h = F.array_position("path", "Home")
    a = F.array_position("path", "Airport")
    ok = pieces.where((h > 0) & (a > 0) & (h < a))
    keyed = ok.select("user_id", F.dayofmonth("start_ts").alias("day_of_month"), F.transform("path", lambda x: F.struct(x.isNull(), x)).alias("k"), "path")
    best = keyed.groupBy("user_id", "day_of_month").agg(F.max_by("path", "k").alias("path"))
    assert rows(paths.same_day_best_path(stops)) == rows(best)


def test_closed_paths_are_longest_pieces_that_close(stops):
    pieces = paths.subpaths(stops, "venue_id").where(F.col("length") >= 2)
    longest = pieces.withColumn("m", F.max("length").over(Window.partitionBy("user_id", "start_ts"))).where("length = m")
    closes = F.col("path")[0].isNotNull() & (F.col("path")[0] == F.element_at("path", -1))
    assert rows(paths.closed_paths(stops)) == rows(longest.where(closes).select("user_id", "start_ts", "path"))


def test_longest_runs_are_the_longest_pieces(stops):
    pieces = paths.subpaths(stops, "category").where(F.col("length") >= 2)
    longest = pieces.withColumn("m", F.max("length").over(Window.partitionBy("user_id"))).where("length = m")
    want = longest.select("user_id", "start_ts", F.col("path")[0].alias("f"), F.element_at("path", -1).alias("l"))
    assert rows(paths.longest_day_run(stops)) == rows(want)


def test_answers_ignore_shuffle_partitions(spark, stops):
    questions = [paths.sequence_starts_by_user, paths.same_day_best_path, paths.closed_paths, paths.longest_day_run]
    base = [rows(q(stops)) for q in questions]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = [rows(q(stops.repartition(5))) for q in questions]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base


def test_long_runs_need_no_quadratic_memory(spark):
    """One user's 20,000 consecutive stops of one day; copies of every suffix would hold 200 million values."""
    n = 20_000
    labels = [["Home", "Station", "Home", "Cafe"][i % 4] for i in range(n - 1)] + ["Airport"]
    day = spark.range(n).select(
        F.lit(1).alias("user_id"),
        F.col("id").alias("tpos"),
        F.timestamp_seconds(F.col("id") + 1_500_012_000).alias("ts"),
        F.when(F.col("id") % (n - 1) == 0, "square").otherwise(F.col("id").cast("string")).alias("venue_id"),
        F.when(F.col("id") == n - 1, "Airport")
        .otherwise(F.element_at(F.array(*map(F.lit, labels[:4])), (F.col("id") % 4 + 1).cast("int")))
        .alias("cattype"),
    )
    # Stations are the greatest; each is followed by the same stops until the airport, which is less than a home.
    best = labels[1:]
    assert [r.path for r in paths.same_day_best_path(day, day_key=None).collect()] == [best]
    (closed,) = paths.closed_paths(day, day_key=None).collect()
    assert closed.path == ["square", *map(str, range(1, n - 1)), "square"]


def test_greatest_suffix_among_some_starts(spark):
    rnd = random.Random(3)
    cases = []
    for n in [1, 2, 3, 5, 9, 17, 40] * 40:
        period = [rnd.choice(["a", "b", None]) for _ in range(rnd.randint(1, 4))]
        values = (period * n)[:n] if rnd.random() < 0.7 else [rnd.choice("ab") for _ in range(n)]
        values[rnd.randrange(n)] = rnd.choice(["a", "b", "c", None])
        starts = sorted(rnd.sample(range(1, n + 1), rnd.randint(1, n)))
        cases.append((len(cases), values, starts))
    order = lambda suffix: [(v is None, v or "") for v in suffix]
    df = spark.createDataFrame(cases, "i int, v array<string>, s array<int>")
    got = df.select("i", paths._greatest_suffix(paths._null_last(F.col("v")), F.col("s")).alias("g")).collect()
    for r in got:
        _, values, starts = cases[r.i]
        assert [x.v for x in r.g] == max((values[s - 1 :] for s in starts), key=order)


def test_short_pieces_cross_blocks(spark, monkeypatch):
    """Pieces are whole wherever the blocks of positions end that runs are gathered in."""
    stops = spark.range(1, 41).selectExpr("id", "7L as user_id", "id as tpos", "timestamp_ntz'2020-01-01 00:00:00' as ts", "if(id % 5 = 0, null, concat('c', id)) as cattype")
    found = paths.subpaths(stops, "cattype", max_len=4)
    monkeypatch.setattr(paths, "PIECE_BLOCK", 8)
    name = lambda i: None if i % 5 == 0 else f"c{i}"
    want = {(s, n, tuple(name(i) for i in range(s, s + n))) for s in range(1, 41) for n in range(1, 5) if s + n <= 41}
    for pieces in (found, paths.subpaths(stops, "cattype", max_len=4)):
        got = [(r.start_tpos, r.length, tuple(r.path)) for r in pieces.collect()]
        assert len(got) == len(want) and set(got) == want
