"""The two-level ordered scans agree with plain per-key windows at any block size."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stopwise.operators.sequence import blocked_scan, position_within, with_neighbour, with_runs


@pytest.fixture(scope="module")
def sample(spark):
    rnd = random.Random(7)
    rows = []
    # One hot key with many rows and sparse positions, plus small keys; values include nulls.
    for key, n in [(1, 700), (2, 5), (3, 1), (4, 40)]:
        positions = sorted(rnd.sample(range(-50, 5000), n))
        for p in positions:
            rows.append((key, p, rnd.choice([None, 1, 2, 3, 10, 20])))
    return spark.createDataFrame(rows, "k long, p long, v long")


@pytest.mark.parametrize("block", [1, 3, 64, 1 << 16])
def test_position_matches_row_number(sample, block):
    got = position_within(sample, ["k"], "p", "pos", block=block)
    want = sample.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("p")))
    assert sorted(map(tuple, got.select("k", "p", "pos").collect())) == sorted(map(tuple, want.select("k", "p", "pos").collect()))


@pytest.mark.parametrize("how", ["min", "max", "sum"])
@pytest.mark.parametrize("following", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_scan_matches_window(sample, how, following, inclusive):
    agg = {"min": F.min, "max": F.max, "sum": F.sum}[how]
    w = Window.partitionBy("k").orderBy("p")
    if following:
        w = w.rowsBetween(0 if inclusive else 1, Window.unboundedFollowing)
    else:
        w = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    want = sample.withColumn("s", agg("v").over(w))
    if how == "sum":
        want = want.withColumn("s", F.coalesce("s", F.lit(0)))
    got = blocked_scan(sample, ["k"], "p", F.col("v"), how, following, inclusive, name="s", block=16)
    assert sorted(map(tuple, got.select("k", "p", "s").collect())) == sorted(map(tuple, want.select("k", "p", "s").collect()))


def test_suffix_scan_reads_each_block_once(sample):
    # Frames that end at the last row take time that grows with the square of a block.
    scanned = blocked_scan(sample, ["k"], "p", F.col("v"), "min", following=True)
    plan = scanned._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_runs_are_islands(spark):
    import datetime as dt

    day = dt.datetime(2018, 12, 1, 10)
    rows = [(1, 1, day), (1, 2, day), (1, 4, day), (1, 5, dt.datetime(2018, 12, 2)), (1, 6, dt.datetime(2019, 1, 2))]
    df = spark.createDataFrame(rows, "user_id long, tpos long, ts timestamp_ntz")
    by_dom = with_runs(df, "day_of_month", block=2).groupBy("dkey", "run").agg(F.sort_array(F.collect_list("tpos")).alias("t"))
    assert sorted(r.t for r in by_dom.collect()) == [[1, 2], [4], [5, 6]]
    by_date = with_runs(df, "date", block=2).groupBy("dkey", "run").agg(F.sort_array(F.collect_list("tpos")).alias("t"))
    assert sorted(r.t for r in by_date.collect()) == [[1, 2], [4], [5], [6]]


@pytest.mark.parametrize("block", [1, 3, 1 << 16])
@pytest.mark.parametrize("offset", [1, -1])
def test_neighbours_across_blocks(spark, block, offset):
    rows = [(k, p) for k, n in [(1, 20), (2, 1), (3, 4)] for p in range(1, n + 1)] + [(None, 1), (None, 2), (4, None)]
    df = spark.createDataFrame([(k, p, f"{k}-{p}") for k, p in rows], "k long, p long, v string")
    found = with_neighbour(df, ["k"], "p", ["v"], offset=offset, name="n", block=block)
    want = {(k, p, f"{k}-{p + offset}" if k and p and (k, p + offset) in rows else None) for k, p in rows}
    got = [(r.k, r.p, r.n and r.n.v) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want
    inner = with_neighbour(df, ["k"], "p", ["v"], offset=offset, name="n", how="inner", block=block)
    assert {(r.k, r.p, r.n.v) for r in inner.collect()} == {w for w in want if w[2]}
    # Rows are shuffled once, not once for each side of a join.
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
