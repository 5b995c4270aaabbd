"""Pruning rule edge cases: anchors, whole hours, negative speed, unknown venues."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stopwise.operators import cleaning, pruning
from stopwise.schemas import CHECKINS, VENUES

# Four venues on the equator: a at longitude 0, b at 0.01, c at 0.5, d at 1.
EQUATOR = [("a", "A", "Home", 0.0, 0.0), ("b", "B", "Home", 0.0, 0.01), ("c", "C", "Home", 0.0, 0.5), ("d", "D", "Home", 0.0, 1.0)]

# (id = tpos, venue, time on 2020-01-01)
WALK = [(1, "a", "08:00"), (2, "a", "09:00"), (3, "b", "08:59"), (4, "c", "09:59"), (5, "d", "10:00"),
        (6, "c", "10:30"), (7, "zz", "12:00"), (8, "d", "07:00"), (9, "a", "11:00")]


def _walk_df(spark):
    rows = [(i, 1, v, dt.datetime.fromisoformat(f"2020-01-01T{t}"), i) for i, v, t in WALK]
    return spark.createDataFrame(rows, CHECKINS)


@pytest.fixture(scope="module")
def venues(spark):
    return spark.createDataFrame(EQUATOR, VENUES)


def test_anchor_rule(spark, venues):
    located = cleaning.locate(_walk_df(spark), venues)
    kept = sorted((r.id, r.tpos) for r in pruning.prune_trajectories(located).collect())
    assert kept == [(1, 1), (6, 2), (8, 3), (9, 4)]


def test_rejects_carry_reason_and_anchor(spark, venues):
    got = sorted(tuple(r) for r in pruning.pruning_rejects(_walk_df(spark), venues).collect())
    assert got == [
        (2, 1, 2, "same_venue", 1),
        (3, 1, 3, "too_fast", 1),
        (4, 1, 4, "too_fast", 1),
        (5, 1, 5, "too_fast", 1),
        (7, 1, 7, "unknown_venue", None),
    ]


def test_exact_time_keeps_more(spark, venues):
    located = cleaning.locate(_walk_df(spark), venues)
    kept = [r.id for r in pruning.prune_trajectories(located, whole_hours=False).collect()]
    # 1.1 km in 59 minutes is slow enough once time is exact.
    assert 3 in kept


def test_speed_at_the_limit_drops(spark):
    # Two points 36 km apart along a meridian-free equator, one hour apart: exactly the limit.
    km_per_degree = 2 * 6371 * 3.141592653589793 / 360
    venues = spark.createDataFrame([("p", "P", "Home", 0.0, 0.0), ("q", "Q", "Home", 0.0, 36 / km_per_degree)], VENUES)
    rows = [(1, 1, "p", dt.datetime(2020, 1, 1, 8), 1), (2, 1, "q", dt.datetime(2020, 1, 1, 9), 2)]
    located = cleaning.locate(spark.createDataFrame(rows, CHECKINS), venues)
    legs = pruning.leg_metrics(located).collect()
    assert abs(legs[0].kmh - 36.0) < 1e-6
    kept = [r.id for r in pruning.prune_trajectories(located, max_kmh=legs[0].kmh).collect()]
    assert kept == [1]


def test_user_without_known_venue_and_empty_input(spark, venues):
    rows = [(1, 7, "zz", dt.datetime(2020, 1, 1, 8), 1)]
    located = cleaning.locate(spark.createDataFrame(rows, CHECKINS), venues)
    assert pruning.prune_trajectories(located).count() == 0
    empty = cleaning.locate(spark.createDataFrame([], CHECKINS), venues)
    assert pruning.prune_trajectories(empty).count() == 0


def test_prune_is_idempotent_and_leaves_no_adjacent_repeats(spark, small_dir):
    from stopwise.plans import jobs

    venues = jobs.read_venues(spark, small_dir)
    once = pruning.prune_trajectories(jobs.located_stops(spark, small_dir))
    twice = pruning.prune_trajectories(cleaning.locate(once, venues))
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    from stopwise.operators.sequence import position_within, with_neighbour

    ranked = position_within(once, ["user_id"], "tpos", "p")
    nb = with_neighbour(ranked, ["user_id"], "p", ["venue_id"], offset=1, name="nx", how="inner")
    assert nb.where(F.col("venue_id") == F.col("nx.venue_id")).count() == 0


def test_prune_ignores_partitioning(spark, small_dir):
    from stopwise.plans import jobs

    located = jobs.located_stops(spark, small_dir)
    base = sorted(tuple(r) for r in pruning.prune_trajectories(located).collect())
    one = sorted(tuple(r) for r in pruning.prune_trajectories(located.coalesce(1)).collect())
    spread = sorted(tuple(r) for r in pruning.prune_trajectories(located.repartition(13)).collect())
    assert base == one == spread


@pytest.mark.parametrize("block", [1, 2, 5, 64])
def test_block_parallel_equals_one_pass(spark, small_dir, block):
    from stopwise.plans import jobs

    located = jobs.located_stops(spark, small_dir)
    cols = ["id", "kept", "reason", "anchor_id"]
    one = sorted(map(tuple, pruning.prune_decisions(located).select(*cols).collect()))
    blocked = sorted(map(tuple, pruning.prune_decisions(located, block=block).select(*cols).collect()))
    assert blocked == one
    assert sorted(map(tuple, pruning.prune_trajectories(located, block=block).collect())) == sorted(
        map(tuple, pruning.prune_trajectories(located).collect())
    )


def test_block_parallel_on_stuck_and_fast_users(spark, venues):
    # One user stays at one venue for a long stretch, so blocks keep nothing and
    # must pass their anchor on; another alternates venues faster than the limit.
    rows = [(i, 1, "a", dt.datetime(2020, 1, 1) + dt.timedelta(hours=i), i) for i in range(1, 40)]
    rows += [(100 + i, 2, "ad"[i % 2], dt.datetime(2020, 1, 1) + dt.timedelta(minutes=50 * i), i) for i in range(1, 40)]
    rows += [(200, 1, "d", dt.datetime(2020, 1, 10), 40)]
    located = cleaning.locate(spark.createDataFrame(rows, CHECKINS), venues)
    cols = ["id", "kept", "reason", "anchor_id"]
    want = sorted(map(tuple, pruning.prune_decisions(located).select(*cols).collect()))
    for block in [1, 3, 7]:
        got = sorted(map(tuple, pruning.prune_decisions(located, block=block).select(*cols).collect()))
        assert got == want


def test_prune_ignores_arrow_batch_size(spark, small_dir):
    from stopwise.plans import jobs

    located = jobs.located_stops(spark, small_dir)
    base = sorted(tuple(r) for r in pruning.prune_decisions(located).select("id", "kept", "reason", "anchor_id").collect())
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        small = sorted(tuple(r) for r in pruning.prune_decisions(located).select("id", "kept", "reason", "anchor_id").collect())
        blocked = sorted(tuple(r) for r in pruning.prune_decisions(located, block=3).select("id", "kept", "reason", "anchor_id").collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert small == base == blocked


def test_long_stay_is_settled_in_few_rounds(spark, venues, monkeypatch):
    # One user stays at venue a over 50 blocks of 4 positions, then moves on.
    start = dt.datetime(2020, 1, 1)
    rows = [(i, 1, "a" if i < 200 else "bd"[i % 2], start + dt.timedelta(hours=5 * i), i) for i in range(210)]
    located = cleaning.locate(spark.createDataFrame(rows, CHECKINS), venues)
    scans, scan = [], pruning._scan
    monkeypatch.setattr(pruning, "_scan", lambda *a: scans.append(1) or scan(*a))
    kept = sorted(r.id for r in pruning.prune_decisions(located, block=4).where("kept").collect())
    assert kept == [0, *range(200, 210)] and len(scans) <= 4


def test_blocks_that_never_agree_with_the_first_scan(spark, venues, monkeypatch):
    # Two near venues in turn, every half hour: of three stops one is kept, and which one depends on the first.
    # Blocks of 4 begin at another one each, so every block waits for the one before.
    start, n = dt.datetime(2020, 1, 1), 52
    rows = [(i, 1, "ab"[i % 2], start + dt.timedelta(minutes=30 * i), i) for i in range(n)]
    rows += [(1000 + i, 2, "ac"[i % 2], start + dt.timedelta(hours=30 * i), i) for i in range(n)]
    located = cleaning.locate(spark.createDataFrame(rows, CHECKINS), venues)
    scanned, scan = [], pruning._scan
    monkeypatch.setattr(pruning, "_scan", lambda rows, *a: scanned.append(rows.count()) or scan(rows, *a))
    kept = sorted(r.id for r in pruning.prune_decisions(located, block=4).where("kept").collect())
    assert kept == [*range(0, n, 3), *range(1000, 1000 + n)]
    # Each round scans fewer stops than the one before, down to a single block.
    assert scanned[0] == 2 * n and len(scanned) > 5
    assert sorted(scanned, reverse=True) == scanned and scanned[-1] <= 8
