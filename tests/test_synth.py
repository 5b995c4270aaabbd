"""Invariants of the synthetic check-in generator."""

from __future__ import annotations

import pytest
from fixture_data import venues_df
from pyspark.sql import Window
from pyspark.sql import functions as F

from stopwise.operators.synth import generate_checkins


@pytest.fixture(scope="module")
def generated(spark):
    return generate_checkins(venues_df(spark), users=40, start="2018-12-30", end="2019-01-03", min_visits=1, max_visits=6, seed=3)


def test_counts_and_keys(generated):
    rows = generated.collect()
    assert len({r.id for r in rows}) == len(rows)
    assert len({(r.user_id, r.tpos) for r in rows}) == len(rows)
    per_day = generated.groupBy("user_id", F.to_date("ts")).count().collect()
    assert len(per_day) == 40 * 4
    assert all(1 <= r["count"] <= 6 for r in per_day)
    assert {r.user_id for r in rows} == set(range(40))
    assert {r.venue_id for r in rows} <= set("hkscma")


def test_positions_follow_time(generated):
    w = Window.partitionBy("user_id").orderBy("tpos")
    checked = generated.withColumn("prev", F.lag("ts").over(w)).withColumn("rn", F.row_number().over(w))
    assert checked.where(F.col("prev") > F.col("ts")).count() == 0
    assert checked.where(F.col("rn") != F.col("tpos")).count() == 0


def test_hour_caps(generated):
    day = Window.partitionBy("user_id", F.to_date("ts"))
    k = F.row_number().over(day.orderBy("tpos")) - 1
    n = F.count(F.lit(1)).over(day)
    capped = generated.withColumn("k", k).withColumn("n", n)
    assert capped.where(F.hour("ts") > F.floor((F.col("k") + 1) / F.col("n") * 23)).count() == 0


def test_same_seed_same_rows(spark, generated):
    again = generate_checkins(venues_df(spark), users=40, start="2018-12-30", end="2019-01-03", seed=3)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, generated.collect()))
    other = generate_checkins(venues_df(spark), users=40, start="2018-12-30", end="2019-01-03", seed=4)
    assert sorted(map(tuple, other.collect())) != sorted(map(tuple, generated.collect()))


def test_empty_ranges(spark):
    assert generate_checkins(venues_df(spark), users=5, start="2019-01-01", end="2019-01-01").count() == 0
