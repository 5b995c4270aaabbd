"""Synthetic check-ins drawn from a venue catalog, generated as a Spark table.

Users are numbered from 0; every user-day in ``[start, end)`` gets a uniform
number of visits in ``[min_visits, max_visits]``; visit ``k`` of ``n``
(counted from 0) goes to a uniformly drawn catalog venue at a time whose hour
is at most ``floor((k + 1) / n * 23)``, and times never go back within a day.
Positions ``tpos`` run 1, 2, ... per user across days.

Every draw is a hash of (seed, user, day, visit, purpose), so the same seed
gives the same rows on any cluster shape.  Rows are made by ``explode`` from
one row per user-day: nothing is generated on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.operators.graph import dense_number

SECONDS_PER_HOUR = 3600
# Latest hour a day's last visit may fall in.
LAST_HOUR = 23


def _draw(seed: int, *parts: Column) -> Column:
    """A non-negative pseudo-random long from the seed and the given parts."""
    return F.abs(F.xxhash64(F.lit(seed), *parts) % F.lit(1 << 62))


def generate_checkins(
    venues: DataFrame,
    users: int = 1000,
    start: str = "2018-12-01",
    end: str = "2018-12-31",
    min_visits: int = 1,
    max_visits: int = 6,
    seed: int = 42,
) -> DataFrame:
    """Synthetic check-ins in the ``checkins`` layout (id, user_id, venue_id, ts, tpos)."""
    spark = venues.sparkSession
    numbered = dense_number(venues, "venue_id", "vn")
    n_venues = numbered.count()
    n_days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    if n_venues == 0 or n_days <= 0 or users <= 0:
        return spark.createDataFrame([], "id long, user_id long, venue_id string, ts timestamp_ntz, tpos long")
    days = F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1))
    user_days = spark.range(users).select(F.col("id").alias("user_id"), F.explode(days).alias("day"))
    span = max_visits - min_visits + 1
    visits = F.lit(min_visits) + _draw(seed, F.col("user_id"), F.col("day"), F.lit("n")) % F.lit(span)
    user_days = user_days.withColumn("n", visits.cast("int"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    user_days = user_days.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long"))

    def visit(k: Column) -> Column:
        cap = F.floor((k + 1) / F.col("n") * LAST_HOUR)
        second = _draw(seed, F.col("user_id"), F.col("day"), k, F.lit("t")) % ((cap + 1) * SECONDS_PER_HOUR)
        venue = F.lit(1) + _draw(seed, F.col("user_id"), F.col("day"), k, F.lit("v")) % F.lit(n_venues)
        return F.struct(second.alias("s"), venue.alias("v"))

    ks = F.when(F.col("n") > 0, F.sequence(F.lit(0), F.col("n") - 1)).otherwise(F.array().cast("array<int>"))
    draws = user_days.select(
        "user_id",
        "day",
        "offset",
        F.transform(ks, visit).alias("_d"),
    )
    seconds = F.array_sort(F.transform("_d", lambda x: x["s"]))
    rows = draws.select(
        "user_id",
        "day",
        "offset",
        F.posexplode(F.arrays_zip(seconds.alias("s"), F.transform("_d", lambda x: x["v"]).alias("v"))).alias("k", "_x"),
    )
    stride = n_days * max_visits
    out = rows.select(
        (F.col("user_id") * F.lit(stride) + F.col("offset") + F.col("k")).alias("id"),
        "user_id",
        F.col("_x.v").alias("vn"),
        F.timestamp_add("SECOND", F.col("_x.s"), F.col("day").cast("timestamp_ntz")).alias("ts"),
        (F.col("offset") + F.col("k") + 1).alias("tpos"),
    )
    return out.join(numbered, "vn").select("id", "user_id", "venue_id", "ts", "tpos")
