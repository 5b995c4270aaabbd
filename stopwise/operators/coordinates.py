"""Whether a venue's latitude and longitude are exchanged, judged by how fast users would have moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.functions.geo import DEFAULT_MAX_KMH, haversine_km, speed_kmh, whole_hours
from stopwise.operators.sequence import position_within, with_neighbour


def exchanged_coordinates(located: DataFrame, max_kmh: float = DEFAULT_MAX_KMH) -> DataFrame:
    """``(venue_id, legs, too_fast, too_fast_swapped)`` for venues whose longitude could be a latitude.

    A leg joins two consecutive stops of a user at different venues that both
    have a valid place.  ``too_fast`` counts a venue's legs that take no whole
    hour or reach ``max_kmh``; ``too_fast_swapped`` counts them with this
    venue's latitude and longitude exchanged.  Far fewer in the second count
    speak for an exchange.
    """
    place = ["venue_id", "lat", "lon"]
    ranked = position_within(located.select("user_id", "tpos", "ts", *place), ["user_id"], "tpos", "_pos")
    legs = with_neighbour(ranked, ["user_id"], "_pos", ["ts", *place], offset=-1, name="a", how="inner")
    legs = legs.select("a", F.struct(*place).alias("b"), whole_hours(F.col("a.ts"), F.col("ts")).alias("hours"))
    valid = lambda p: F.col(f"{p}.lat").between(-90, 90) & F.col(f"{p}.lon").between(-180, 180)
    legs = legs.where((F.col("a.venue_id") != F.col("b.venue_id")) & valid("a") & valid("b"))

    # Legs between the same two venues of equal hours are alike, which leaves few rows for busy venues.
    columns = [F.col(f"{p}.{c}").alias(f"{p}_{c}") for p in "ab" for c in place]
    legs = legs.groupBy(*columns, "hours").agg(F.count(F.lit(1)).alias("n"))
    a, b = (F.col("a_lat"), F.col("a_lon")), (F.col("b_lat"), F.col("b_lon"))
    fast = lambda x, y: (F.col("hours") == 0) | F.coalesce(speed_kmh(haversine_km(*x, *y), F.col("hours")) >= max_kmh, F.lit(False))
    end = lambda p, x, y: F.struct(
        F.col(f"{p}_venue_id").alias("venue_id"), F.col(f"{p}_lon").alias("lon"), fast(a, b).alias("stored"), fast(x, y).alias("swapped")
    )
    ends = legs.select("n", F.explode(F.array(end("a", a[::-1], b), end("b", a, b[::-1]))).alias("e")).where(F.col("e.lon").between(-90, 90))
    count = lambda c: F.sum(F.when(c, F.col("n")).otherwise(0))
    return ends.groupBy("e.venue_id").agg(
        F.sum("n").alias("legs"), count(F.col("e.stored")).alias("too_fast"), count(F.col("e.swapped")).alias("too_fast_swapped")
    )
