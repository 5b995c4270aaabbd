"""Which orders of venue types recur across days, found level by level.

A day holds a pattern if the pattern's elements occur in it in that order,
with or without other stops between.  Matching each element at its earliest
place is enough, so a day that holds a pattern is fully described by what is
left of it after that place.  Equal remainders are merged and counted, which
keeps the table of each level far smaller than the days that it stands for.
A pattern can only be frequent if its beginning is, so each level extends the
frequent patterns of the one before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.session import settle


def day_sequences(stops: DataFrame, column: str = "cattype") -> DataFrame:
    """``(user_id, day, items)``: the values of ``column`` of each user-day in order of tpos, nulls left out."""
    return (
        stops.where(F.col(column).isNotNull())
        .groupBy("user_id", F.to_date("ts").alias("day"))
        .agg(F.sort_array(F.collect_list(F.struct("tpos", F.col(column).alias("v")))).alias("_a"))
        .select("user_id", "day", F.transform("_a", lambda x: x["v"]).alias("items"))
    )


def frequent_patterns(sequences: DataFrame, one_in: int = 100) -> DataFrame:
    """``(pattern, days)``: orders of two or more items held by at least one in ``one_in`` sequences.

    ``sequences`` has an array column ``items``.  ``days`` counts the sequences
    that hold the pattern, each once.  Patterns may have any length and repeat
    items; an empty table has none.
    """
    merged = settle(sequences.groupBy("items").agg(F.count(F.lit(1)).alias("days")))
    total = merged.agg(F.sum("days")).first()[0] or 0
    enough = F.col("days") * one_in >= total

    rest = merged.select(F.array().cast("array<string>").alias("pattern"), F.col("items").alias("rest"), "days")
    levels = []
    while True:
        longer = rest.select("pattern", "rest", "days", F.explode(F.array_distinct("rest")).alias("_next"))
        after = F.slice("rest", (F.array_position("rest", F.col("_next")) + 1).cast("int"), F.size("rest"))
        extended = settle(
            longer.select(F.array_append("pattern", F.col("_next")).alias("pattern"), after.alias("rest"), "days")
            .groupBy("pattern", "rest")
            .agg(F.sum("days").alias("days"))
        )
        frequent = settle(extended.groupBy("pattern").agg(F.sum("days").alias("days")).where(enough))
        if frequent.isEmpty():
            break
        levels.append(frequent)
        rest = extended.where(F.size("rest") > 0).join(frequent.select("pattern"), "pattern", "left_semi")
    return reduce(DataFrame.unionByName, levels[1:], (levels or [frequent])[0].where(F.size("pattern") > 1))
