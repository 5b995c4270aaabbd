"""Cleaning and preparation of raw check-ins.

The raw table repeats whole rows, stores a second row at an occupied
(user, position), and carries nulls and unknown venues.  Every function here
is a plain DataFrame transformation; the deduplications are aggregations, so
Spark combines copies inside each map task before anything is shuffled and a
key repeated billions of times costs one row per task, not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _valid_rows(log: DataFrame) -> DataFrame:
    return log.where(F.col("user_id").isNotNull() & F.col("tpos").isNotNull() & F.col("utc_ts").isNotNull())


def dedupe_log(log: DataFrame) -> DataFrame:
    """One raw row per (user_id, tpos): the one with the lowest checkin_id.

    Rows missing user, position or time are dropped; exact copies share a
    checkin_id, so they collapse into the same winner.
    """
    best = (
        _valid_rows(log)
        .groupBy("user_id", "tpos")
        .agg(F.min(F.struct("checkin_id", "venue_id", "utc_ts", "loaded_at")).alias("r"))
    )
    return best.select(
        F.col("r.checkin_id").alias("checkin_id"),
        "user_id",
        F.col("r.venue_id").alias("venue_id"),
        F.col("r.utc_ts").alias("utc_ts"),
        "tpos",
        F.col("r.loaded_at").alias("loaded_at"),
    )


def stops_from_log(log: DataFrame) -> DataFrame:
    """Clean raw check-ins into the ``checkins`` layout, one stop per (user, position)."""
    best = (
        _valid_rows(log)
        .groupBy("user_id", "tpos")
        .agg(F.min(F.struct("checkin_id", "venue_id", "utc_ts")).alias("r"))
    )
    return best.select(
        F.col("r.checkin_id").alias("id"),
        "user_id",
        F.col("r.venue_id").alias("venue_id"),
        F.col("r.utc_ts").alias("ts"),
        "tpos",
    )


def enrich(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Add category and cattype; stops at null or unknown venues keep nulls.

    The venue side is left to Spark's size check: small catalogs are
    broadcast, large ones take a sort-merge join whose hot venue partitions
    adaptive execution splits.
    """
    return checkins.join(venues.select("venue_id", "category", "cattype"), "venue_id", "left").select(
        *checkins.columns, "category", "cattype"
    )


def locate(checkins: DataFrame, venues: DataFrame) -> DataFrame:
    """Add every venue attribute, dropping stops whose venue is unknown."""
    return checkins.join(venues, "venue_id", "inner").select(
        *checkins.columns, "category", "cattype", "lat", "lon"
    )


def distinct_users(log: DataFrame) -> DataFrame:
    """Every non-null user with at least one check-in."""
    return log.where(F.col("user_id").isNotNull()).select("user_id").distinct()


def user_trajectories(checkins: DataFrame, user_ids: list[int] | None = None) -> DataFrame:
    """Each selected user's whole trajectory as one array ordered by tpos.

    The result holds a user in one row by definition; callers that only need
    neighbours should use ``operators.sequence`` instead.
    """
    if user_ids is not None:
        checkins = checkins.where(F.col("user_id").isin(list(user_ids)))
    return checkins.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("tpos", "id", "venue_id", "ts"))).alias("stops")
    )


def quality_report(log: DataFrame, venues: DataFrame) -> DataFrame:
    """Counts of each defect in the raw check-in table, always seven rows.

    repeated_row       rows beyond the first of each group of identical rows
    null_user, null_tpos, null_time, null_venue
    unknown_venue      non-null venue ids the catalog does not hold
    position_conflict  distinct rows sharing a (user_id, tpos), all but one each
    """
    known = venues.select("venue_id").distinct().withColumn("_known", F.lit(True))
    flagged = log.join(known, "venue_id", "left")
    simple = flagged.agg(
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("null_user"),
        F.count(F.when(F.col("tpos").isNull(), 1)).alias("null_tpos"),
        F.count(F.when(F.col("utc_ts").isNull(), 1)).alias("null_time"),
        F.count(F.when(F.col("venue_id").isNull(), 1)).alias("null_venue"),
        F.count(F.when(F.col("venue_id").isNotNull() & F.col("_known").isNull(), 1)).alias("unknown_venue"),
    )
    simple = simple.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("issue"), F.col(c).alias("rows"))
                    for c in ["null_user", "null_tpos", "null_time", "null_venue", "unknown_venue"]
                ]
            )
        ).alias("r")
    ).select("r.issue", "r.rows")

    copies = log.groupBy(*log.columns).count()
    repeated = copies.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("rows")).select(
        F.lit("repeated_row").alias("issue"), "rows"
    )
    conflicts = (
        copies.where(F.col("user_id").isNotNull() & F.col("tpos").isNotNull())
        .groupBy("user_id", "tpos")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("rows"))
        .select(F.lit("position_conflict").alias("issue"), "rows")
    )
    return repeated.unionByName(simple).unionByName(conflicts)


def unknown_venue_references(log: DataFrame, venues: DataFrame) -> DataFrame:
    """Venue ids used by check-ins but absent from the catalog, with use counts."""
    used = log.where(F.col("venue_id").isNotNull())
    unknown = used.join(venues.select("venue_id"), "venue_id", "left_anti")
    return unknown.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_id").alias("users"),
    )


def category_type_conflicts(venues: DataFrame) -> DataFrame:
    """Fine categories the catalog files under two or more coarse cattypes.

    ``chosen`` is the cattype of the category's lowest venue id, which is the
    one the graph keeps.
    """
    typed = venues.where(F.col("category").isNotNull() & F.col("cattype").isNotNull())
    per_category = typed.groupBy("category").agg(
        F.array_sort(F.collect_set("cattype")).alias("cattypes"),
        F.min(F.struct("venue_id", "cattype")).alias("first"),
    )
    return per_category.where(F.size("cattypes") >= 2).select(
        "category", "cattypes", F.col("first.cattype").alias("chosen")
    )


def user_activity_profile(stops: DataFrame, venues: DataFrame) -> DataFrame:
    """Per user: stops, active calendar days, distinct venues, stops at unknown venues, first and last time.

    A venue is unknown when ``venues`` has no row for it, whatever that row's
    category; so is a null venue.  One aggregation with partial combining; the distinct counts are planned by
    Spark as a two-level aggregate, so a very active user is still summed
    across many tasks.
    """
    known = venues.select("venue_id").distinct().withColumn("_known", F.lit(True))
    return stops.join(known, "venue_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.countDistinct(F.to_date("ts")).alias("active_days"),
        F.countDistinct("venue_id").alias("venues"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_venue_stops"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
