"""Forecast of a user's next venue from earlier stops.

Three lists are weighed: the venues that the user visits most, those that the
user went to most from the venue just left, and, where these do not suffice,
those that all users visit most.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.operators.sequence import with_neighbour

#: What the user did after the same venue counts in full only once it rests on many more moves than this.
CAUTION = 50
#: The visits of all users only order what the user's own stops leave open.
CROWD = 1e-6
#: A user's habits are summed up anew whenever the trajectory has grown by an eighth.
GROWTH = 9 / 8


def _most_visited(counts: DataFrame, keys: list[str], size: int, caution: int, name: str) -> DataFrame:
    """For each of ``keys`` the ``size`` venues with the greatest ``n``, with their share of all."""
    group = Window.partitionBy(*keys)
    order = F.row_number().over(group.orderBy(F.desc("n"), "venue_id"))
    shares = counts.select(*keys, "venue_id", (F.col("n") / (F.sum("n").over(group) + caution)).alias("share"), order.alias("_rank"))
    return shares.where(F.col("_rank") <= size).groupBy(*keys).agg(F.collect_list(F.struct("venue_id", "share")).alias(name))


def _likeliest(weighed: Column, size: int) -> Column:
    """The ``size`` venues with the greatest sums of shares; equal sums by venue."""
    venues = F.array_distinct(F.transform(weighed, lambda w: w["venue_id"]))
    total = lambda v: F.aggregate(F.filter(weighed, lambda w: w["venue_id"] == v), F.lit(0.0), lambda s, w: s + w["share"])
    ranked = F.array_sort(F.transform(venues, lambda v: F.struct((-total(v)).alias("order"), v.alias("venue_id"))))
    return F.transform(F.slice(ranked, 1, size), lambda r: r["venue_id"])


def next_venues(stops: DataFrame, venues: DataFrame, since: dt.datetime, size: int = 5) -> DataFrame:
    """``(id, user_id, candidates)``: the ``size`` likeliest venues of each stop from ``since`` on that is not its user's first.

    ``stops`` are numbered 1, 2, ... by ``tpos`` within each user, and no
    stop is at the venue of the one before.  A forecast uses stops of all
    users before ``since`` and the user's own earlier ones.  Of these, it
    leaves out the few since the trajectory last grew by an eighth, so a user
    with n stops is summed up about log n times.  Candidates differ from
    each other and from the venue just left; there are fewer only if
    ``venues`` has no more.
    """
    size_ = size + 1  # the venue just left may be among them
    level = F.floor(F.log(F.col("tpos").cast("double")) / math.log(GROWTH))
    before = F.col("ts") < F.lit(since).cast("timestamp_ntz")
    rows = stops.select("id", "user_id", "tpos", "venue_id", before.alias("past"), level.alias("level"))
    rows = with_neighbour(rows, ["user_id"], "tpos", ["venue_id", "past"], offset=-1, name="_last").withColumn("left", F.col("_last.venue_id"))
    cases = rows.where("not past and _last is not null").select("id", "user_id", "level", "left")

    known = rows.groupBy("user_id", "venue_id", F.when(F.col("past"), -1).otherwise(F.col("level")).alias("known")).agg(F.count(F.lit(1)).alias("n"))
    habits = cases.select("user_id", "level").distinct().join(known, "user_id").where("known < level")
    habits = _most_visited(habits.groupBy("user_id", "level", "venue_id").agg(F.sum("n").alias("n")), ["user_id", "level"], size_, 0, "habits")
    moves = rows.where("past and _last.past").groupBy("user_id", "left", "venue_id").agg(F.count(F.lit(1)).alias("n"))
    moves = _most_visited(moves, ["user_id", "left"], size_, CAUTION, "moves")

    visits = rows.where("past").groupBy("venue_id").agg(F.count(F.lit(1)).alias("n"))
    crowd = venues.select("venue_id").where("venue_id is not null").distinct().join(visits, "venue_id", "left")
    crowd = crowd.select("venue_id", F.coalesce("n", F.lit(0)).alias("n")).orderBy(F.desc("n"), "venue_id").limit(2 * size_).collect()
    most = max((r.n for r in crowd), default=0) + 1
    kind = "array<struct<venue_id:string,share:double>>"
    everyone = F.array(*[F.struct(F.lit(r.venue_id).alias("venue_id"), F.lit(CROWD * r.n / most).alias("share")) for r in crowd]).cast(kind)

    found = cases.join(habits, ["user_id", "level"], "left").join(moves, ["user_id", "left"], "left")
    nothing = F.array().cast(kind)
    weighed = F.concat(F.coalesce("habits", nothing), F.coalesce("moves", nothing), everyone)
    found = found.withColumn("weighed", F.filter(weighed, lambda w: w["venue_id"] != F.col("left")))
    return found.select("id", "user_id", _likeliest(F.col("weighed"), size).alias("candidates"))
