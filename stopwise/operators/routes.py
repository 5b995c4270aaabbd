"""Fastest routes from every venue to the nearest of some venues, along moves that users made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.functions.geo import micros_between
from stopwise.operators.sequence import with_neighbour
from stopwise.session import settle


def fastest_moves(stops: DataFrame) -> DataFrame:
    """``(src, dst, micros)``: the least time of any user's move between two venues, if it is above zero.

    ``stops`` are numbered 1, 2, ... by ``tpos`` within each user.
    """
    pairs = with_neighbour(stops.select("user_id", "tpos", "venue_id", "ts"), ["user_id"], "tpos", ["venue_id", "ts"], name="_next", how="inner")
    moves = pairs.select(F.col("venue_id").alias("src"), F.col("_next.venue_id").alias("dst"), micros_between(F.col("ts"), F.col("_next.ts")).alias("micros"))
    return moves.where("micros > 0").groupBy("src", "dst").agg(F.min("micros").alias("micros"))


def fastest_routes(moves: DataFrame, targets: DataFrame) -> DataFrame:
    """``(node, micros, path)`` for every node with a route along ``moves(src, dst, micros)`` to one of ``targets(node)``.

    A target's route is itself, with no time.  Each round extends only the
    routes that the last one improved, backwards along the moves, and the
    rounds end when none improves.  All moves take time, so no path holds a
    node twice, and only its last node is a target.
    """
    links = settle(moves)
    routes = settle(targets.select("node", F.lit(0).cast("long").alias("micros"), F.array("node").alias("path"), F.lit(True).alias("fresh")).distinct())
    while routes.where("fresh").limit(1).count():
        ahead = routes.where("fresh").select(F.col("node").alias("dst"), F.col("micros").alias("_rest"), "path")
        found = links.join(ahead, "dst").groupBy(F.col("src").alias("node")).agg(
            F.min(F.struct((F.col("micros") + F.col("_rest")).alias("micros"), F.concat(F.array("src"), "path").alias("path"))).alias("found")
        )
        better = F.col("found").isNotNull() & (F.col("micros").isNull() | (F.col("found.micros") < F.col("micros")))
        pick = lambda name: F.when(better, F.col(f"found.{name}")).otherwise(F.col(name)).alias(name)
        routes = settle(routes.drop("fresh").join(found, "node", "full").select("node", pick("micros"), pick("path"), better.alias("fresh")))
    return routes.select("node", "micros", "path")
