"""Checking a trajectory graph against its model before questions are asked of it.

The model: every stop is at one venue, every venue leads to one cattype
through its category, and a user's stops form one chain that moves forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopwise.operators.graph import Graph, dealt
from stopwise.schemas import CATEGORIES, CATEGORY, HAS_CATEGORY, IS_VENUE, STOP, SUB_CATEGORY_OF, TRAJ_STEP, VENUE


def _issues(named: dict[str, Column]) -> Column:
    """One row for each name whose condition holds."""
    return F.explode(F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in named.items()])))


def model_violations(graph: Graph) -> DataFrame:
    """``(issue, id)`` for every vertex and every rule of the model that it breaks.

    ``no_venue``, ``many_venues``: a stop linked to no venue, or to several.
    ``no_cattype``, ``many_cattypes``: a venue that leads to no cattype, or to
    several, through its categories.  ``many_next``, ``many_previous``: a stop
    with several next or previous stops.  ``other_user``, ``not_later``: a stop
    whose next stop belongs to another user, or has no greater position; nulls
    break neither.  ``graph.edges`` must be distinct, as ``import_edges``
    leaves them.
    """
    ends = graph.vertices.select("id", "label", "user_id", "tpos")
    source = dealt(ends.select(F.col("id").alias("src"), F.struct("label", "user_id", "tpos").alias("a")), graph.tasks, "src")
    target = dealt(ends.select(F.col("id").alias("dst"), F.struct("label", "user_id", "tpos").alias("b")), graph.tasks, "dst")
    typed = graph.edges.withColumnRenamed("label", "type").join(source, "src").join(target, "dst")

    at_venue = (F.col("type") == IS_VENUE) & (F.col("b.label") == VENUE)
    step = (F.col("type") == TRAJ_STEP) & (F.col("b.label") == STOP)
    leaving = (
        dealt(typed.where((F.col("a.label") == STOP) & (at_venue | step)), graph.tasks, "src")
        .groupBy(F.col("src").alias("id"))
        .agg(
            F.count_if(at_venue).alias("venues"),
            F.count_if(step).alias("next"),
            F.count_if(step & (F.col("a.user_id") != F.col("b.user_id"))).alias("others"),
            F.count_if(step & (F.col("b.tpos") <= F.col("a.tpos"))).alias("back"),
        )
    )
    stops = ends.where(F.col("label") == STOP).select("id").join(leaving, "id", "left")
    of_stops = stops.select(
        _issues(
            {
                "no_venue": F.coalesce("venues", F.lit(0)) == 0,
                "many_venues": F.col("venues") > 1,
                "many_next": F.col("next") > 1,
                "other_user": F.col("others") > 0,
                "not_later": F.col("back") > 0,
            }
        ).alias("issue"),
        "id",
    )
    previous = typed.where(step & (F.col("a.label") == STOP)).groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    joined = previous.where("_n > 1").select(F.lit("many_previous").alias("issue"), "id")

    filed = typed.where((F.col("type") == HAS_CATEGORY) & (F.col("a.label") == VENUE) & (F.col("b.label") == CATEGORIES))
    under = typed.where((F.col("type") == SUB_CATEGORY_OF) & (F.col("a.label") == CATEGORIES) & (F.col("b.label") == CATEGORY))
    reached = (
        filed.select(F.col("src").alias("id"), F.col("dst").alias("_category"))
        .join(under.select(F.col("src").alias("_category"), F.col("dst").alias("_cattype")), "_category")
        .groupBy("id")
        .agg((F.min("_cattype") != F.max("_cattype")).alias("_several"))
    )
    of_venues = (
        ends.where(F.col("label") == VENUE)
        .select("id")
        .join(reached, "id", "left")
        .select(_issues({"no_cattype": F.col("_several").isNull(), "many_cattypes": F.col("_several")}).alias("issue"), "id")
    )
    return of_stops.unionByName(joined).unionByName(of_venues)
