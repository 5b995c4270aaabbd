"""The same questions asked of the tables and of the stored graph, to find where the two stores disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.operators.graph import Graph
from stopwise.operators.paths import sequence_starts
from stopwise.schemas import CATEGORY, HAS_CATEGORY, HOME_STATION_AIRPORT, IS_VENUE, STOP, SUB_CATEGORY_OF, TRAJ_STEP

_ANSWER = ["id", "user_id", "tpos"]


def _answers(visits: DataFrame, starts: DataFrame) -> DataFrame:
    named = [rows.select(F.lit(name).alias("question"), *_ANSWER) for name, rows in (("airport_visit", visits), ("pattern_start", starts))]
    return named[0].unionByName(named[1])


def table_answers(stops: DataFrame) -> DataFrame:
    """``(question, id, user_id, tpos)`` from enriched stops that are numbered 1, 2, ... within each user."""
    starts = sequence_starts(stops).withColumnRenamed("start_tpos", "tpos")
    return _answers(stops.where(F.col("cattype") == HOME_STATION_AIRPORT[-1]), stops.join(starts, ["user_id", "tpos"], "left_semi"))


def graph_answers(graph: Graph) -> DataFrame:
    """The same from a graph alone: types by the venue's category, next stops by the steps."""

    def links(label: str, src: str, dst: str) -> DataFrame:
        return graph.edges.where(F.col("label") == label).select(F.col("src").alias(src), F.col("dst").alias(dst))

    types = graph.vertices.where((F.col("label") == CATEGORY) & F.col("name").isin(*HOME_STATION_AIRPORT)).select(F.col("id").alias("type"), "name")
    venues = types.join(links(SUB_CATEGORY_OF, "category", "type"), "type").join(links(HAS_CATEGORY, "venue", "category"), "category")
    typed = links(IS_VENUE, "id", "venue").join(venues.select("venue", "name"), "venue").select("id", "name")
    stops = graph.vertices.where(F.col("label") == STOP).select(*_ANSWER).join(typed, "id")
    home, station, airport = (stops.where(F.col("name") == name) for name in HOME_STATION_AIRPORT)
    starts = (
        home.join(links(TRAJ_STEP, "id", "second"), "id")
        .join(station.select(F.col("id").alias("second")), "second")
        .join(links(TRAJ_STEP, "second", "third"), "second")
        .join(airport.select(F.col("id").alias("third")), "third", "left_semi")
    )
    return _answers(airport, starts)


def answer_differences(tables: DataFrame, graph: DataFrame) -> DataFrame:
    """Answers that only one side has, with ``found_in`` naming it: ``tables`` or ``graph``."""
    both = tables.withColumn("found_in", F.lit("tables")).unionByName(graph.withColumn("found_in", F.lit("graph")))
    sides = both.groupBy("question", *_ANSWER).agg(F.min("found_in").alias("found_in"), F.max("found_in").alias("_other"))
    return sides.where(F.col("found_in") == F.col("_other")).drop("_other")
