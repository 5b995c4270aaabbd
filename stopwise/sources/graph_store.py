"""Persisting the trajectory graph and exchanging it with a graph database.

``write_graph`` / ``read_graph`` keep a graph as two Parquet sets partitioned
by label, so a scan of one vertex or edge kind prunes to its folder.
``import_property_graph`` normalises a graph database's node and relationship
export into the common layout; ``export_property_graph`` writes per-label node
files and per-type relationship files that a bulk loader can ingest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.operators.graph import Graph
from stopwise.schemas import CATEGORIES, CATEGORY, EDGES, STOP, VENUE, VERTICES
from stopwise.session import tasks_for, unbroadcast

# Label spellings normalised on import: some exports name venue vertices "Venues".
LABEL_ALIASES = {"Venues": VENUE}


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_graph(graph: Graph, prefix: str, mode: str = "overwrite") -> tuple[str, str]:
    """Write ``<prefix>_nodes`` and ``<prefix>_edges`` as Parquet partitioned by label."""
    nodes, edges = f"{prefix}_nodes", f"{prefix}_edges"
    _conform(graph.vertices, VERTICES).write.mode(mode).partitionBy("label").parquet(nodes)
    _conform(graph.edges, EDGES).write.mode(mode).partitionBy("label").parquet(edges)
    return nodes, edges


def read_graph(spark: SparkSession, prefix: str) -> Graph:
    """Load a graph written by ``write_graph``, selecting columns by name."""
    vertices = _conform(spark.read.parquet(f"{prefix}_nodes"), VERTICES)
    edges = _conform(spark.read.parquet(f"{prefix}_edges"), EDGES)
    return Graph(vertices, edges)


def import_vertices(nodes: DataFrame) -> DataFrame:
    """Normalise exported nodes into the ``vertices`` layout.

    The export has (node_id, second_id, user_id, utctimestamp, tpos, label);
    a Stop's second_id is dropped, the date text is parsed (null when it does
    not parse) and label aliases are unified.
    """
    label = F.col("label")
    for alias, canonical in LABEL_ALIASES.items():
        label = F.when(F.col("label") == alias, F.lit(canonical)).otherwise(label)
    return nodes.select(
        F.col("node_id").cast("long").alias("id"),
        F.when(F.col("label") == STOP, F.lit(None).cast("string")).otherwise(F.col("second_id")).alias("name"),
        F.col("user_id").cast("long").alias("user_id"),
        F.try_to_date(F.col("utctimestamp"), "yyyy-MM-dd").alias("day"),
        F.col("tpos").cast("long").alias("tpos"),
        label.alias("label"),
    )


def import_edges(edges: DataFrame, vertices: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct exported relationships whose two ends are both vertices, looked up in ``tasks`` tasks."""
    ids = vertices.select("id")
    ids = unbroadcast(ids.repartition(tasks, "id") if tasks else ids)
    distinct = edges.select(
        F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"), F.col("label")
    ).distinct()
    return distinct.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    ).select("src", "dst", "label")


def import_property_graph(nodes: DataFrame, edges: DataFrame) -> Graph:
    vertices, tasks = import_vertices(nodes), tasks_for(edges)
    return Graph(vertices, import_edges(edges, vertices, tasks), tasks)


def dangling_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct exported relationships with a missing end, and how often each is stored.

    ``missing`` is ``src``, ``dst`` or ``both``.
    """
    ids = unbroadcast(nodes.select(F.col("node_id").alias("_id")).distinct())
    counted = edges.groupBy("src", "label", "dst").agg(F.count(F.lit(1)).alias("copies"))
    flagged = (
        counted.join(ids.withColumn("_has_src", F.lit(True)), F.col("src") == F.col("_id"), "left")
        .drop("_id")
        .join(ids.withColumn("_has_dst", F.lit(True)), F.col("dst") == F.col("_id"), "left")
        .drop("_id")
    )
    missing = (
        F.when(F.col("_has_src").isNull() & F.col("_has_dst").isNull(), "both")
        .when(F.col("_has_src").isNull(), "src")
        .when(F.col("_has_dst").isNull(), "dst")
    )
    return flagged.select("src", "label", "dst", missing.alias("missing"), "copies").where(
        F.col("missing").isNotNull()
    )


# Properties each node kind carries in the bulk files.
NODE_PROPERTIES = {
    STOP: ["id", "user_id", "day", "tpos"],
    VENUE: ["id", "name"],
    CATEGORIES: ["id", "name"],
    CATEGORY: ["id", "name"],
}


def export_property_graph(graph: Graph, path: str) -> dict[str, str]:
    """Write bulk-load files: one CSV folder per node label and per relationship type.

    Node files hold the label's properties (dates as ``yyyy-MM-dd`` text)
    under ``nodes/<label>``; relationship files hold (src, dst) under
    ``relationships/type=<type>``, written in one pass.  Existing folders are
    replaced.  Returns the folder written for each label and for the
    relationships.
    """
    written = {}
    for label, props in NODE_PROPERTIES.items():
        cols = [F.date_format("day", "yyyy-MM-dd").alias("day") if p == "day" else F.col(p) for p in props]
        target = os.path.join(path, "nodes", label)
        graph.vertices.where(F.col("label") == label).select(*cols).write.mode("overwrite").csv(target, header=True)
        written[label] = target
    target = os.path.join(path, "relationships")
    graph.edges.select("src", "dst", F.col("label").alias("type")).write.mode("overwrite").partitionBy("type").csv(
        target, header=True
    )
    written["relationships"] = target
    return written
