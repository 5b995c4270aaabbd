"""All shortest paths between given pairs of nodes of a directed graph.

Trajectory graphs are mostly long chains, on which a search that takes one
edge a round would need as many Spark jobs as a path has edges.  So the search
runs in three steps, each of joins and aggregations:

1. chains are contracted: a node that has one edge in and one out, and is no
   end of a pair, joins its chain by pointer doubling, so that a chain of n
   nodes is one weighted link after log2(n) rounds;
2. distances spread from all starts at once over the links, keeping what is
   no longer than the best way to the end found so far;
3. paths are read backwards from the ends over every link that lies on a
   shortest way, so that equally short paths all come out, and the nodes of
   the contracted chains are put back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.session import brief_shuffles, scratch_path, settle

PAIR = ["from_id", "to_id"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def chain_places(edges: DataFrame, ends: DataFrame) -> DataFrame:
    """Where each inner node of a chain lies: ``(node, before, after, first, place)``.

    ``edges(src, dst)`` are distinct.  Inner nodes have one edge in and one
    out and are not in ``ends(node)``; ``first`` is the first inner node of
    the chain and ``place`` the steps from it.  Rings that nothing enters have
    no first node and are left out.
    """
    into = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("_in"), F.min("src").alias("before"))
    out = edges.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("_out"), F.min("dst").alias("after"))
    inner = settle(
        into.where("_in = 1").join(out.where("_out = 1"), "node").join(ends, "node", "left_anti").select("node", "before", "after")
    )
    linked = inner.join(inner.select(F.col("node").alias("before"), F.lit(True).alias("_more")), "before", "left")
    firsts = linked.where("_more is null").select("node", F.col("node").alias("up"), F.lit(0).cast("long").alias("place"))
    done = [settle(firsts)]
    open_ = settle(linked.where("_more").select("node", F.col("before").alias("up"), F.lit(1).cast("long").alias("place")))
    left = open_.count()
    while left:
        # Every row looks up the row that it points to, and so doubles its reach.
        reached = _union([d.withColumn("_done", F.lit(True)) for d in done] + [open_.withColumn("_done", F.lit(False))])
        reached = reached.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("place").alias("_place"), "_done")
        moved = settle(open_.join(reached, "up").select("node", F.col("_up").alias("up"), (F.col("place") + F.col("_place")).alias("place"), "_done"))
        done.append(moved.where("_done").drop("_done"))
        open_ = moved.where("not _done").drop("_done")
        before, left = left, open_.count()
        if left == before:  # some node of every open chain ends its way in each round, so these are rings
            break
    return inner.join(_union(done).withColumnRenamed("up", "first"), "node")


def contracted_links(edges: DataFrame, places: DataFrame) -> DataFrame:
    """Links ``(src, dst, chain, length)`` between the nodes that are not inner ones; ``chain`` is null for one edge."""
    inner = places.select("node")
    plain = edges.join(inner.withColumnRenamed("node", "src"), "src", "left_anti").join(
        inner.withColumnRenamed("node", "dst"), "dst", "left_anti"
    )
    chains = places.groupBy(F.col("first").alias("chain")).agg(
        F.min_by("before", "place").alias("src"), F.max_by("after", "place").alias("dst"), (F.max("place") + 2).alias("length")
    )
    return (
        plain.select("src", "dst", F.lit(None).cast("long").alias("chain"), F.lit(1).cast("long").alias("length"))
        .unionByName(chains.select("src", "dst", "chain", "length"))
        .where("src <> dst")
    )


def _stored(df: DataFrame, path: str, step: int) -> DataFrame:
    """``df`` written as one step of the table at ``path``, and read back.

    A plan read from files starts afresh, while one cut by a checkpoint keeps
    what the planner knows of its filters, which piles up over many steps.
    """
    with brief_shuffles(df.sparkSession):
        df.select("*").write.parquet(f"{path}/step={step}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/step={step}")


def _distances(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Least distances ``(from_id, to_id, node, dist)`` to all nodes that may lie on a shortest way."""
    spark = pairs.sparkSession
    path = scratch_path(spark, "distances")
    step = 0
    reached = _stored(pairs.select(*PAIR, F.col("from_id").alias("node"), F.lit(0).cast("long").alias("dist")), path, step)
    while True:
        best = spark.read.schema(reached.schema).parquet(path).groupBy(*PAIR, "node").agg(F.min("dist").alias("dist"))
        if reached.isEmpty():
            return settle(best)
        known = best.withColumnRenamed("dist", "_known")
        limit = known.where("node = to_id").select(*PAIR, F.col("_known").alias("_limit"))
        farther = (
            reached.where("node <> to_id")
            .join(links, F.col("node") == F.col("src"))
            .groupBy(*PAIR, F.col("dst").alias("node"))
            .agg(F.min(F.col("dist") + F.col("length")).alias("dist"))
        )
        step += 1
        reached = _stored(
            farther.join(known, [*PAIR, "node"], "left")
            .join(limit, PAIR, "left")
            .where("(_known is null or dist < _known) and (_limit is null or dist <= _limit)")
            .select(*PAIR, "node", "dist"),
            path,
            step,
        )


def all_shortest_paths(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row ``(from_id, to_id, hops, path)`` for each pair and path of fewest edges.

    ``edges(src, dst)`` are followed from src to dst; repeated edges and edges
    from a node to itself change nothing.  ``pairs(from_id, to_id)`` name two
    different nodes; repeats count once, and pairs that no path joins are
    absent.  ``path`` lists the nodes from end to end.
    """
    edges = settle(edges.select("src", "dst").where("src <> dst").distinct())
    pairs = settle(pairs.select(*PAIR).where("from_id <> to_id").distinct())
    ends = pairs.select(F.explode(F.array(*PAIR)).alias("node")).distinct()
    places = settle(chain_places(edges, ends))
    links = settle(contracted_links(edges, places))
    dist = _distances(pairs, links)

    starts = dist.withColumnRenamed("node", "src").withColumnRenamed("dist", "_start")
    goals = dist.withColumnRenamed("node", "dst").withColumnRenamed("dist", "_goal")
    tight = settle(starts.join(links, "src").join(goals, [*PAIR, "dst"]).where("_start + length = _goal"))
    used = places.join(tight.select(F.col("chain").alias("first")).distinct(), "first", "left_semi")
    inside = used.groupBy(F.col("first").alias("chain")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "node"))), lambda x: x["node"]).alias("_inside")
    )
    steps = settle(
        tight.join(inside, "chain", "left").select(
            *PAIR, F.col("dst").alias("node"), "src", F.concat(F.array("src"), F.coalesce("_inside", F.array().cast("array<bigint>"))).alias("_part")
        )
    )
    open_ = dist.where("node = to_id").select(*PAIR, F.col("dist").alias("hops"), "node", F.array("node").alias("path"))
    path, step = scratch_path(edges.sparkSession, "paths"), 0
    while not open_.isEmpty():
        read = open_.join(steps, [*PAIR, "node"]).select(*PAIR, "hops", F.col("src").alias("node"), F.concat("_part", "path").alias("path"))
        open_ = _stored(read, path, step).where("node <> from_id")
        step += 1
    if not step:
        return open_.drop("node")
    return edges.sparkSession.read.schema(read.schema).parquet(path).where("node = from_id").select(*PAIR, "hops", "path")
