"""PageRank of venues over the moves between them, to a proven accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.session import settle


def page_rank(nodes: DataFrame, moves: DataFrame, damping: float = 0.85, error: float = 0.001) -> DataFrame:
    """``(node, rank)`` with ranks that sum to 1, each within ``error`` of its exact value in proportion.

    ``nodes(node)`` are distinct and hold every end of ``moves(src, dst,
    moves)``, which has one row for each pair.  A node passes its rank on in
    proportion to its moves; one that no move leaves shares it among all.

    One step maps ranks x to T(x) = b + Mx, where b = (1 - damping) / N for
    every node and M has no negative entry.  If no node's rank changes by more
    than e * b in a step, then x differs from the solution x* = b + Mx* by at
    most e times the sum of b, Mb, MMb, ..., which is e * x*.  So the steps end
    once the largest change is below ``error * b``, at any number of nodes.
    """
    leaving = moves.groupBy("src").agg(F.sum("moves").alias("_out"))
    arriving = moves.groupBy(F.col("dst").alias("node")).agg(F.sum("moves").alias("_in"))
    shares = settle(moves.join(leaving, "src").select("src", "dst", (F.col("moves") / F.col("_out")).alias("share")))
    known = settle(
        nodes.select("node")
        .join(arriving, "node", "left")
        .join(leaving.select(F.col("src").alias("node"), F.lit(False).alias("_ends")), "node", "left")
        .select("node", F.coalesce("_in", F.lit(0)).alias("_in"), F.coalesce("_ends", F.lit(True)).alias("_ends"))
    )
    n, total = known.agg(F.count(F.lit(1)), F.sum("_in")).first()
    if not n:
        return known.select("node", F.lit(0.0).alias("rank"))
    least = (1 - damping) / n
    # Visits are close to the ranks and save steps.
    start = least + damping * F.col("_in") / total if total else F.lit(1.0 / n)
    ranks = settle(known.select("node", "_ends", start.alias("rank")))
    held = F.coalesce(F.sum(F.when(F.col("_ends"), F.col("rank"))), F.lit(0.0))
    ending = ranks.agg(held).first()[0]
    while True:
        passed = (
            shares.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("share") * F.col("rank")).alias("_passed"))
        )
        rank = least + damping * (F.coalesce("_passed", F.lit(0.0)) + ending / n)
        ranks = settle(
            ranks.withColumnRenamed("rank", "_old").join(passed, "node", "left").select("node", "_ends", "_old", rank.alias("rank"))
        )
        change, ending = ranks.agg(F.max(F.abs(F.col("rank") - F.col("_old"))), held).first()
        ranks = ranks.drop("_old")
        if change <= error * least:
            return ranks.select("node", "rank")
