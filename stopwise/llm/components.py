"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopwise.session import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its least node.

    Each turn gives a node the least label among its neighbours and then the
    label of that label, so long chains close in a logarithmic number of
    turns.  Labels only fall, and the loop ends when none does.  Labels are
    checkpointed each turn, and never leave the executors.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = settle(both.where("a != b").distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    labels = settle(labels.select("node", F.least("node", "near").alias("component")))
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy("a")
            .agg(F.min("component").alias("near"))
        )
        hooked = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component")
        )
        upper = labels.select(F.col("node").alias("component"), F.col("component").alias("upper"))
        fresh = hooked.join(upper, "component").select("node", "was", F.least("component", "upper").alias("component"))
        fresh = settle(fresh)
        changed = fresh.where("component != was").limit(1).count()
        labels = fresh.select("node", "component")
        if not changed:
            return labels
