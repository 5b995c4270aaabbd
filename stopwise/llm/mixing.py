"""A training mix of sources whose weights change over the course of training.

Every source has a weight at the start and at the end of training, with a
straight line between.  The integral of that line says how much of the
source's words the training has asked for by any moment; inverting it gives
each document the moment at which its words are due, and sorting by that
moment gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, share: float, most_passes: float) -> DataFrame:
    """Add ``target``: words to take from each row of ``sources(size, weight, ...)``.

    All targets together are ``share`` times all sizes, dealt by weight.  A
    target stops at ``most_passes`` times its source's size, and what that
    leaves is dealt to the others by weight.  Filling sources in order of
    size per weight finds the stopped ones in one pass over this small table.
    """
    order = Window.orderBy(F.col("size") / F.col("weight"), F.desc("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    cap = F.lit(most_passes) * F.col("size")
    level = (F.lit(min(share, most_passes)) * F.sum("size").over(everywhere) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    filled = sources.withColumn("_level", level).withColumn("_stops", F.col("_level") * F.col("weight") >= cap)
    common = F.max(F.when(~F.col("_stops"), F.col("_level"))).over(everywhere)
    return filled.withColumn("target", F.when(F.col("_stops"), cap).otherwise(common * F.col("weight"))).drop("_level", "_stops")


def source_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Add ``source_no`` and ``weight``: ``weights`` in turn for the sources by code point, null last."""
    found = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    return found.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int")))


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most_passes: float = 2.0, drift: float = 0.5) -> DataFrame:
    """``(doc_id, source, size, source_size, target, taken, position)`` for each row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  ``size`` counts words, a
    null text having none.  A source's documents are taken in the order of a
    hash, as often as its target asks; in the last pass the document in which
    the target is reached counts only in part, so that the words taken equal
    the target.  ``position`` (0 to 1) is when the document is first due, null
    if it is never taken.  Sources of even rank lose the part ``drift`` of
    their weight from mid-training on while the others gain it.

    Null sources form one source; repeated rows and ids each count.  An empty
    table gives an empty mix.
    """
    rows = _dealt(docs, weights, share, most_passes)
    position = F.when(F.col("taken") > 0, _moment(F.col("_before"), drift))
    return rows.select("doc_id", "source", "size", "source_size", "target", "taken", position.alias("position"))


def _moment(before: Column, drift: float) -> Column:
    """When a source has been asked for more than ``before`` words.

    The weight runs from 1 + g to 1 - g times its mean, so the demand met by
    moment t is (1 + g) t - g t^2, of which this is the root in 0..1.
    """
    g = F.when(F.col("source_no") % 2 == 0, F.lit(drift)).otherwise(F.lit(-drift))
    due = F.least(F.lit(1.0), before / F.col("target"))
    return 2 * due / (1 + g + F.sqrt(F.greatest(F.lit(0.0), (1 + g) * (1 + g) - 4 * g * due)))


def _dealt(docs: DataFrame, weights: list[float], share: float, most_passes: float) -> DataFrame:
    """Size, source and words taken of each row, with the words of its source ahead of it in a pass."""
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("_order"),
    ).checkpoint()
    # A source may hold a third of all rows, so its running sum is taken in
    # slices of the hash range, each starting from the sum of those before.
    slice_ = F.shiftrightunsigned("_order", 52)
    sized = sized.withColumn("_slice", slice_)
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("in_slice"))
    sources = slices.groupBy("source").agg(F.sum("in_slice").alias("size"))
    sources = source_targets(source_weights(sources, weights), share, most_passes)
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_base", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)))
    slices = slices.alias("s").join(sources.alias("t"), F.expr("s.source <=> t.source"))
    slices = slices.selectExpr("s.source", "s._slice", "s._base", "t.source_no", "t.size as source_size", "t.target")
    rows = sized.alias("d").join(slices.alias("s"), F.expr("d._slice = s._slice and d.source <=> s.source"))
    rows = rows.selectExpr("d.doc_id", "d.source", "d.size", "d._order", "d._slice", "s._base", "s.source_no", "s.source_size", "s.target")
    run = Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_base") + F.coalesce(F.sum("size").over(run), F.lit(0))
    goal = F.round("target").cast("long")
    rows = rows.withColumn("_before", before).withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(goal / F.col("source_size"))).otherwise(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), goal - F.col("_whole") * F.col("source_size") - F.col("_before")))
    return rows.withColumn("taken", (F.col("_whole") * F.col("size") + part).cast("long"))


def training_order(mixed: DataFrame) -> DataFrame:
    """The mix sorted by the moment at which documents are due, over all partitions."""
    return mixed.orderBy(F.col("position").asc_nulls_last(), "doc_id")


def training_documents(docs: DataFrame, weights: list[float], share: float = 1.5, most_passes: float = 2.0, drift: float = 0.5) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix takes it.

    A pass that takes less than half of a document leaves it out, and any
    other takes it whole.  Documents without words are never taken.
    """
    rows = _dealt(docs, weights, share, most_passes).groupBy("_order").agg(
        *[F.min(c).alias(c) for c in ("_before", "source_no", "source_size", "target", "size")], F.avg("taken").alias("taken")
    )
    passes = F.when(F.col("size") > 0, F.floor(F.col("taken") / F.col("size") + 0.5)).otherwise(0).cast("int")
    rows = rows.withColumn("_passes", passes).where("_passes > 0")
    rows = rows.withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)))
    rows = rows.select("_order", _moment(F.col("_pass") * F.col("source_size") + F.col("_before"), drift).alias("_moment"))
    taken = docs.withColumn("_order", F.xxhash64("doc_id", "text")).join(rows, "_order")
    return taken.orderBy("_moment", "_order").select(*docs.columns)
