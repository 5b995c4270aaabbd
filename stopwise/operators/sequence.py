"""Ordered scans over each user's stops that stay parallel for hot users.

A trajectory is one user's stops ordered by ``tpos``.  A window partitioned by
user alone would put a user who holds a third of all rows into one task.
Instead every scan here works in two levels:

1. rows are cut into blocks of ``block`` consecutive position values, and a
   window over ``(key, block)`` computes the in-block part of the scan;
2. one summary row per block carries the block's aggregate, a small window
   over the blocks of each key combines the blocks before (or after), and an
   equi-join on ``(key, block)`` adds that carry to every row.

Positions are unique within a key after cleaning, so a block holds at most
``block`` rows and the summary of the hottest user is ``block`` times smaller
than the user.  Neighbours (previous / next stop) come from windows over the same
kind of blocks, which also get the few stops next to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Position values per block of the two-level scan.
DEFAULT_BLOCK = 1 << 16

_AGGS = {"min": F.min, "max": F.max, "sum": F.sum}


def _combine(how: str, inner: Column, carry: Column) -> Column:
    if how == "min":
        return F.least(inner, carry)
    if how == "max":
        return F.greatest(inner, carry)
    return F.coalesce(inner, F.lit(0)) + F.coalesce(carry, F.lit(0))


def blocked_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    how: str = "sum",
    following: bool = False,
    inclusive: bool = True,
    name: str = "scan",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Running ``how`` (min, max or sum) of ``value`` along ``order`` within ``keys``.

    ``following=False`` aggregates the rows up to the current one (a prefix),
    ``following=True`` the rows from it onwards (a suffix); ``inclusive``
    says whether the current row takes part.  ``order`` must be an integral
    column, unique within ``keys``.
    """
    agg = _AGGS[how]
    keys = list(keys)
    blk = F.floor(F.col(order) / F.lit(block)).cast("long")
    # A frame up to the last row would be read anew for every row, so a suffix is a prefix of the reversed order.
    along = F.desc if following else F.asc
    w = Window.partitionBy(*keys, "_blk").orderBy(along(order)).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    rows = df.withColumn("_val", value).withColumn("_blk", blk).withColumn("_in", agg("_val").over(w))

    wb = Window.partitionBy(*keys).orderBy(along("_blk")).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        rows.groupBy(*keys, "_blk")
        .agg(agg("_val").alias("_b"))
        .withColumn("_carry", agg("_b").over(wb))
        .select(*keys, "_blk", "_carry")
    )
    out = rows.join(carry, [*keys, "_blk"], "left")
    return out.withColumn(name, _combine(how, F.col("_in"), F.col("_carry"))).drop("_val", "_blk", "_in", "_carry")


def position_within(
    df: DataFrame, keys: Sequence[str], order: str = "tpos", name: str = "pos", block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Dense 1-based position of each row along ``order`` within ``keys``."""
    out = blocked_scan(df, keys, order, F.lit(1).cast("long"), "sum", name=name, block=block)
    return out


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    cols: Sequence[str],
    offset: int = 1,
    name: str = "nxt",
    how: str = "left",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Attach the row ``offset`` positions away as a struct; with ``how="inner"`` rows without one are dropped.

    ``pos`` must be dense and unique within ``keys``.  Rows are shuffled once,
    in blocks of positions; only those that a neighbouring block needs go to
    two blocks.  So the work spreads by position, not by key.
    """
    keys = list(keys)
    place = F.pmod(pos, F.lit(block))
    own = F.col(pos) - place
    ahead = offset > 0
    shared = place < offset if ahead else place >= block + offset
    blocks = F.when(shared, F.array(own, own - block if ahead else own + block)).otherwise(F.array(own))
    w = Window.partitionBy(*keys, "_blk").orderBy(pos)
    there = lambda c: F.lead(c, offset).over(w) if ahead else F.lag(c, -offset).over(w)
    # Rows with a null key have no neighbours.
    known = there(F.col(pos)) == F.col(pos) + offset
    for k in keys:
        known = known & F.col(k).isNotNull()
    out = df.withColumn("_blk", F.explode(blocks)).withColumn(name, F.when(known, there(F.struct(*cols))))
    out = out.where(own.eqNullSafe(F.col("_blk"))).drop("_blk")
    return out.where(F.col(name).isNotNull()) if how == "inner" else out


def day_of_month(ts: Column) -> Column:
    """Day of the month: the 1st of January and the 1st of February are equal."""
    return F.dayofmonth(ts)


def calendar_date(ts: Column) -> Column:
    return F.to_date(ts)


def any_day(ts: Column) -> Column:
    """One key for every day: runs then break only at position gaps."""
    return F.lit(0)


DAY_KEYS = {"day_of_month": day_of_month, "date": calendar_date, None: any_day}


def with_runs(stops: DataFrame, day_key: str | None = "day_of_month", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Label runs: maximal stretches where tpos rises by exactly 1 and the day stays equal.

    ``day_key`` is ``"day_of_month"`` (1 January equals 1 February),
    ``"date"`` (the calendar date) or ``None`` (no day limit).  Within one
    (user, day) group, consecutive positions keep ``tpos - rank`` constant,
    so ``(user_id, dkey, run)`` identifies a run without any per-user window.
    """
    keyed = stops.withColumn("dkey", DAY_KEYS[day_key](F.col("ts")))
    ranked = position_within(keyed, ["user_id", "dkey"], "tpos", "_rank", block=block)
    return ranked.withColumn("run", F.col("tpos") - F.col("_rank")).drop("_rank")


RUN_KEY = ["user_id", "dkey", "run"]
