"""Dropping repeated and impossibly fast stops.

The rule walks a user's located stops in tpos order.  The first stop is kept
and becomes the *anchor*.  A later stop is kept, and becomes the new anchor,
only if its venue differs from the anchor's and its speed from the anchor is
strictly below the limit.  Elapsed time is counted in whole hours truncated
toward zero (so under an hour always drops) unless exact time is asked for;
a stop an hour or more *before* its anchor has a negative speed and passes.
Kept stops are renumbered 1, 2, ... per user.

Because each decision depends on the last *kept* stop, a ``lag`` filter gives
wrong answers.  The scan is a small state machine run by ``mapInArrow`` over
partitions hash-distributed by user and sorted by (user, tpos): Arrow batches
stream through, the anchor is carried across batches and reset when the user
changes, and memory stays bounded by one batch whatever a user's size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopwise.functions.geo import DEFAULT_MAX_KMH, EARTH_RADIUS_KM, exact_hours, haversine_km, speed_kmh, whole_hours
from stopwise.operators.sequence import position_within, with_neighbour
from stopwise.session import settle

DECISIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("venue_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("old_tpos", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("_blk", T.LongType()),
        T.StructField("kept", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("anchor_id", T.LongType()),
        T.StructField("_rank", T.LongType()),
    ]
)

# Position values per block of the parallel scan; a user whose positions fit
# one block is decided in a single pass.
DEFAULT_BLOCK = 1 << 16

_ANCHOR_FIELDS = ["id", "venue_id", "ts", "lat", "lon"]


def _make_scan(max_kmh: float, use_whole_hours: bool):
    """Build the per-partition scan as a self-contained closure for the workers.

    Rows arrive sorted by (user_id, _blk, tpos).  At each new block the state
    is reset to the block's entering anchor (columns ``a_*``, null for none,
    in which case the block's first stop is kept).  Where speculative
    decisions are given (``s_kept``, ``s_reason``, ``s_anchor``), the scan
    stops deciding once it keeps a stop the speculation also kept: from that
    stop on both runs share their anchor, so the speculation is exact.
    """
    radius2 = 2.0 * EARTH_RADIUS_KM
    hour_us = 3_600_000_000

    def scan(batches):
        import math

        import numpy as np
        import pyarrow as pa

        key = None
        synced = False
        count = shift = 0
        a_id = a_venue = a_ts = a_lat = a_lon = a_cos = None
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            names = rb.schema.names
            users = rb.column("user_id").to_numpy(zero_copy_only=False)
            blks = rb.column("_blk").to_numpy(zero_copy_only=False)
            ids = rb.column("id").to_numpy(zero_copy_only=False)
            venues = rb.column("venue_id").to_pylist()
            ts_us = rb.column("ts").cast(pa.int64()).to_numpy(zero_copy_only=False)
            lat = np.radians(rb.column("lat").to_numpy(zero_copy_only=False).astype(np.float64))
            lon = np.radians(rb.column("lon").to_numpy(zero_copy_only=False).astype(np.float64))
            coslat = np.cos(lat)
            seeded = "a_id" in names
            if seeded:
                e_id = rb.column("a_id").to_pylist()
                e_venue = rb.column("a_venue_id").to_pylist()
                e_ts = rb.column("a_ts").cast(pa.int64()).to_pylist()
                e_lat = rb.column("a_lat").to_pylist()
                e_lon = rb.column("a_lon").to_pylist()
            speculated = "s_kept" in names
            if speculated:
                s_kept = rb.column("s_kept").to_pylist()
                s_reason = rb.column("s_reason").to_pylist()
                s_anchor = rb.column("s_anchor").to_pylist()
                s_rank = rb.column("s_rank").to_pylist()
            ranks = np.zeros(n, dtype=np.int64)
            kept = np.zeros(n, dtype=bool)
            anchors = np.zeros(n, dtype=np.int64)
            anchor_valid = np.zeros(n, dtype=bool)
            reasons = [None] * n
            for i in range(n):
                k = (users[i], blks[i])
                if k != key:
                    key = k
                    synced = False
                    count = 0
                    if seeded and e_id[i] is not None:
                        a_id, a_venue, a_ts = e_id[i], e_venue[i], e_ts[i]
                        a_lat, a_lon = math.radians(e_lat[i]), math.radians(e_lon[i])
                        a_cos = math.cos(a_lat)
                    else:
                        a_id = None
                if synced:
                    kept[i] = s_kept[i]
                    reasons[i] = s_reason[i]
                    if s_anchor[i] is not None:
                        anchors[i] = s_anchor[i]
                        anchor_valid[i] = True
                    if s_kept[i]:
                        ranks[i] = s_rank[i] + shift
                    continue
                if a_id is None:
                    keep = True
                else:
                    anchors[i] = a_id
                    anchor_valid[i] = True
                    if venues[i] == a_venue:
                        keep = False
                        reasons[i] = "same_venue"
                    else:
                        diff = int(ts_us[i]) - a_ts
                        if use_whole_hours:
                            hours = float(abs(diff) // hour_us) * (1.0 if diff >= 0 else -1.0)
                        else:
                            hours = diff / hour_us
                        if hours == 0:
                            keep = False
                        else:
                            s1 = math.sin((lat[i] - a_lat) / 2.0)
                            s2 = math.sin((lon[i] - a_lon) / 2.0)
                            h = min(s1 * s1 + a_cos * coslat[i] * s2 * s2, 1.0)
                            km = radius2 * math.atan2(math.sqrt(h), math.sqrt(1.0 - h))
                            keep = (km / hours) < max_kmh
                        if not keep:
                            reasons[i] = "too_fast"
                if keep:
                    kept[i] = True
                    count += 1
                    ranks[i] = count
                    a_id, a_venue, a_ts = int(ids[i]), venues[i], int(ts_us[i])
                    a_lat, a_lon, a_cos = lat[i], lon[i], coslat[i]
                    if speculated and s_kept[i]:
                        synced = True
                        shift = count - s_rank[i]
            yield pa.RecordBatch.from_arrays(
                [
                    rb.column("id"),
                    rb.column("user_id"),
                    rb.column("venue_id"),
                    rb.column("ts"),
                    rb.column("tpos"),
                    rb.column("lat"),
                    rb.column("lon"),
                    rb.column("_blk"),
                    pa.array(kept),
                    pa.array(reasons, type=pa.string()),
                    pa.array(anchors, mask=~anchor_valid),
                    pa.array(ranks, mask=~kept),
                ],
                names=[f.name for f in DECISIONS.fields],
            )

    return scan


def _scan(rows: DataFrame, max_kmh: float, whole_hours: bool) -> DataFrame:
    ordered = rows.repartition("user_id", "_blk").sortWithinPartitions("user_id", "_blk", "tpos")
    return ordered.mapInArrow(_make_scan(float(max_kmh), bool(whole_hours)), DECISIONS)


_ANCHOR_TYPE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("venue_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)


def _last_kept(decisions: DataFrame) -> DataFrame:
    """Per (user, block), the last kept stop as an anchor struct."""
    anchor = F.struct(*[F.col(c) for c in _ANCHOR_FIELDS])
    return decisions.where("kept").groupBy("user_id", "_blk").agg(F.max_by(anchor, "old_tpos").alias("_last"))


def prune_decisions(
    located: DataFrame,
    max_kmh: float = DEFAULT_MAX_KMH,
    whole_hours: bool = True,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    return _decide(located, max_kmh, whole_hours, block)[0]


def _decide(
    located: DataFrame,
    max_kmh: float,
    whole_hours: bool,
    block: int,
) -> tuple[DataFrame, bool]:
    """Keep/drop decision for every located stop, with reason and anchor.

    ``located`` is the output of ``cleaning.locate`` (unique (user_id, tpos));
    null coordinates count as 0.  Returns id, user_id, venue_id, ts,
    old_tpos, kept, reason, anchor_id (plus internal columns).

    Each user's stops are cut into blocks of ``block`` positions, and all
    blocks are scanned in parallel as if their first stop were kept.  A
    block whose real entering anchor (the last stop kept before it) differs
    is scanned again from that anchor, reusing the speculative decisions from
    the first stop both scans keep; this repeats only while some block's last
    kept stop changes, which for real trajectories is one or two small rounds.
    A block that keeps nothing has no anchor to hand on, so the blocks after it
    take theirs from the last block that kept a stop: a long stay at one venue
    is settled in as few rounds as a short one.  Users within one block are
    decided in the first pass.

    The first scan is stored once.  A round stores only the blocks it scans
    again, and a table of one row a block says which round decided it last.
    Rounds read only the later blocks of users with several, set apart at the
    start.
    """
    rows = located.select(
        "id",
        "user_id",
        "venue_id",
        "ts",
        "tpos",
        F.coalesce(F.col("lat"), F.lit(0.0)).alias("lat"),
        F.coalesce(F.col("lon"), F.lit(0.0)).alias("lon"),
        F.floor(F.col("tpos") / F.lit(block)).cast("long").alias("_blk"),
    )
    first = settle(_scan(rows, max_kmh, whole_hours))
    firsts = first.groupBy("user_id").agg(F.min("_blk").alias("_least"), F.max("_blk").alias("_most")).where("_least < _most")
    if firsts.isEmpty():
        return first, False
    later = settle(first.join(firsts, "user_id").where("_blk > _least").select(*first.columns))
    order = Window.partitionBy("user_id").orderBy("_blk")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    state = settle(
        first.join(firsts, "user_id", "left_semi")
        .select("user_id", "_blk")
        .distinct()
        .join(_last_kept(first), ["user_id", "_blk"], "left")
        .select("user_id", "_blk", "_last", F.lit(None).cast(_ANCHOR_TYPE).alias("_used"), F.lit(0).alias("_round"))
    )
    rounds = [first.withColumn("_round", F.lit(0))]
    while True:
        entering = state.withColumn("_enter", F.last("_last", ignorenulls=True).over(earlier)).withColumn("_nth", F.row_number().over(order))
        todo = settle(entering.where("_nth > 1").where(~F.col("_enter").eqNullSafe(F.col("_used"))).select("user_id", "_blk", "_enter"))
        if todo.isEmpty():
            break
        number = len(rounds)
        again = later.join(todo, ["user_id", "_blk"]).select(
            *[F.col("old_tpos").alias("tpos") if c == "tpos" else F.col(c) for c in rows.columns],
            F.col("kept").alias("s_kept"),
            F.col("reason").alias("s_reason"),
            F.col("anchor_id").alias("s_anchor"),
            F.col("_rank").alias("s_rank"),
            *[F.col(f"_enter.{c}").alias(f"a_{c}") for c in _ANCHOR_FIELDS],
        )
        redone = settle(_scan(again, max_kmh, whole_hours))
        rounds.append(redone.withColumn("_round", F.lit(number)))
        changed = todo.join(_last_kept(redone).withColumnRenamed("_last", "_new"), ["user_id", "_blk"], "left")
        state = settle(
            state.join(changed.withColumn("_redo", F.lit(True)), ["user_id", "_blk"], "left").select(
                "user_id",
                "_blk",
                F.when(F.col("_redo"), F.col("_new")).otherwise(F.col("_last")).alias("_last"),
                F.when(F.col("_redo"), F.col("_enter")).otherwise(F.col("_used")).alias("_used"),
                F.when(F.col("_redo"), number).otherwise(F.col("_round")).alias("_round"),
            )
        )
    if len(rounds) == 1:
        return first, True
    # Blocks that were scanned again take their rows from their last round, all others from the first scan.
    redone = state.where("_round > 0").select("user_id", "_blk", "_round")
    kept = first.join(redone, ["user_id", "_blk"], "left_anti")
    last = reduce(DataFrame.unionByName, rounds[1:]).join(redone, ["user_id", "_blk", "_round"], "left_semi")
    return kept.unionByName(last.select(*first.columns)), True


def prune_trajectories(
    located: DataFrame,
    max_kmh: float = DEFAULT_MAX_KMH,
    whole_hours: bool = True,
    keep_first_tpos: bool = False,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """The kept stops in the ``checkins`` layout, renumbered 1, 2, ... per user.

    With ``keep_first_tpos`` each user's first stop keeps its original
    position while later kept stops still count from 2.
    """
    decided, multi = _decide(located, max_kmh, whole_hours, block)
    kept = decided.where("kept")
    if multi:
        # Offset each block's ranks by the stops its user kept in earlier blocks.
        before = Window.partitionBy("user_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
        offsets = (
            kept.groupBy("user_id", "_blk")
            .agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
            .select("user_id", "_blk", "_off")
        )
        kept = kept.join(offsets, ["user_id", "_blk"]).withColumn("_rank", F.col("_rank") + F.col("_off"))
    tpos = F.col("_rank")
    if keep_first_tpos:
        tpos = F.when(tpos == 1, F.col("old_tpos")).otherwise(tpos)
    return kept.select("id", "user_id", "venue_id", "ts", tpos.alias("tpos"))


def pruning_rejects(
    stops: DataFrame,
    venues: DataFrame,
    max_kmh: float = DEFAULT_MAX_KMH,
    whole_hours: bool = True,
) -> DataFrame:
    """Every stop the cleaning drops, with its reason and anchor, for review.

    Reasons: ``unknown_venue`` (null or unmatched venue id, no anchor),
    ``same_venue`` (equals the anchor's venue) and ``too_fast`` (no whole hour
    elapsed, or the speed reaches the limit).
    """
    known = venues.select("venue_id")
    unknown = stops.join(known, "venue_id", "left_anti").select(
        "id",
        "user_id",
        "tpos",
        F.lit("unknown_venue").alias("reason"),
        F.lit(None).cast("long").alias("anchor_id"),
    )
    located = stops.join(venues, "venue_id", "inner").select(*stops.columns, "lat", "lon")
    dropped = (
        prune_decisions(located, max_kmh, whole_hours)
        .where(~F.col("kept"))
        .select("id", "user_id", F.col("old_tpos").alias("tpos"), "reason", "anchor_id")
    )
    return unknown.unionByName(dropped)


def leg_metrics(located: DataFrame, whole: bool = True) -> DataFrame:
    """Distance, elapsed hours and speed between each pair of consecutive located stops.

    Consecutive is by tpos among located stops, gaps ignored; the previous
    stop is found by an equi-join on dense positions.  Null coordinates
    count as 0.  Hours are whole hours truncated toward zero, or exact with
    ``whole=False``.  Returns (user_id, from_id, to_id, km, hours, kmh).
    """
    pts = located.select(
        "user_id",
        "tpos",
        "id",
        "ts",
        F.coalesce(F.col("lat"), F.lit(0.0)).alias("lat"),
        F.coalesce(F.col("lon"), F.lit(0.0)).alias("lon"),
    )
    ranked = position_within(pts, ["user_id"], "tpos", "_pos")
    pairs = with_neighbour(ranked, ["user_id"], "_pos", ["id", "ts", "lat", "lon"], offset=-1, name="_prev", how="inner")
    km = haversine_km(F.col("_prev.lat"), F.col("_prev.lon"), F.col("lat"), F.col("lon"))
    hours = whole_hours(F.col("_prev.ts"), F.col("ts")) if whole else exact_hours(F.col("_prev.ts"), F.col("ts"))
    return pairs.select(
        "user_id",
        F.col("_prev.id").alias("from_id"),
        F.col("id").alias("to_id"),
        km.alias("km"),
        hours.alias("hours"),
    ).withColumn("kmh", speed_kmh(F.col("km"), F.col("hours")))


def speed_violations(located: DataFrame, max_kmh: float = DEFAULT_MAX_KMH) -> DataFrame:
    """Legs whose speed reaches the limit or cannot be computed (no whole hour)."""
    legs = leg_metrics(located)
    return legs.where((F.col("hours") == 0) | (F.col("kmh") >= max_kmh))
