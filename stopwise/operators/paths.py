"""Trajectory questions over cleaned, enriched stops.

Input frames follow the ``checkins`` layout plus ``category`` and ``cattype``
(see ``cleaning.enrich``).  No question needs recursion: a trajectory is a
chain, so adjacency is position arithmetic, runs come from ranks within a
(user, day) group, and the path questions need only each run's suffixes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.operators.sequence import RUN_KEY, position_within, with_neighbour, with_runs
from stopwise.schemas import HOME_STATION_AIRPORT

#: Positions of a run that are gathered at once when its short pieces are cut.
PIECE_BLOCK = 1024


def keep_max(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` is the greatest within ``keys``, ties kept.

    Joins back on ``(keys, value)`` so the matching spreads by value as well
    as by key.
    """
    best = df.groupBy(*keys).agg(F.max(value).alias(value))
    return df.join(best, [*keys, value], "inner")


def pattern_starts(
    stops: DataFrame,
    pattern: Sequence[str] = HOME_STATION_AIRPORT,
    position: str = "tpos",
    label: str = "cattype",
) -> DataFrame:
    """Where ``label`` reads ``pattern`` at consecutive values of ``position``.

    Each stop whose label occurs in the pattern emits one row per matching
    pattern index ``k`` keyed by its would-be start ``position - k``; a start
    matches when all indexes arrive.  Groups never exceed the pattern length,
    so no key can grow hot, and one shuffle replaces a chain of self-joins.
    Returns (user_id, start_tpos).
    """
    pattern = list(pattern)
    n = len(pattern)
    pat = F.array(*[F.lit(p) for p in pattern])
    ks = F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.element_at(pat, i + 1) == F.col(label))
    hits = stops.where(F.col(label).isin(sorted(set(pattern)))).select(
        "user_id", "tpos", (F.col(position)).alias("_p"), F.explode(ks).alias("_k")
    )
    grouped = hits.groupBy("user_id", (F.col("_p") - F.col("_k")).alias("_start")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_k") == 0, F.col("tpos"))).alias("start_tpos"),
    )
    return grouped.where(F.col("_n") == n).select("user_id", "start_tpos")


def sequence_starts(stops: DataFrame, pattern: Sequence[str] = HOME_STATION_AIRPORT) -> DataFrame:
    """Every start of ``pattern`` at three (or len) consecutive tpos values, no day limit."""
    return pattern_starts(stops, pattern, position="tpos")


def sequence_starts_by_user(stops: DataFrame, pattern: Sequence[str] = HOME_STATION_AIRPORT) -> DataFrame:
    """Per user, the ascending tpos of every ``pattern`` start over consecutive stops.

    Consecutive means next in the user's tpos order whatever the gap, so the
    pattern is matched on dense positions.
    """
    ranked = position_within(stops.select("user_id", "tpos", "cattype"), ["user_id"], "tpos", "_pos")
    starts = pattern_starts(ranked, pattern, position="_pos")
    return starts.groupBy("user_id").agg(F.sort_array(F.collect_list("start_tpos")).alias("starts"))


def same_day_pairs(stops: DataFrame, origin: str = "Home", destination: str = "Airport") -> DataFrame:
    """Every origin stop paired with every later destination stop of its calendar day.

    The result is all such pairs by definition; both sides are filtered to
    their cattype before the equi-join on (user_id, day).
    """
    day = F.to_date("ts").alias("day")
    a = stops.where(F.col("cattype") == origin).select("user_id", day, F.col("tpos").alias("start_tpos"))
    b = stops.where(F.col("cattype") == destination).select("user_id", day, F.col("tpos").alias("end_tpos"))
    pairs = a.join(b, ["user_id", "day"]).where(F.col("end_tpos") > F.col("start_tpos"))
    return pairs.select(
        "user_id",
        F.col("day").alias("start_day"),
        "start_tpos",
        F.col("day").alias("end_day"),
        "end_tpos",
    )


def _null_last(values: Column) -> Column:
    """Array of (is_null, value) structs: sorts nulls above every string."""
    return F.transform(values, lambda x: F.struct(x.isNull().alias("n"), x.alias("v")))


def _greatest_suffix(values: Column, starts: Column) -> Column:
    """The greatest of the suffixes of array ``values`` that begin at the places ``starts``, counted from 1.

    Pieces of 1, 2, 4, ... elements are compared, and only starts with the
    greatest piece stay.  Where equal pieces of length n begin at most n / 2
    apart, the values repeat at a fixed distance, so the suffixes rise or fall
    all along and only the first and last of them matter.  That leaves few
    starts for long pieces: each step reads about the array's length, and n
    values take time n log n even if they are all equal.
    """

    def let(value: Column, use: Callable[[Column], Column]) -> Column:
        return F.transform(F.array(value), use)[0]  # evaluates ``value`` once

    def ends(kept: Column, length: Column) -> Column:
        near = lambda a, b: F.coalesce((b - a) * 2 <= length, F.lit(False))
        return F.filter(kept, lambda s, i: ~(near(F.get(kept, i - 1), s) & near(s, F.get(kept, i + 1))))

    def narrowed(held: Column, length: Column) -> Column:
        piece = lambda s: F.slice(held["all"], s, length)
        greatest = F.array_max(F.transform(held["starts"], piece))
        kept = let(greatest, lambda top: F.filter(held["starts"], lambda s: piece(s) == top))
        fewer = F.struct(held["all"].alias("all"), let(kept, lambda k: ends(k, length)).alias("starts"))
        return F.when(F.size(held["starts"]) > 1, fewer).otherwise(held)

    lengths = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    held = F.struct(values.alias("all"), starts.alias("starts"))
    return F.aggregate(lengths, held, narrowed, lambda h: F.slice(h["all"], h["starts"][0], F.size(h["all"])))


def same_day_best_path(
    stops: DataFrame,
    origin: str = "Home",
    destination: str = "Airport",
    day_key: str = "day_of_month",
) -> DataFrame:
    """Per user and day, the greatest cattype path in a run with origin before destination.

    Candidates are contiguous pieces of a run holding both cattypes with the
    first origin before the first destination.  Extending a candidate to the
    run's end keeps it a candidate and makes it greater, so only suffixes are
    compared.  Order: element by element in binary string order, null above
    every string, a proper prefix smaller.  A suffix qualifies when the next
    of the two cattypes is the origin and a destination follows.
    """
    runs = with_runs(stops, day_key)
    onwards = Window.partitionBy(*RUN_KEY).orderBy(F.desc("tpos")).rowsBetween(Window.unboundedPreceding, 0)
    at_destination = F.col("cattype") == destination
    origin_next = F.when(at_destination, False).when(F.col("cattype") == origin, True)
    starts = F.last(origin_next, ignorenulls=True).over(onwards) & F.max(at_destination).over(onwards)
    arrays = (
        runs.select(*RUN_KEY, "tpos", "cattype", F.coalesce(starts, F.lit(False)).alias("_starts"))
        .groupBy(*RUN_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("tpos", "cattype", "_starts"))).alias("_a"))
        .where(F.exists("_a", lambda x: x["_starts"]))
    )
    values = _null_last(F.transform("_a", lambda x: x["cattype"]))
    marked = F.filter(F.transform("_a", lambda x, i: F.when(x["_starts"], i + 1)), lambda i: i.isNotNull())
    greatest = _greatest_suffix(values, marked)
    best = arrays.select("user_id", "dkey", greatest.alias("_p")).groupBy("user_id", "dkey").agg(F.max("_p").alias("_best"))
    day_name = "day_of_month" if day_key == "day_of_month" else "day"
    return best.select(
        "user_id",
        F.col("dkey").alias(day_name),
        F.transform("_best", lambda x: x["v"]).alias("path"),
    )


def daily_round_trips(located: DataFrame) -> DataFrame:
    """User-days whose first and last stop by tpos are different check-ins at one venue.

    ``located`` holds only stops at catalog venues.  One aggregation with
    partial combining; no self-join.
    """
    g = located.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        F.min(F.struct("tpos", "id", "venue_id")).alias("f"),
        F.max(F.struct("tpos", "id", "venue_id")).alias("l"),
    )
    return g.where((F.col("f.id") != F.col("l.id")) & (F.col("f.venue_id") == F.col("l.venue_id"))).select(
        F.col("f.id").alias("from_id"), F.col("l.id").alias("to_id")
    )


def closed_paths(stops: DataFrame, day_key: str = "day_of_month") -> DataFrame:
    """Longest run pieces per (user, start time) that end at their first venue.

    From any start the longest piece is the run's suffix, so lengths and
    closing venues follow from each run's last stop.  Stops with equal times
    share a group, and the longest per (user_id, start_ts) is kept with a
    window over those small groups.  Only then are paths cut, and only for
    the starts that won.
    """
    runs = with_runs(stops, day_key).select(*RUN_KEY, "tpos", "ts", "venue_id")
    end = F.max(F.struct("tpos", "venue_id")).over(Window.partitionBy(*RUN_KEY))
    more = F.col("_end.tpos") - F.col("tpos")
    longest = F.max(more).over(Window.partitionBy("user_id", "ts"))
    wins = (more > 0) & (more == longest) & (F.col("venue_id") == F.col("_end.venue_id"))
    arrays = (
        runs.withColumn("_end", end)
        .select(*RUN_KEY, "tpos", "ts", "venue_id", F.coalesce(wins, F.lit(False)).alias("_wins"))
        .groupBy(*RUN_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("tpos", "ts", "venue_id", "_wins"))).alias("_a"))
        .where(F.exists("_a", lambda x: x["_wins"]))
        .select("user_id", F.transform("_a", lambda x: x["venue_id"]).alias("_v"), F.col("_a")[0]["tpos"].alias("_first"), "_a")
    )
    won = arrays.select("user_id", "_v", "_first", F.explode(F.filter("_a", lambda x: x["_wins"])).alias("_s"))
    place = (F.col("_s.tpos") - F.col("_first") + 1).cast("int")
    return won.select("user_id", F.col("_s.ts").alias("start_ts"), F.slice("_v", place, F.size("_v")).alias("path"))


def longest_day_span(checkins: DataFrame) -> DataFrame:
    """Per user, the calendar days with the widest tpos spread (> 0), ties kept."""
    days = (
        checkins.groupBy("user_id", F.to_date("ts").alias("day"))
        .agg(F.min("tpos").alias("start_tpos"), F.max("tpos").alias("end_tpos"))
        .withColumn("_span", F.col("end_tpos") - F.col("start_tpos"))
        .where(F.col("_span") > 0)
    )
    return keep_max(days, ["user_id"], "_span").select("user_id", "day", "start_tpos", "end_tpos")


def longest_day_run(stops: DataFrame, day_key: str = "day_of_month") -> DataFrame:
    """Per user, the longest runs of two or more stops with the category at both ends."""
    runs = with_runs(stops, day_key)
    g = (
        runs.groupBy(*RUN_KEY)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(F.struct("tpos", "ts", "category")).alias("_f"),
            F.max(F.struct("tpos", "category")).alias("_l"),
        )
        .where(F.col("_n") >= 2)
    )
    return keep_max(g, ["user_id"], "_n").select(
        "user_id",
        F.col("_f.ts").alias("start_ts"),
        F.col("_f.category").alias("first_category"),
        F.col("_l.category").alias("last_category"),
    )


def trajectory_length(log: DataFrame, position: str = "tpos") -> DataFrame:
    """Each user's largest position number (not a row count)."""
    return (
        log.where(F.col("user_id").isNotNull() & F.col(position).isNotNull())
        .groupBy("user_id")
        .agg(F.max(position).alias("length"))
    )


def venue_transitions(stops: DataFrame, position: str | None = None) -> DataFrame:
    """How often users move from one venue straight to another.

    Pairs each stop with the user's next stop by tpos (gaps allowed, across
    days), then counts moves and distinct users per (from_venue_id,
    to_venue_id); stops at null venues are left out of the pairs they would
    form.  ``position`` names a column that numbers each user's stops 1, 2, ...
    in that order, if there is one.
    """
    if position is None:
        stops, position = position_within(stops.select("user_id", "tpos", "venue_id"), ["user_id"], "tpos", "_pos"), "_pos"
    pairs = with_neighbour(stops.select("user_id", position, "venue_id"), ["user_id"], position, ["venue_id"], name="_next", how="inner")
    moves = pairs.select("user_id", "venue_id", F.col("_next.venue_id").alias("to_venue_id")).dropna(subset=["venue_id", "to_venue_id"])
    return moves.groupBy(F.col("venue_id").alias("from_venue_id"), "to_venue_id").agg(
        F.count(F.lit(1)).alias("moves"), F.countDistinct("user_id").alias("users")
    )


def visit_counts(stops: DataFrame, cattype: str = "Airport") -> DataFrame:
    """Stops of one cattype per user; users without any are absent."""
    return stops.where(F.col("cattype") == cattype).groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))


def subpaths(
    stops: DataFrame,
    column: str = "cattype",
    day_key: str | None = "day_of_month",
    max_len: int | None = None,
) -> DataFrame:
    """Every contiguous piece of every run, single stops included.

    Returns (user_id, start_ts, start_tpos, length, path) where path lists
    ``column`` in tpos order with nulls kept.  ``day_key=None`` lets pieces
    cross days (runs then hold a user's whole gap-free stretches).  With ``max_len`` runs are
    collected in blocks of positions, so groups are bounded and few stops are
    shuffled more than once; without it each run is
    collected once and its n(n+1)/2 pieces are sliced out.
    """
    runs = with_runs(stops, day_key)
    if max_len is not None:
        size = max(PIECE_BLOCK, max_len)
        place = F.pmod("tpos", F.lit(size))
        block = F.col("tpos") - place
        # The first stops of a block also extend pieces that start in the block before.
        blocks = F.when(place < max_len - 1, F.array(block - size, block)).otherwise(F.array(block))
        dealt = runs.select(*RUN_KEY, F.struct("tpos", "ts", F.col(column).alias("_v")).alias("_s"), F.explode(blocks).alias("_block"))
        arrays = dealt.groupBy(*RUN_KEY, "_block").agg(F.sort_array(F.collect_list("_s")).alias("_b"))
        longest = F.transform("_b", lambda _, i: F.array_compact(F.array(*[F.get("_b", i + k) for k in range(max_len)])))
        pieces = arrays.select("user_id", "_block", F.explode(longest).alias("_a"))
        pieces = pieces.where(F.col("_a")[0]["tpos"] < F.col("_block") + size)
        return pieces.select(
            "user_id",
            F.col("_a")[0]["ts"].alias("start_ts"),
            F.col("_a")[0]["tpos"].alias("start_tpos"),
            "_a",
            F.explode(F.sequence(F.lit(1), F.size("_a"))).alias("length"),
        ).select(
            "user_id",
            "start_ts",
            "start_tpos",
            "length",
            F.transform(F.slice("_a", 1, F.col("length")), lambda x: x["_v"]).alias("path"),
        )
    arrays = runs.groupBy(*RUN_KEY).agg(
        F.sort_array(F.collect_list(F.struct("tpos", "ts", F.col(column).alias("_v")))).alias("_a")
    )
    # The listed values alone go with every piece: positions and times would take most of the memory.
    arrays = arrays.select("user_id", "_a", F.transform("_a", lambda x: x["_v"]).alias("_all"))
    starts = arrays.select("user_id", "_all", F.posexplode("_a").alias("_i", "_s"))
    pieces = starts.select(
        "user_id",
        "_all",
        "_i",
        "_s",
        F.explode(F.sequence(F.lit(1), F.size("_all") - F.col("_i"))).alias("length"),
    )
    return pieces.select(
        "user_id",
        F.col("_s.ts").alias("start_ts"),
        F.col("_s.tpos").alias("start_tpos"),
        "length",
        F.slice("_all", F.col("_i") + 1, F.col("length")).alias("path"),
    )
