"""The trajectory property graph and fixed-shape pattern matching on it.

Schema::

    (Stop) -trajStep-> (Stop)
    (Stop) -isVenue-> (Venue) -hasCategory-> (Categories) -subCategoryOf-> (Category)

A Stop vertex keeps its check-in id (non-negative).  Venues, fine categories
and coarse cattypes are numbered densely from 1 in binary string order within
their kind, and take ids ``-(3n)``, ``-(3n+1)`` and ``-(3n+2)``, so no two
vertices of any kind share an id.

Everything is built with joins and aggregations; nothing is collected to the
driver.  Dense numbering uses range partitioning, so it scales with the number
of distinct values rather than funnelling them through one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopwise.operators.paths import keep_max
from stopwise.operators.sequence import blocked_scan, position_within, with_neighbour
from stopwise.schemas import (
    CATEGORIES,
    CATEGORY,
    EDGE_COLUMNS,
    HAS_CATEGORY,
    HOME_STATION_AIRPORT,
    IS_VENUE,
    STOP,
    SUB_CATEGORY_OF,
    TRAJ_STEP,
    VENUE,
    VERTEX_COLUMNS,
)
from stopwise.session import checkpoint_dir, settle, tasks_for, unbroadcast

# Offsets that keep the id ranges of the three numbered kinds apart.
KIND_OFFSET = {VENUE: 0, CATEGORIES: 1, CATEGORY: 2}
# Vertices and edges that grow with the check-ins, or may: those of these labels and of any label.
GROWING = {STOP, IS_VENUE, TRAJ_STEP, None}


@dataclass
class Graph:
    """A property graph as two DataFrames in the ``vertices`` / ``edges`` layouts.

    ``tasks`` is how many tasks share a join of vertices or edges that may be
    many (see ``session.tasks_for``); None leaves it to Spark.
    """

    vertices: DataFrame
    edges: DataFrame
    tasks: int | None = None


def dense_number(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Number the distinct non-null values of ``column`` 1, 2, ... in binary order.

    Values are range-partitioned and sorted within partitions; each row's
    number is its partition's offset (a running sum over one count per
    partition, a table bounded by the partition count) plus its place inside
    the partition.  The partitioned table is checkpointed so both uses see
    the same assignment even if a task is retried.
    """
    checkpoint_dir(df.sparkSession)
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    local = (
        values.repartitionByRange(column)
        .sortWithinPartitions(column)
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_i", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = local.groupBy("_p").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_c").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_p", "_off")
    return local.join(F.broadcast(offsets), "_p").select(column, (F.col("_off") + F.col("_i") + 1).alias(name))


def kind_id(n: Column, kind: str) -> Column:
    """Vertex id of the n-th value of a numbered kind."""
    return -(F.lit(3) * n + F.lit(KIND_OFFSET[kind]))


@dataclass
class Numbering:
    """Dense numbers of venues, fine categories and coarse cattypes."""

    venues: DataFrame
    categories: DataFrame
    cattypes: DataFrame


def number_kinds(venues: DataFrame) -> Numbering:
    return Numbering(
        venues=dense_number(venues, "venue_id"),
        categories=dense_number(venues, "category"),
        cattypes=dense_number(venues, "cattype"),
    )


def stop_vertices(checkins: DataFrame) -> DataFrame:
    """One Stop vertex per check-in."""
    return checkins.select(
        F.col("id"),
        F.lit(None).cast("string").alias("name"),
        "user_id",
        F.to_date("ts").alias("day"),
        "tpos",
        F.lit(STOP).alias("label"),
    )


def _named_vertices(numbers: DataFrame, column: str, kind: str) -> DataFrame:
    return numbers.select(
        kind_id(F.col("n"), kind).alias("id"),
        F.col(column).alias("name"),
        F.lit(None).cast("long").alias("user_id"),
        F.lit(None).cast("date").alias("day"),
        F.lit(None).cast("long").alias("tpos"),
        F.lit(kind).alias("label"),
    )


def build_vertices(checkins: DataFrame, venues: DataFrame, numbering: Numbering | None = None) -> DataFrame:
    """Vertices for every stop, venue, category and cattype, visited or not."""
    numbering = numbering or number_kinds(venues)
    return (
        stop_vertices(checkins)
        .unionByName(_named_vertices(numbering.venues, "venue_id", VENUE))
        .unionByName(_named_vertices(numbering.categories, "category", CATEGORIES))
        .unionByName(_named_vertices(numbering.cattypes, "cattype", CATEGORY))
    )


def step_edges(checkins: DataFrame) -> DataFrame:
    """trajStep from each stop to the same user's next stop by tpos, across gaps and days."""
    ranked = position_within(checkins.select("user_id", "tpos", "id"), ["user_id"], "tpos", "_pos")
    pairs = with_neighbour(ranked, ["user_id"], "_pos", ["id"], offset=1, name="_next", how="inner")
    return pairs.select(F.col("id").alias("src"), F.col("_next.id").alias("dst"), F.lit(TRAJ_STEP).alias("label"))


def venue_edges(checkins: DataFrame, venue_numbers: DataFrame) -> DataFrame:
    """isVenue from each stop to its venue; stops at unknown venues get none."""
    return checkins.join(venue_numbers, "venue_id").select(
        F.col("id").alias("src"), kind_id(F.col("n"), VENUE).alias("dst"), F.lit(IS_VENUE).alias("label")
    )


def hierarchy_edges(venues: DataFrame, numbering: Numbering | None = None) -> DataFrame:
    """hasCategory per venue with a category; one subCategoryOf per category.

    A category filed under several cattypes points to the cattype of its
    lowest venue id that has one.
    """
    numbering = numbering or number_kinds(venues)
    has = (
        venues.where(F.col("category").isNotNull())
        .join(numbering.venues, "venue_id")
        .select(kind_id(F.col("n"), VENUE).alias("src"), "category")
        .join(numbering.categories.withColumnRenamed("n", "_c"), "category")
        .select("src", kind_id(F.col("_c"), CATEGORIES).alias("dst"), F.lit(HAS_CATEGORY).alias("label"))
    )
    chosen = (
        venues.where(F.col("category").isNotNull() & F.col("cattype").isNotNull())
        .groupBy("category")
        .agg(F.min(F.struct("venue_id", "cattype"))["cattype"].alias("cattype"))
    )
    sub = (
        chosen.join(numbering.categories.withColumnRenamed("n", "_c"), "category")
        .join(numbering.cattypes.withColumnRenamed("n", "_t"), "cattype")
        .select(
            kind_id(F.col("_c"), CATEGORIES).alias("src"),
            kind_id(F.col("_t"), CATEGORY).alias("dst"),
            F.lit(SUB_CATEGORY_OF).alias("label"),
        )
    )
    return has.unionByName(sub)


def build_edges(checkins: DataFrame, venues: DataFrame, numbering: Numbering | None = None) -> DataFrame:
    numbering = numbering or number_kinds(venues)
    return (
        step_edges(checkins)
        .unionByName(venue_edges(checkins, numbering.venues))
        .unionByName(hierarchy_edges(venues, numbering))
        .select(*EDGE_COLUMNS)
    )


def build_graph(checkins: DataFrame, venues: DataFrame) -> Graph:
    """The whole graph of check-ins and venues, numbering each kind once."""
    numbering = number_kinds(venues)
    return Graph(build_vertices(checkins, venues, numbering), build_edges(checkins, venues, numbering))


def materialize(graph: Graph) -> Graph:
    """Checkpoint both frames so pattern joins read the graph instead of rebuilding it.

    A multi-node pattern scans the vertices and edges many times; reading a
    checkpoint in the session's shared checkpoint folder replaces rebuilding
    the graph from check-ins for each pattern vertex.
    """
    checkpoint_dir(graph.vertices.sparkSession)
    vertices, edges = graph.vertices.checkpoint(eager=True), graph.edges.checkpoint(eager=True)
    return Graph(vertices, edges, graph.tasks or tasks_for(edges))


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` over ``tasks`` tasks, so that a join on these keys is as well."""
    return rows.repartition(tasks, *keys) if tasks else rows


def _labelled(df: DataFrame, label: str | None, tasks: int | None = None, key: str = "id") -> DataFrame:
    """The vertices or edges of one label, or all, to be joined by ``key``; joins shuffle those that may be many."""
    rows = df if label is None else df.where(F.col("label") == label)
    if label in GROWING:
        return unbroadcast(dealt(rows, tasks, key))
    return dealt(rows, tasks, key) if label == VENUE else rows


def vertices_by_label(graph: Graph, label: str = STOP) -> DataFrame:
    return _labelled(graph.vertices, label, graph.tasks)


# ---------------------------------------------------------------- pattern matching


@dataclass
class Node:
    """A named pattern vertex: optional label and optional predicate on vertex columns."""

    label: str | None = None
    where: Column | None = None


def match_pattern(graph: Graph, nodes: dict[str, Node], edges: Sequence[tuple[str, str | None, str]]) -> DataFrame:
    """Fixed-shape pattern match; one struct column per node name.

    ``edges`` lists ``(src_name, label or None, dst_name)``; with no edges the
    pattern is a single node and its vertices are scanned.  Matching starts
    from the first edge's source and joins the edges in the order given, so
    list the selective end first; every edge after the first must touch a
    node already bound.  Each node's filters are applied before it is joined,
    and two names may bind the same vertex.  Edge rows take part in the
    joins, so repeated edges repeat matches.
    """

    def vertex_frame(name: str) -> DataFrame:
        spec = nodes.get(name, Node())
        v = _labelled(graph.vertices, spec.label, graph.tasks)
        if spec.where is not None:
            v = v.where(spec.where)
        return v.select(F.struct(*VERTEX_COLUMNS).alias(name))

    def edge_frame(label: str | None, i: int, key: str) -> DataFrame:
        e = _labelled(graph.edges, label, graph.tasks, key)
        return e.select(F.col("src").alias(f"_s{i}"), F.col("dst").alias(f"_d{i}"))

    if not edges:
        if len(nodes) != 1:
            raise ValueError("a pattern without edges must name exactly one node")
        return vertex_frame(next(iter(nodes)))
    first_src = edges[0][0]
    result = vertex_frame(first_src)
    bound = {first_src}
    for i, (src, label, dst) in enumerate(edges):
        e = edge_frame(label, i, "src" if src in bound else "dst")
        if src in bound and dst in bound:
            result = result.join(e, (F.col(f"{src}.id") == F.col(f"_s{i}")) & (F.col(f"{dst}.id") == F.col(f"_d{i}")))
        elif src in bound:
            result = result.join(e, F.col(f"{src}.id") == F.col(f"_s{i}"))
            result = result.join(vertex_frame(dst), F.col(f"_d{i}") == F.col(f"{dst}.id"))
            bound.add(dst)
        elif dst in bound:
            result = result.join(e, F.col(f"{dst}.id") == F.col(f"_d{i}"))
            result = result.join(vertex_frame(src), F.col(f"_s{i}") == F.col(f"{src}.id"))
            bound.add(src)
        else:
            raise ValueError(f"edge {src}->{dst} touches no node bound so far")
        result = result.drop(f"_s{i}", f"_d{i}")
    return result


def cattype_chain(prefix: str, cattype: str) -> tuple[dict[str, Node], list[tuple[str, str, str]]]:
    """Nodes and edges tying a cattype name to stop ``{prefix}s`` through venue and category."""
    k, c, v, s = f"{prefix}k", f"{prefix}c", f"{prefix}v", f"{prefix}s"
    nodes = {
        k: Node(CATEGORY, F.col("name") == cattype),
        c: Node(CATEGORIES),
        v: Node(VENUE),
        s: Node(STOP),
    }
    edges = [(c, SUB_CATEGORY_OF, k), (v, HAS_CATEGORY, c), (s, IS_VENUE, v)]
    return nodes, edges


def motif_sequence_starts(graph: Graph, pattern: Sequence[str] = HOME_STATION_AIRPORT) -> DataFrame:
    """Users whose stops follow ``pattern`` along trajStep edges, as a graph match.

    The pattern is the chain s1 -trajStep-> s2 -trajStep-> ... where each
    stop reaches a Category named as given through isVenue, hasCategory and
    subCategoryOf.  Stops of the named cattypes are found once and stored,
    and so are the steps that lead from one cattype of the pattern to the
    next; only these are then linked step by step.  A stop with several
    cattypes matches if any fits.  Returns (user_id, starts) with the
    distinct tpos of matching first stops, ascending.
    """
    pattern = list(pattern)
    typed = settle(stop_cattypes(graph, pattern))
    end = lambda key, name: unbroadcast(dealt(typed.select(F.col("id").alias(key), F.col("cattype").alias(name)), graph.tasks, key))
    steps = _labelled(graph.edges, TRAJ_STEP, graph.tasks, "src").select("src", "dst")
    wanted = [F.struct(F.lit(a).alias("_from"), F.lit(b).alias("_to")) for a, b in zip(pattern, pattern[1:])]
    chain = typed.where(F.col("cattype") == pattern[0]).select(F.col("id").alias("_head"), F.col("id").alias("_at"))
    if wanted:
        steps = steps.join(end("src", "_from"), "src").join(end("dst", "_to"), "dst")
        steps = settle(steps.where(F.struct("_from", "_to").isin(wanted)))
    for a, b in zip(pattern, pattern[1:]):
        step = steps.where((F.col("_from") == a) & (F.col("_to") == b)).select(F.col("src").alias("_at"), "dst")
        chain = chain.join(unbroadcast(dealt(step, graph.tasks, "_at")), "_at").select("_head", F.col("dst").alias("_at"))
    heads = chain.select("_head").distinct().join(vertices_by_label(graph).select("id", "user_id", "tpos"), F.col("_head") == F.col("id"))
    return heads.groupBy("user_id").agg(F.sort_array(F.collect_set("tpos")).alias("starts"))


def motif_cattype_visits(graph: Graph, cattype: str = "Airport") -> DataFrame:
    """Per user, distinct paths Stop -> Venue -> any -> Category(cattype) over edges of any label."""
    nodes = {
        "k": Node(CATEGORY, F.col("name") == cattype),
        "x": Node(),
        "v": Node(VENUE),
        "s": Node(STOP),
    }
    edges = [("x", None, "k"), ("v", None, "x"), ("s", None, "v")]
    matched = match_pattern(graph, nodes, edges)
    paths = matched.select(
        F.col("s.user_id").alias("user_id"), F.col("s.id").alias("_s"), F.col("v.id").alias("_v"),
        F.col("x.id").alias("_x"), F.col("k.id").alias("_k"),
    ).distinct()
    return paths.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("visits"))


def stop_cattypes(graph: Graph, cattypes: Sequence[str]) -> DataFrame:
    """Distinct (stop id, cattype name) over Stop -isVenue-> Venue -hasCategory-> Categories -subCategoryOf-> Category.

    Only the named cattypes are followed, from the Category end, so that the
    many stops are joined with venues once and not carried up to the cattypes.
    """
    nodes = {"v": Node(VENUE), "c": Node(CATEGORIES), "k": Node(CATEGORY, F.col("name").isin(sorted(set(cattypes))))}
    found = match_pattern(graph, nodes, [("c", SUB_CATEGORY_OF, "k"), ("v", HAS_CATEGORY, "c")])
    venues = found.select(F.col("v.id").alias("dst"), F.col("k.name").alias("cattype")).distinct()
    visits = _labelled(graph.edges, IS_VENUE, graph.tasks, "dst").select("src", "dst").join(venues, "dst")
    return visits.join(vertices_by_label(graph).select("id"), F.col("src") == F.col("id")).select("id", "cattype").distinct()


def graph_same_day_pairs(graph: Graph, origin: str = "Home", destination: str = "Airport") -> DataFrame:
    """Distinct (user, day, origin tpos, day, later destination tpos) pairs on one date."""
    stops = vertices_by_label(graph).where(
        F.col("user_id").isNotNull() & F.col("day").isNotNull() & F.col("tpos").isNotNull()
    ).select("id", "user_id", "day", "tpos")
    typed = stops.join(stop_cattypes(graph, [origin, destination]), "id")
    a = typed.where(F.col("cattype") == origin).select("user_id", "day", F.col("tpos").alias("start_tpos")).distinct()
    b = typed.where(F.col("cattype") == destination).select("user_id", "day", F.col("tpos").alias("end_tpos")).distinct()
    pairs = a.join(b, ["user_id", "day"]).where(F.col("end_tpos") > F.col("start_tpos"))
    return pairs.select(
        "user_id", F.col("day").alias("start_day"), "start_tpos", F.col("day").alias("end_day"), "end_tpos"
    ).distinct()


def graph_daily_round_trips(graph: Graph) -> DataFrame:
    """User-days whose lowest- and highest-tpos venue-linked stops differ but share a venue."""
    nodes = {"s": Node(STOP), "v": Node(VENUE)}
    linked = match_pattern(graph, nodes, [("s", IS_VENUE, "v")]).select(
        F.col("s.id").alias("id"), F.col("s.user_id").alias("user_id"), F.col("s.day").alias("day"),
        F.col("s.tpos").alias("tpos"), F.col("v.name").alias("venue"),
    ).where(F.col("user_id").isNotNull() & F.col("day").isNotNull() & F.col("tpos").isNotNull())
    day = Window.partitionBy("user_id", "day")
    first, last = F.col("tpos") == F.col("_lo"), F.col("tpos") == F.col("_hi")
    ends = (
        dealt(linked, graph.tasks, "user_id", "day")
        .withColumns({"_lo": F.min("tpos").over(day), "_hi": F.max("tpos").over(day)})
        .where((first | last) & F.col("venue").isNotNull())
        .groupBy("user_id", "day", "venue")
        .agg(F.collect_set(F.when(first, F.col("id"))).alias("_from"), F.collect_set(F.when(last, F.col("id"))).alias("_to"))
    )
    pairs = ends.select(F.explode("_from").alias("from_id"), "_to").select("from_id", F.explode("_to").alias("to_id"))
    return pairs.where(F.col("from_id") != F.col("to_id")).distinct()


def graph_longest_day_span(vertices: DataFrame) -> DataFrame:
    """Per user, the dates whose Stop vertices span the most positions (> 0), ties kept."""
    stops = vertices.where(
        (F.col("label") == STOP) & F.col("user_id").isNotNull() & F.col("day").isNotNull() & F.col("tpos").isNotNull()
    )
    days = (
        stops.groupBy("user_id", "day")
        .agg(F.min("tpos").alias("start_tpos"), F.max("tpos").alias("end_tpos"))
        .withColumn("_span", F.col("end_tpos") - F.col("start_tpos"))
        .where(F.col("_span") > 0)
    )
    return keep_max(days, ["user_id"], "_span").select("user_id", "day", "start_tpos", "end_tpos")


def graph_trajectory_length(vertices: DataFrame) -> DataFrame:
    """Largest tpos of each user's Stop vertices (null when all are null)."""
    return (
        vertices.where((F.col("label") == STOP) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("tpos").alias("length"))
    )


def next_hops(stops: DataFrame, origin: str = "Home", destination: str = "Airport") -> DataFrame:
    """For every origin stop, the trajStep distance to the user's next destination stop.

    The trajectory graph is a chain per user, so the breadth-first distance
    is a difference of dense positions; the next destination comes from a
    blocked suffix-minimum scan, which stays parallel for hot users.
    Returns (id, user_id, hops, target_id).
    """
    ranked = position_within(stops.select("user_id", "tpos", "id", "cattype"), ["user_id"], "tpos", "_pos")
    target = F.when(F.col("cattype") == destination, F.struct(F.col("_pos").alias("p"), F.col("id").alias("i")))
    scanned = blocked_scan(ranked, ["user_id"], "_pos", target, "min", following=True, inclusive=False, name="_t")
    return scanned.where((F.col("cattype") == origin) & F.col("_t").isNotNull()).select(
        "id", "user_id", (F.col("_t.p") - F.col("_pos")).alias("hops"), F.col("_t.i").alias("target_id")
    )
