"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet file per table (``checkin_log.parquet``,
``venue_catalog.parquet``, ...).  Jobs that write files put them in a fresh
folder under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopwise.operators import (
    audit,
    cleaning,
    companions,
    coordinates,
    flow_rank,
    forecast,
    graph,
    paths,
    patterns,
    pruning,
    routes,
    shortest_paths,
    store_answers,
    synth,
)
from stopwise.schemas import TRAJ_STEP
from stopwise.session import checkpoint_dir, scratch_path, settle
from stopwise.sources import graph_store, tsv
from stopwise.sources.tables import read_checkin_log, read_table, read_venues

# ---------------------------------------------------------------- inputs


def stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned stops: one per (user, tpos), lowest checkin_id wins."""
    return cleaning.stops_from_log(read_checkin_log(spark, data_dir))


def enriched_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.enrich(stops(spark, data_dir), read_venues(spark, data_dir))


def materialized(df: DataFrame) -> DataFrame:
    """Checkpoint a frame that later steps read in several branches.

    Ordered scans read their input twice (rows and block carries), and
    column pruning makes the two reads differ, so without this the raw
    table would be scanned and deduplicated once per branch.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def enriched_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialized(enriched_stops(spark, data_dir))


def located_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.locate(stops(spark, data_dir), read_venues(spark, data_dir))


def pruned_stops(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Cleaned trajectories: located stops with repeats and too-fast moves pruned."""
    return pruning.prune_trajectories(located_stops(spark, data_dir), **options)


def pruned_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.enrich(pruned_stops(spark, data_dir), read_venues(spark, data_dir))


# ---------------------------------------------------------------- preparation


def enrich_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_stops(spark, data_dir)


def locate_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return located_stops(spark, data_dir)


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.distinct_users(read_checkin_log(spark, data_dir))


def user_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.user_trajectories(stops(spark, data_dir))


def dedupe_checkin_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_log(read_checkin_log(spark, data_dir))


def checkin_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quality_report(read_checkin_log(spark, data_dir), read_venues(spark, data_dir))


def unknown_venue_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.unknown_venue_references(read_checkin_log(spark, data_dir), read_venues(spark, data_dir))


def category_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.category_type_conflicts(read_venues(spark, data_dir))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.user_activity_profile(stops(spark, data_dir), read_venues(spark, data_dir))


def pruned_venue_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between venues on the cleaned trajectories, to compare with those on the raw ones."""
    return paths.venue_transitions(pruned_stops(spark, data_dir), position="tpos")


def leg_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return pruning.leg_metrics(located_stops(spark, data_dir))


def speed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pruning.speed_violations(located_stops(spark, data_dir))


# ---------------------------------------------------------------- trajectory questions


def sequence_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.sequence_starts(enriched_stops(spark, data_dir))


def sequence_starts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.sequence_starts_by_user(enriched_once(spark, data_dir))


def same_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.same_day_pairs(enriched_stops(spark, data_dir))


def same_day_best_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.same_day_best_path(enriched_once(spark, data_dir))


def same_day_best_path_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.same_day_best_path(enriched_once(spark, data_dir), day_key="date")


def daily_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.daily_round_trips(located_stops(spark, data_dir))


def closed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.closed_paths(enriched_once(spark, data_dir))


def closed_paths_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.closed_paths(enriched_once(spark, data_dir), day_key="date")


def longest_day_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.longest_day_span(stops(spark, data_dir))


def longest_day_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.longest_day_run(enriched_once(spark, data_dir))


def longest_day_run_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.longest_day_run(enriched_once(spark, data_dir), day_key="date")


def trajectory_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.trajectory_length(read_checkin_log(spark, data_dir))


def venue_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.venue_transitions(stops(spark, data_dir))


def visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.visit_counts(enriched_stops(spark, data_dir))


def subpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.subpaths(enriched_once(spark, data_dir), column="cattype")


def subpaths_up_to_five(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.subpaths(enriched_once(spark, data_dir), column="category", max_len=5)


# ---------------------------------------------------------------- pruning


def prune_keep_first_tpos(spark: SparkSession, data_dir: str) -> DataFrame:
    return pruned_stops(spark, data_dir, keep_first_tpos=True)


def prune_trajectories_exact_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return pruned_stops(spark, data_dir, whole_hours=False)


def pruning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return pruning.pruning_rejects(stops(spark, data_dir), read_venues(spark, data_dir))


def pruned_sequence_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.sequence_starts(pruned_enriched(spark, data_dir))


def pruned_sequence_starts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.sequence_starts_by_user(pruned_enriched(spark, data_dir))


def pruned_closed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.closed_paths(pruned_enriched(spark, data_dir))


def pruned_longest_day_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.longest_day_run(pruned_enriched(spark, data_dir))


def pruned_best_path_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.same_day_best_path(pruned_enriched(spark, data_dir))


def pruned_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.visit_counts(pruned_enriched(spark, data_dir))


def pruned_trajectory_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.trajectory_length(pruned_stops(spark, data_dir))


def pruned_longest_day_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.longest_day_span(pruned_stops(spark, data_dir))


def pruned_daily_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.daily_round_trips(pruned_stops(spark, data_dir))


def frequent_trip_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders of cattypes that at least one in a hundred days of the cleaned trajectories hold."""
    return patterns.frequent_patterns(patterns.day_sequences(pruned_enriched(spark, data_dir)), one_in=100)


def venue_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each visited venue is to the movement between venues on the cleaned trajectories."""
    stops_ = pruned_stops(spark, data_dir)
    # Chosen before they are stored, so that the users of each move are not told apart for nothing.
    moves = paths.venue_transitions(stops_, position="tpos")
    moves = settle(moves.select(F.col("from_venue_id").alias("src"), F.col("to_venue_id").alias("dst"), "moves"))
    ranks = flow_rank.page_rank(stops_.select(F.col("venue_id").alias("node")).distinct(), moves)
    return ranks.select(F.col("node").alias("venue_id"), "rank")


def companion_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who were at the same venue within half an hour on three dates or more."""
    return companions.companions(settle(pruned_stops(spark, data_dir)))


def airport_access_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest way from each visited venue to an airport, along moves that users made."""
    airport = F.col("cattype") == "Airport"
    stops_ = settle(pruned_enriched(spark, data_dir).select("user_id", "tpos", "venue_id", "ts", airport.alias("airport")))
    airports = stops_.where("airport").select(F.col("venue_id").alias("node"))
    return routes.fastest_routes(routes.fastest_moves(stops_), airports).withColumnRenamed("node", "venue_id")


def next_venue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five likeliest venues of every stop from 2019 on, forecast from the stops before it."""
    return forecast.next_venues(settle(pruned_stops(spark, data_dir)), read_venues(spark, data_dir), since=dt.datetime(2019, 1, 1))


def venue_coordinate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue, legs that are too fast as stored and with its latitude and longitude exchanged."""
    return coordinates.exchanged_coordinates(located_stops(spark, data_dir))


# ---------------------------------------------------------------- files


def loaded_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins parsed from the lines of cleaned check-in files."""
    return tsv.load_checkin_lines(read_table(spark, data_dir, "checkin_lines")).rows


def loaded_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venues parsed from the lines of the venue file."""
    return tsv.load_venue_lines(read_table(spark, data_dir, "venue_lines")).rows


def load_cleaned_checkin_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_checkins(spark, data_dir)


def checkin_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the cleaned check-in files that do not parse, with the reason."""
    return tsv.load_checkin_lines(read_table(spark, data_dir, "checkin_lines")).quarantine


def load_venue_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_venues(spark, data_dir)


def venue_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the venue file that do not parse, with the reason."""
    return tsv.load_venue_lines(read_table(spark, data_dir, "venue_lines")).quarantine


def checkin_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loaded check-ins as tab-separated files and read them back strictly."""
    target = scratch_path(spark, "checkin-files")
    tsv.write_checkins_tsv(loaded_checkins(spark, data_dir), target)
    return tsv.read_checkins_tsv(spark, target)


def prune_checkin_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the raw table and write the cleaned trajectories as tab-separated files.

    Returns the rows read back from the written files.
    """
    target = scratch_path(spark, "pruned")
    tsv.write_checkins_tsv(pruned_stops(spark, data_dir), target)
    return tsv.read_checkins_tsv(spark, target)


def file_sequence_starts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    stops_ = cleaning.enrich(loaded_checkins(spark, data_dir), loaded_venues(spark, data_dir))
    return paths.sequence_starts_by_user(stops_)


# ---------------------------------------------------------------- graph


def assign_venue_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.dense_number(read_venues(spark, data_dir), "venue_id")


def build_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.build_vertices(stops(spark, data_dir), read_venues(spark, data_dir))


def stop_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.stop_vertices(stops(spark, data_dir)).select("id", "user_id", "day", "tpos")


def step_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.step_edges(materialized(stops(spark, data_dir)))


def venue_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    venues = read_venues(spark, data_dir)
    return graph.venue_edges(stops(spark, data_dir), graph.dense_number(venues, "venue_id"))


def hierarchy_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.hierarchy_edges(read_venues(spark, data_dir))


def build_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.build_edges(materialized(stops(spark, data_dir)), read_venues(spark, data_dir))


def built_graph(spark: SparkSession, data_dir: str) -> graph.Graph:
    """The graph of cleaned stops and catalog venues, materialised once for repeated matching."""
    return graph.materialize(graph.build_graph(materialized(stops(spark, data_dir)), read_venues(spark, data_dir)))


def motif_home_station_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.motif_sequence_starts(built_graph(spark, data_dir))


def motif_airport_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.motif_cattype_visits(built_graph(spark, data_dir))


def graph_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the built graph as label-partitioned Parquet and read the vertices back."""
    prefix = scratch_path(spark, "graph")
    built = graph.build_graph(materialized(stops(spark, data_dir)), read_venues(spark, data_dir))
    graph_store.write_graph(built, prefix)
    return graph_store.read_graph(spark, prefix).vertices


def store_answer_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops on which the tables and the graph stored from them disagree."""
    venues = read_venues(spark, data_dir)
    stops_ = settle(pruned_stops(spark, data_dir))
    prefix = scratch_path(spark, "graph")
    graph_store.write_graph(graph.build_graph(stops_, venues), prefix)
    stored = graph_store.read_graph(spark, prefix)
    return store_answers.answer_differences(
        store_answers.table_answers(cleaning.enrich(stops_, venues)), store_answers.graph_answers(stored)
    )


def populate_graph_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the graph from the check-in and venue files, store it, return its vertices."""
    built = graph.build_graph(loaded_checkins(spark, data_dir), loaded_venues(spark, data_dir))
    prefix = scratch_path(spark, "graph")
    graph_store.write_graph(built, prefix)
    return graph_store.read_graph(spark, prefix).vertices


def export_graph_bulk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bulk-load files of the graph built from the files; report rows per file set."""
    built = graph.build_graph(loaded_checkins(spark, data_dir), loaded_venues(spark, data_dir))
    target = scratch_path(spark, "bulk")
    written = graph_store.export_property_graph(built, target)
    counts = [
        spark.read.csv(written[label], header=True).select(F.lit("node").alias("kind"), F.lit(label).alias("name"))
        for label in graph_store.NODE_PROPERTIES
    ]
    rels = spark.read.csv(written["relationships"], header=True).select(
        F.lit("relationship").alias("kind"), F.col("type").cast("string").alias("name")
    )
    union = counts[0]
    for frame in counts[1:] + [rels]:
        union = union.unionByName(frame)
    return union.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("rows"))


def exported_graph(spark: SparkSession, data_dir: str) -> graph.Graph:
    return graph_store.import_property_graph(
        read_table(spark, data_dir, "graph_nodes"), read_table(spark, data_dir, "graph_edges")
    )


def import_graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the graph database export, store it as Parquet, return the vertices."""
    prefix = scratch_path(spark, "imported")
    graph_store.write_graph(exported_graph(spark, data_dir), prefix)
    return graph_store.read_graph(spark, prefix).vertices


def dangling_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_store.dangling_edges(read_table(spark, data_dir, "graph_nodes"), read_table(spark, data_dir, "graph_edges"))


def graph_pattern_starts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.motif_sequence_starts(exported_graph(spark, data_dir))


def graph_same_day_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_same_day_pairs(exported_graph(spark, data_dir))


def graph_daily_round_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_daily_round_trips(exported_graph(spark, data_dir))


def graph_round_trip_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ways taken on the stored graph from the first to the last stop of each daily round trip."""
    exported = graph.materialize(exported_graph(spark, data_dir))
    steps = exported.edges.where(F.col("label") == TRAJ_STEP)
    return shortest_paths.all_shortest_paths(steps, graph.graph_daily_round_trips(exported))


def graph_export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of the exported graph that break the trajectory model, with the rule."""
    exported = graph.materialize(exported_graph(spark, data_dir))
    return audit.model_violations(exported).select("issue", F.col("id").alias("node_id"))


def graph_longest_day_span_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_longest_day_span(graph_store.import_vertices(read_table(spark, data_dir, "graph_nodes")))


def graph_trajectory_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.graph_trajectory_length(graph_store.import_vertices(read_table(spark, data_dir, "graph_nodes")))


def graph_airport_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.motif_cattype_visits(exported_graph(spark, data_dir))


def home_to_airport_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.next_hops(enriched_once(spark, data_dir))


# ---------------------------------------------------------------- generation


def generate_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """A month of synthetic check-ins for 1,000 users over the catalog's venues (seed 42)."""
    return synth.generate_checkins(read_venues(spark, data_dir))
