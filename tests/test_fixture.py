"""Golden answers of every trajectory question on the hand-made fixture."""

from __future__ import annotations

import datetime as dt

import pytest
from fixture_data import at, checkins_df, venues_df

from stopwise.operators import cleaning, graph, paths, pruning


@pytest.fixture(scope="module")
def checkins(spark):
    return checkins_df(spark)


@pytest.fixture(scope="module")
def venues(spark):
    return venues_df(spark)


@pytest.fixture(scope="module")
def stops(checkins, venues):
    return cleaning.enrich(checkins, venues)


@pytest.fixture(scope="module")
def located(checkins, venues):
    return cleaning.locate(checkins, venues)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_sequence_starts(stops):
    assert rows(paths.sequence_starts(stops)) == [(21, 1), (23, 1)]


def test_sequence_starts_by_user(stops):
    assert rows(paths.sequence_starts_by_user(stops)) == [(21, [1]), (23, [1])]


def test_same_day_pairs(stops):
    found = paths.same_day_pairs(stops).collect()
    assert sorted((r.user_id, r.start_tpos, r.end_tpos) for r in found) == [(21, 1, 3), (23, 1, 3), (26, 1, 3), (26, 1, 5), (26, 2, 3), (26, 2, 5)]
    assert all(r.start_day == r.end_day for r in found)


def test_same_day_best_path(stops):
    assert rows(paths.same_day_best_path(stops)) == [
        (21, 5, ["Home", "Station", "Airport", "Home"]),
        (23, 6, ["Home", "Station", "Airport"]),
        (26, 9, ["Home", "Home", "Airport", "Restaurant", "Airport"]),
    ]


def test_daily_round_trips(located):
    assert rows(paths.daily_round_trips(located)) == [(1, 4), (12, 13), (14, 18)]


def test_closed_paths(stops):
    assert rows(paths.closed_paths(stops)) == [
        (21, at(5), ["h", "s", "a", "h"]),
        (23, at(7), ["c", "c"]),
        (24, at(5), ["m", "k", "m", "k", "m"]),
        (24, at(5, 2), ["m", "k", "m"]),
        (26, at(9, 2), ["a", "c", "a"]),
    ]


def test_longest_day_span(checkins):
    def day(n):
        return at(n).date()

    assert rows(paths.longest_day_span(checkins)) == [
        (21, day(5), 1, 4),
        (22, day(5), 4, 5),
        (22, day(6), 6, 7),
        (23, day(6), 1, 3),
        (24, day(5), 1, 5),
        (26, day(9), 1, 5),
    ]


def test_longest_day_run(stops):
    assert rows(paths.longest_day_run(stops)) == [
        (21, at(5), "Maple Flat", "Maple Flat"),
        (22, at(5), "Maple Flat", "Corner Cafe"),
        (22, at(6), "North Platform", "Regional Airfield"),
        (23, at(6), "Oak House", "Regional Airfield"),
        (24, at(5), "Green Grocer", "Green Grocer"),
        (26, at(9), "Maple Flat", "Regional Airfield"),
    ]


def test_trajectory_length_and_visits(checkins, stops):
    lengths = rows(paths.trajectory_length(checkins.withColumnRenamed("id", "checkin_id")))
    assert lengths == [(21, 4), (22, 7), (23, 5), (24, 5), (25, 9), (26, 5)]
    assert rows(paths.visit_counts(stops)) == [(21, 1), (22, 1), (23, 1), (25, 1), (26, 2)]


def test_activity_counts_venues_missing_from_the_catalog(spark, venues):
    from stopwise.schemas import CHECKINS, VENUES

    # A known venue without a category is not an unknown one; a null venue is.
    plain = venues.unionByName(spark.createDataFrame([("p", None, None, 0.0, 0.0)], VENUES))
    data = [(i, 1, v, at(5, i), i) for i, v in enumerate(["h", "p", "zz", None, "p"])]
    r = cleaning.user_activity_profile(spark.createDataFrame(data, CHECKINS), plain).first()
    assert (r.stops, r.active_days, r.venues, r.unknown_venue_stops) == (5, 1, 3, 2)


def test_subpaths_count_matches_runs(stops):
    pieces = paths.subpaths(stops)
    runs = paths.with_runs(stops).groupBy("user_id", "dkey", "run").count().collect()
    assert pieces.count() == sum(r["count"] * (r["count"] + 1) // 2 for r in runs)
    bounded = paths.subpaths(stops, max_len=5)
    assert bounded.count() == pieces.where("length <= 5").count()


def test_prune(located):
    # Dropped: flights (3, 8, 11, 22, 24) and the repeated cafe (13).
    kept = pruning.prune_trajectories(located).collect()
    assert sorted(r.id for r in kept) == [1, 2, 4, 5, 6, 7, 9, 10, 12, 14, 15, 16, 17, 18, 19, 20, 21, 23]
    by_user = {}
    for r in kept:
        by_user.setdefault(r.user_id, []).append(r.tpos)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_user.values())
    first = {r.id: r.tpos for r in pruning.prune_trajectories(located, keep_first_tpos=True).collect()}
    # Later kept stops still count from 2.
    assert (first[5], first[6], first[7], first[19]) == (4, 2, 3, 9)


def test_graph_counts(checkins, venues):
    g = graph.build_graph(checkins, venues)
    labels = dict(rows(g.vertices.groupBy("label").count()))
    assert labels == {"Stop": 24, "Venue": 6, "Categories": 6, "Category": 5}
    kinds = dict(rows(g.edges.groupBy("label").count()))
    assert kinds == {"trajStep": 18, "isVenue": 24, "hasCategory": 6, "subCategoryOf": 6}
    assert g.vertices.select("id").distinct().count() == 41


def test_graph_answers_equal_window_answers(checkins, stops, venues):
    g = graph.build_graph(checkins, venues)
    assert rows(graph.motif_sequence_starts(g)) == rows(paths.sequence_starts_by_user(stops))
    assert rows(graph.motif_cattype_visits(g)) == rows(paths.visit_counts(stops))
    pairs = rows(paths.same_day_pairs(stops))
    assert rows(graph.graph_same_day_pairs(g)) == pairs


def test_day_of_month_merges_months(spark, venues):
    from stopwise.schemas import CHECKINS

    # Home on 1 January, Airport on 1 February: one run by day of month only.
    data = [(1, 1, "h", dt.datetime(2019, 1, 1, 9), 1), (2, 1, "a", dt.datetime(2019, 2, 1, 9), 2)]
    stops = cleaning.enrich(spark.createDataFrame(data, CHECKINS), venues)
    assert rows(paths.same_day_best_path(stops)) == [(1, 1, ["Home", "Airport"])]
    assert rows(paths.same_day_best_path(stops, day_key="date")) == []
    assert rows(paths.same_day_pairs(stops)) == []


def test_null_cattype_kept_in_paths(spark, venues):
    from stopwise.schemas import CHECKINS

    # Home, an unknown venue, Airport on one day: the null stays in the path.
    data = [(1, 1, "h", at(5), 1), (2, 1, "zz", at(5), 2), (3, 1, "a", at(5), 3)]
    stops = cleaning.enrich(spark.createDataFrame(data, CHECKINS), venues)
    assert rows(paths.same_day_best_path(stops)) == [(1, 5, ["Home", None, "Airport"])]


def test_gaps_break_sequence_starts_only(spark, venues):
    from stopwise.schemas import CHECKINS

    # Home, Station, Airport at tpos 1, 2, 4: consecutive stops but not consecutive positions.
    data = [(1, 1, "h", at(5), 1), (2, 1, "s", at(5), 2), (3, 1, "a", at(5), 4)]
    stops = cleaning.enrich(spark.createDataFrame(data, CHECKINS), venues)
    assert rows(paths.sequence_starts(stops)) == []
    assert rows(paths.sequence_starts_by_user(stops)) == [(1, [1])]


def test_closed_path_needs_the_longest(spark, venues):
    from stopwise.schemas import CHECKINS

    # Venues x, y, z, y on one day at distinct times: from y the longest piece closes.
    data = [(i + 1, 1, v, dt.datetime(2018, 12, 1, 8 + i), i + 1) for i, v in enumerate(["c", "h", "m", "h"])]
    stops = cleaning.enrich(spark.createDataFrame(data, CHECKINS), venues)
    assert rows(paths.closed_paths(stops)) == [(1, dt.datetime(2018, 12, 1, 9), ["h", "m", "h"])]
    located = cleaning.locate(spark.createDataFrame(data, CHECKINS), venues)
    assert rows(paths.daily_round_trips(located)) == []
