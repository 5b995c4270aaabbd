"""Fastest routes and forecasts against brute force, and meetings and exchanged coordinates on small rows."""

from __future__ import annotations

import datetime as dt
import heapq
import random
from collections import Counter

from pyspark.sql import functions as F
from stopwise.operators.coordinates import exchanged_coordinates
from stopwise.operators.forecast import next_venues
from stopwise.operators.routes import fastest_moves, fastest_routes
from stopwise.plans import jobs
from stopwise.schemas import CHECKINS

START = dt.datetime(2018, 12, 1)
VENUES = "venue_id string, lat double, lon double"


def brute_times(moves, targets):
    into = {}
    for a, b, t in moves:
        into.setdefault(b, []).append((a, t))
    times, heap = {}, [(0, t) for t in targets]
    while heap:
        time, node = heapq.heappop(heap)
        if node not in times:
            times[node] = time
            for other, t in into.get(node, []):
                heapq.heappush(heap, (time + t, other))
    return times


def test_fastest_routes(spark):
    rnd = random.Random(3)
    for nodes, links, targets in ((25, 60, ["n0", "n1"]), (12, 70, ["n3"]), (5, 5, [])):
        cost = {(f"n{rnd.randrange(nodes)}", f"n{rnd.randrange(nodes)}"): rnd.randint(1, 9) for _ in range(links)}
        # A slow direct move beside a faster chain of many moves.
        cost |= {(f"c{i}", f"c{i + 1}"): 1 for i in range(8)} | {("c8", "n3"): 1, ("c0", "n3"): 50}
        moves = [(*pair, t) for pair, t in cost.items()]
        got = fastest_routes(spark.createDataFrame(moves, "src string, dst string, micros bigint"),
                             spark.createDataFrame([(t,) for t in targets * 2], "node string")).collect()
        assert {r.node: r.micros for r in got} == brute_times(moves, targets) and len({r.node for r in got}) == len(got)
        for r in got:
            assert r.path[0] == r.node and r.path[-1] in targets and len(set(r.path)) == len(r.path)
            assert sum(x in targets for x in r.path) == 1
            assert sum(cost[pair] for pair in zip(r.path, r.path[1:])) == r.micros


def test_moves_that_take_no_time_are_ignored(spark):
    at = lambda h: START + dt.timedelta(hours=h)
    rows = [(1, 1, "a", at(0), 1), (2, 1, "b", at(2), 2), (3, 1, "a", at(1), 3), (4, 1, "c", at(1), 4), (5, 2, "a", at(5), 1), (6, 2, "b", at(6), 2)]
    assert [tuple(r) for r in fastest_moves(spark.createDataFrame(rows, CHECKINS)).collect()] == [("a", "b", 3_600_000_000)]


def test_exchanged_coordinates_show_in_speeds(spark):
    places = {"a": (10.0, 50.0), "b": (50.1, 10.1), "c": (50.2, 10.0), "even": (50.0, 50.0), "far": (50.0, 110.0), "none": (None, 10.0)}
    order = ["a", "b", "a", "c", "b", "even", "c", "none", "b", "b", "far", "c"]
    rows = [(i, 1, v, START + dt.timedelta(hours=3 * i), i) for i, v in enumerate(order)]
    venues = spark.createDataFrame([(v, *p) for v, p in places.items()], VENUES)
    got = {r.venue_id: tuple(r)[1:] for r in exchanged_coordinates(spark.createDataFrame(rows, CHECKINS).join(venues, "venue_id")).collect()}
    assert got["a"] == (3, 3, 0)
    assert got["even"] == (2, 2, 2)
    assert set(got) == {"a", "b", "c", "even"}


def plain_hits(stops, since):
    """How often the user's most frequent venues before ``since``, then everyone's, hold the venue of a later stop."""
    everyone = Counter(r.venue_id for r in stops if r.ts < since)
    own = {}
    for r in stops:
        if r.ts < since:
            own.setdefault(r.user_id, Counter())[r.venue_id] += 1
    ranked = lambda c: sorted(c, key=lambda v: (-c[v], v))
    common = ranked(everyone)
    by_place = {(r.user_id, r.tpos): r.venue_id for r in stops}
    hits = 0
    for r in stops:
        left = by_place.get((r.user_id, r.tpos - 1))
        if r.ts >= since and left:
            plain = [v for v in dict.fromkeys(ranked(own.get(r.user_id, {})) + common) if v != left]
            hits += r.venue_id in plain[:5]
    return hits


def test_forecast_beats_the_plain_list(spark, small_dir):
    since = dt.datetime(2019, 1, 1)
    stops = jobs.pruned_stops(spark, small_dir).collect()
    by_place, by_id = {(r.user_id, r.tpos): r for r in stops}, {r.id: r for r in stops}
    got = jobs.next_venue_forecast(spark, small_dir).collect()
    assert {r.id for r in got} == {r.id for r in stops if r.ts >= since and (r.user_id, r.tpos - 1) in by_place} and len(got) == len({r.id for r in got})
    for r in got:
        assert len(set(r.candidates)) == 5 and by_place[r.user_id, by_id[r.id].tpos - 1].venue_id not in r.candidates
    assert sum(by_id[r.id].venue_id in r.candidates for r in got) >= plain_hits(stops, since)


def test_forecast_uses_no_later_stop(spark):
    rnd = random.Random(8)
    rows, n = [], 0
    for user in range(4):
        last = None
        for pos in range(1, 60):
            last = rnd.choice([v for v in "abcdefghij" if v != last])
            n += 1
            rows.append((n, user, last, START + dt.timedelta(days=pos), pos))
    venues = spark.createDataFrame([(v, 0.0, 0.0) for v in "abcdefghijkl"], VENUES)
    since = START + dt.timedelta(days=25)
    forecast = lambda r: {x.id: x.candidates for x in next_venues(spark.createDataFrame(r, CHECKINS), venues, since).collect()}
    full = forecast(rows)
    cut = forecast([r for r in rows if r[4] < 40] + [(*r[:2], "k", *r[3:]) for r in rows if r[4] == 40])
    assert all(full[i] == found for i, found in cut.items()) and len(cut) == 4 * 16
    assert next_venues(spark.createDataFrame([], CHECKINS), venues, since).count() == 0


def test_routes_of_the_tables_end_at_airports(spark, small_dir):
    stops = jobs.pruned_enriched(spark, small_dir).where(F.col("cattype") == "Airport")
    airports = {r.venue_id for r in stops.select("venue_id").distinct().collect()}
    got = jobs.airport_access_times(spark, small_dir).collect()
    assert airports == {r.venue_id for r in got if r.micros == 0}
    assert all(r.path[-1] in airports and not airports & set(r.path[:-1]) for r in got)
