"""A hand-made trajectory set: 6 venues on one line of latitude and 24 check-ins of 6 users.

The stops of a day are two hours apart from 08:00 on.  All venues but the
airport lie within 45 km, so only moves to and from the airport are too fast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from stopwise.schemas import CHECKINS, VENUES

# (venue_id, category, cattype, longitude); 0.1 degrees are 11 km
VENUE_ROWS = [
    ("h", "Maple Flat", "Home", 0.0),
    ("k", "Oak House", "Home", 0.1),
    ("s", "North Platform", "Station", 0.2),
    ("c", "Corner Cafe", "Restaurant", 0.3),
    ("m", "Green Grocer", "Market", 0.4),
    ("a", "Regional Airfield", "Airport", 3.0),
]

# (user, position of the first stop, day in March 2020: venues in order)
WALKS = [
    (21, 1, {5: "hsah"}),  # a round trip by train and plane
    (22, 4, {5: "hc", 6: "sa"}),  # two days of equal length
    (23, 1, {6: "ksa", 7: "cc"}),  # one stop repeated
    (24, 1, {5: "mkmkm"}),  # a loop within a loop
    (25, 9, {8: "a"}),  # a single stop
    (26, 1, {9: "hkaca"}),  # two homes, then the airport twice
]


def at(day: int, stop: int = 0) -> dt.datetime:
    """The time of a day's stop, counted from 0."""
    return dt.datetime(2020, 3, day, 8 + 2 * stop)


def checkin_rows() -> list[tuple]:
    rows = []
    for user, tpos, days in WALKS:
        for day, venues in days.items():
            for k, venue in enumerate(venues):
                rows.append((len(rows) + 1, user, venue, at(day, k), tpos))
                tpos += 1
    return rows


def venues_df(spark: SparkSession):
    return spark.createDataFrame([(v, c, t, 0.0, lon) for v, c, t, lon in VENUE_ROWS], VENUES)


def checkins_df(spark: SparkSession):
    return spark.createDataFrame(checkin_rows(), CHECKINS)
