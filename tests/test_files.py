"""Tab-separated check-in and venue files: parsing, quarantine and lossless round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from stopwise.sources import tsv

# Made-up file lines for the test, several of them deliberately broken.
CHECKIN_LINES = [
    (1, "a.tsv", 1, "id\tuserid\tvenueid\tdate\ttpos\r"),
    (2, "a.tsv", 2, "10\t1\tv1\t2018-12-01T23:11:11.000-03:00\t1\r"),
    (3, "a.tsv", 3, "11\t1\tv2\t2018-12-02T08:00:00.000Z\t2\r"),
    (4, "a.tsv", 4, "12\t1\tv3\t2018-12-03\t3\r"),
    (5, "a.tsv", 5, "\r"),
    (6, "a.tsv", 6, "13\t1\tv4\t2018-12-04T08:00:00.000Z\tNaN\r"),
    (7, "a.tsv", 7, "14 1\tv4\t2018-12-04T08:00:00.000Z\t4\r"),
    (8, "a.tsv", 8, "15\t1\tv5\t2018-02-30\t5\r"),
    (9, "a.tsv", 9, "16\t1\t\t2018-12-05\t6\r"),
    (10, "a.tsv", 10, "17\t1\tv6\t2018-12-05T0"),
    (11, "b.tsv", 1, "10\t1\tv1\t2018-12-01T23:11:11.000-03:00\t1\r"),
    (12, "b.tsv", 2, "11\t1\tother\t2018-12-02T08:00:00.000Z\t2\r"),
]

VENUE_LINES = [
    (1, "venueid\tcategory\tlongitude\tlatitude\tcattype\r"),
    (2, "v1\tHome (private)\t45.5\t12.25\tHome\r"),
    (3, "v2\t\t\t\tStation \r"),
    (4, "v3\tCafé\tabc\t1\tRestaurant\r"),
    (5, "v4\tCafé\t1e1\t-2.5\tRestaurant\r"),
    (6, "v1\tOther\t0\t0\tHome\r"),
    (7, "v5\tshort\r"),
    (8, "\r"),
]


def test_checkin_lines(spark):
    lines = spark.createDataFrame(CHECKIN_LINES, "line_id long, file_name string, line_no long, line string")
    loaded = tsv.load_checkin_lines(lines)
    got = sorted(tuple(r) for r in loaded.rows.collect())
    assert got == [
        (10, 1, "v1", dt.datetime(2018, 12, 1, 23, 11, 11), 1),
        (11, 1, "v2", dt.datetime(2018, 12, 2, 8), 2),
        (12, 1, "v3", dt.datetime(2018, 12, 3), 3),
    ]
    bad = sorted((r.line_no, r.reason) for r in loaded.quarantine.collect())
    assert bad == [(6, "bad_tpos"), (7, "field_count"), (8, "bad_time"), (9, "empty_venue"), (10, "field_count")]


def test_venue_lines(spark):
    lines = spark.createDataFrame(VENUE_LINES, "line_id long, line string")
    loaded = tsv.load_venue_lines(lines)
    got = sorted(tuple(r) for r in loaded.rows.collect())
    assert got == [
        ("v1", "Home (private)", "Home", 12.25, 45.5),
        ("v2", None, "Station ", None, None),
        ("v4", "Café", "Restaurant", -2.5, 10.0),
    ]
    assert sorted((r.line_id, r.reason) for r in loaded.quarantine.collect()) == [
        (4, "bad_longitude"),
        (7, "field_count"),
        (8, "field_count"),
    ]


def test_round_trip_is_lossless(spark):
    rows = [
        (1, 5, "v1", dt.datetime(2018, 12, 1, 23, 11, 11, 123456), 1),
        (2, 5, "v2", dt.datetime(2018, 11, 30, 0, 0), 2),
        (3, 6, "V3 ", dt.datetime(2019, 1, 31, 12, 0, 1), 7),
    ]
    df = spark.createDataFrame(rows, "id long, user_id long, venue_id string, ts timestamp_ntz, tpos long")
    target = os.path.join(tempfile.mkdtemp(prefix="stopwise-tsv-test-"), "out")
    tsv.write_checkins_tsv(df, target)
    tsv.write_checkins_tsv(df, target)
    back = sorted(tuple(r) for r in tsv.read_checkins_tsv(spark, target).collect())
    assert back == sorted(rows)
    text = "".join(open(os.path.join(target, f), newline="").read() for f in sorted(os.listdir(target)) if f.startswith("part-"))
    assert text.count("\r\n") == 3
    assert "2018-12-01T23:11:11.123456Z" in text


def test_read_files_from_disk(spark):
    folder = tempfile.mkdtemp(prefix="stopwise-venue-files-")
    with open(os.path.join(folder, "venues.tsv"), "w", newline="") as fh:
        fh.write("".join(line + "\n" for _, line in VENUE_LINES))
    parsed = tsv.read_venues_tsv(spark, folder)
    assert sorted(r.venue_id for r in parsed.rows.collect()) == ["v1", "v2", "v4"]
    swapped = {r.venue_id: (r.lat, r.lon) for r in tsv.read_venues_tsv(spark, folder, coord_order="lat_lon").rows.collect()}
    assert swapped["v1"] == (45.5, 12.25)
    folder = tempfile.mkdtemp(prefix="stopwise-checkin-files-")
    with open(os.path.join(folder, "a.tsv"), "w", newline="") as fh:
        fh.write("".join(line + "\n" for _, name, _, line in CHECKIN_LINES if name == "a.tsv"))
    loaded = tsv.read_checkin_files(spark, folder)
    assert sorted(r.id for r in loaded.rows.collect()) == [10, 11, 12]
    assert loaded.quarantine.count() == 5


def test_only_one_carriage_return_is_dropped(spark):
    # Made-up lines that end in two carriage returns or a line break.
    lines = [(1, "a", 1, "1\t2\tv\t2018-12-01\t3\r\r"), (2, "a", 2, "1\t2\tv\t2018-12-01\t3\n"), (3, "a", 3, "4\t2\tv\t2018-12-01\t3\r")]
    loaded = tsv.load_checkin_lines(spark.createDataFrame(lines, "line_id long, file_name string, line_no long, line string"))
    assert [r.id for r in loaded.rows.collect()] == [4]
    assert [r.reason for r in loaded.quarantine.collect()] == ["bad_tpos", "bad_tpos"]
    venues = tsv.load_venue_lines(spark.createDataFrame([(1, "v\t\t1\t2\tHome\r\r")], "line_id long, line string"))
    assert venues.rows.first().cattype == "Home\r"


def test_written_ids_load_by_the_loading_rules(spark):
    ids = ['a"b', '"quoted"', "back\\slash", " space ", "é"]
    rows = [(i, 1, v, dt.datetime(2018, 12, 1, 8), i) for i, v in enumerate(ids)]
    path = os.path.join(tempfile.mkdtemp(), "out")
    tsv.write_checkins_tsv(spark.createDataFrame(rows, "id long, user_id long, venue_id string, ts timestamp_ntz, tpos long"), path)
    loaded = tsv.read_checkin_files(spark, path)
    assert sorted(tuple(r) for r in loaded.rows.collect()) == rows and loaded.quarantine.isEmpty()
    assert sorted(tuple(r) for r in tsv.read_checkins_tsv(spark, path).collect()) == rows
