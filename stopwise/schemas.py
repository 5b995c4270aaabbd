"""Canonical schemas shared by every operator.

``checkins``  one row per stop:           id, user_id, venue_id, ts, tpos
``venues``    one row per venue:          venue_id, category, cattype, lat, lon
``vertices``  property-graph vertices:    id, name, user_id, day, tpos, label
``edges``     property-graph relations:   src, dst, label
"""

from pyspark.sql import types as T

CHECKINS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("venue_id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("tpos", T.LongType()),
    ]
)

VENUES = T.StructType(
    [
        T.StructField("venue_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("cattype", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

VERTICES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("tpos", T.LongType()),
        T.StructField("label", T.StringType()),
    ]
)

EDGES = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("label", T.StringType()),
    ]
)

CHECKIN_COLUMNS = [f.name for f in CHECKINS.fields]
VENUE_COLUMNS = [f.name for f in VENUES.fields]
VERTEX_COLUMNS = [f.name for f in VERTICES.fields]
EDGE_COLUMNS = [f.name for f in EDGES.fields]

# Graph labels: a stop, its venue, the fine category and the coarse cattype.
STOP = "Stop"
VENUE = "Venue"
CATEGORIES = "Categories"
CATEGORY = "Category"

# Relationship types of the trajectory graph.
TRAJ_STEP = "trajStep"
IS_VENUE = "isVenue"
HAS_CATEGORY = "hasCategory"
SUB_CATEGORY_OF = "subCategoryOf"

# The travel pattern asked about most often, as coarse cattypes in order.
HOME_STATION_AIRPORT = ("Home", "Station", "Airport")
