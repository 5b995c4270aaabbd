"""Tab-separated check-in and venue files.

Cleaned check-in files hold five fields per line: check-in id, user id, venue
id, time and tpos, with CRLF line ends and no header.  The time is ISO text
whose wall-clock part is the value; a trailing offset or ``Z`` is ignored, and
a bare date means midnight.  Venue files hold venue id, category, longitude,
latitude and cattype (note the coordinate order).

Loading parses lines with built-in string expressions, so bad lines are
routed to a quarantine frame instead of failing the job or turning silently
into nulls.  Writing keeps each user's rows together and in tpos order by
range-partitioning on (user_id, tpos): a very active user spans several
consecutive files instead of one oversized one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INTEGER = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Date, optionally followed by T, clock time with milli- or microseconds, and an offset or Z.
TIME = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})(T([0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(?:[0-9]{3})?)(Z|[+-][0-9]{2}:[0-9]{2}))?\z"

# How cleaned check-in files write times: wall clock with microseconds.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

CHECKIN_HEADER = "id"
VENUE_HEADER = "venueid"


@dataclass
class Parsed:
    """Good typed rows and the quarantined lines with a reason."""

    rows: DataFrame
    quarantine: DataFrame


def _text(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def _fields(line: Column) -> Column:
    return F.split(_text(line), "\t", -1)


def wall_clock(text: Column) -> Column:
    """Wall-clock timestamp of ISO time text; null unless the text is valid.

    The offset or ``Z`` is ignored and a bare date means midnight.
    """
    day = F.regexp_extract(text, TIME, 1)
    clock = F.regexp_extract(text, TIME, 3)
    joined = F.when(clock == "", F.concat(day, F.lit(" 00:00:00"))).otherwise(F.concat_ws(" ", day, clock))
    return F.when(text.rlike(TIME), joined.try_cast("timestamp_ntz"))


def parse_checkin_lines(lines: DataFrame) -> Parsed:
    """Split raw check-in lines into typed rows and a quarantine.

    ``lines`` has (line_id, file_name, line_no, line).  After one trailing
    carriage return is dropped, empty lines and header lines (first field
    ``id``) are skipped; anything else that is not exactly five valid fields
    is quarantined with (file_name, line_no, line, reason).
    """
    checked = _checked_checkins(lines)
    good = checked.where(F.col("reason").isNull()).select("line_id", "id", "user_id", "venue_id", "ts", "tpos")
    bad = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return Parsed(good, bad)


def _checked_checkins(lines: DataFrame) -> DataFrame:
    """Typed check-in lines with the reason for which a line is bad, null for good ones."""
    f = _fields(F.col("line"))
    staged = lines.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        _text(F.col("line")).alias("_text"),
        f.alias("_f"),
    )
    typed = staged.select(
        "*",
        F.when(F.col("_f")[0].rlike(INTEGER), F.col("_f")[0].try_cast("long")).alias("id"),
        F.when(F.col("_f")[1].rlike(INTEGER), F.col("_f")[1].try_cast("long")).alias("user_id"),
        F.col("_f")[2].alias("venue_id"),
        F.when(F.size("_f") == 5, wall_clock(F.col("_f")[3])).alias("ts"),
        F.when(F.col("_f")[4].rlike(INTEGER), F.col("_f")[4].try_cast("long")).alias("tpos"),
    )
    skipped = (F.col("_text") == "") | (F.col("_f")[0] == CHECKIN_HEADER)
    reason = (
        F.when(F.size("_f") != 5, "field_count")
        .when(F.col("id").isNull(), "bad_id")
        .when(F.col("user_id").isNull(), "bad_user")
        .when(F.col("venue_id") == "", "empty_venue")
        .when(F.col("ts").isNull(), "bad_time")
        .when(F.col("tpos").isNull(), "bad_tpos")
    )
    return typed.where(~skipped).withColumn("reason", reason)


def load_checkin_lines(lines: DataFrame) -> Parsed:
    """Typed check-ins, one per id (lowest line_id wins), plus the quarantine."""
    parsed = parse_checkin_lines(lines)
    best = parsed.rows.groupBy("id").agg(F.min(F.struct("line_id", "user_id", "venue_id", "ts", "tpos")).alias("r"))
    rows = best.select(
        "id",
        F.col("r.user_id").alias("user_id"),
        F.col("r.venue_id").alias("venue_id"),
        F.col("r.ts").alias("ts"),
        F.col("r.tpos").alias("tpos"),
    )
    return Parsed(rows, parsed.quarantine)


def parse_venue_lines(lines: DataFrame, coord_order: str = "lon_lat") -> Parsed:
    """Split raw venue lines into typed venues and a quarantine.

    Fields: venue id (non-empty), category, two coordinates, cattype; empty
    text becomes null and coordinates must be empty or numbers.  The third
    field is longitude and the fourth latitude (``coord_order="lon_lat"``),
    or the other way round with ``"lat_lon"``.  The header (first field
    ``venueid``) is skipped.
    """
    lon_i, lat_i = (2, 3) if coord_order == "lon_lat" else (3, 2)
    f = _fields(F.col("line"))
    staged = lines.select("line_id", "line", f.alias("_f"))

    def text(i: int) -> Column:
        return F.when(F.col("_f")[i] != "", F.col("_f")[i])

    def coord(i: int) -> Column:
        return F.when(F.col("_f")[i].rlike(NUMBER), F.col("_f")[i].try_cast("double"))

    typed = staged.select(
        "line_id",
        "line",
        "_f",
        F.col("_f")[0].alias("venue_id"),
        text(1).alias("category"),
        text(4).alias("cattype"),
        coord(lat_i).alias("lat"),
        coord(lon_i).alias("lon"),
    )
    reason = (
        F.when(F.size("_f") != 5, "field_count")
        .when(F.col("venue_id") == "", "empty_venue")
        .when((F.col("_f")[lon_i] != "") & F.col("lon").isNull(), "bad_longitude")
        .when((F.col("_f")[lat_i] != "") & F.col("lat").isNull(), "bad_latitude")
    )
    checked = typed.where(F.col("_f")[0] != VENUE_HEADER).withColumn("reason", reason)
    good = checked.where(F.col("reason").isNull()).select("line_id", "venue_id", "category", "cattype", "lat", "lon")
    bad = checked.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return Parsed(good, bad)


def load_venue_lines(lines: DataFrame, coord_order: str = "lon_lat") -> Parsed:
    """Typed venues, one per venue id (lowest line_id wins), plus the quarantine."""
    parsed = parse_venue_lines(lines, coord_order)
    best = parsed.rows.groupBy("venue_id").agg(F.min(F.struct("line_id", "category", "cattype", "lat", "lon")).alias("r"))
    rows = best.select(
        "venue_id",
        F.col("r.category").alias("category"),
        F.col("r.cattype").alias("cattype"),
        F.col("r.lat").alias("lat"),
        F.col("r.lon").alias("lon"),
    )
    return Parsed(rows, parsed.quarantine)


def write_checkins_tsv(checkins: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write check-ins as headerless, CRLF, tab-separated files.

    Each user's rows stay together and in tpos order: range partitioning on
    (user_id, tpos) splits even the busiest user over consecutive files.
    The target folder is replaced by default, so a rerun never duplicates.
    """
    fields = [F.col("id").cast("string"), F.col("user_id").cast("string"), F.col("venue_id"), F.date_format("ts", TIME_FORMAT), F.col("tpos").cast("string")]
    ordered = checkins.repartitionByRange("user_id", "tpos").sortWithinPartitions("user_id", "tpos")
    # Plain text: the format knows neither quotes nor escapes.
    lines = ordered.select(F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields]).alias("value"))
    lines.write.mode(mode).option("lineSep", "\r\n").text(path)
    return path


def read_checkins_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read check-in files by the loading rules, failing on any line that would be quarantined."""
    checked = _checked_checkins(read_text_lines(spark, path))
    failure = F.raise_error(F.concat(F.lit("bad check-in line ("), F.col("reason"), F.lit("): "), F.col("line"))).cast("boolean")
    good = checked.where(F.when(F.col("reason").isNotNull(), failure).otherwise(F.lit(True)))
    return good.select("id", "user_id", "venue_id", "ts", "tpos")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as (line_id, file_name, line_no, line) for the line parsers.

    ``line_id`` increases along each input split, so within a file read as
    one split earlier lines win ties; ``line_no`` is not known for raw text.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_venues_tsv(spark: SparkSession, path: str, coord_order: str = "lon_lat") -> Parsed:
    """Typed venues and quarantined lines from venue files under ``path``."""
    return load_venue_lines(read_text_lines(spark, path), coord_order)


def read_checkin_files(spark: SparkSession, path: str) -> Parsed:
    """Typed check-ins and quarantined lines from cleaned check-in files under ``path``."""
    return load_checkin_lines(read_text_lines(spark, path))
