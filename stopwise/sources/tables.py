"""Readers for the Parquet tables a deployment keeps in one folder.

``checkin_log``    raw check-ins as inserted (checkin_id, user_id, venue_id, utc_ts, tpos, loaded_at)
``venue_catalog``  venues (venue_id, category, cattype, latitude, longitude)
``checkin_lines``  text lines of cleaned check-in files (line_id, file_name, line_no, line)
``venue_lines``    text lines of the venue file (line_id, line)
``graph_nodes``    nodes exported from a graph database
``graph_edges``    relationships exported from a graph database
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the session has cores.

    A table stored as one file with one row group scans as a single task, and
    everything up to the first shuffle (filters, partial aggregation) then
    runs on one core.  Large tables have many splits and pass through as is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, spread over the cores if it scans as too few splits."""
    return spread(spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")))


def read_checkin_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkin_log")


def read_venue_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The venue catalog as scanned: small, so it is left for joins to broadcast."""
    return spark.read.parquet(os.path.join(data_dir, "venue_catalog.parquet"))


def catalog_venues(catalog: DataFrame) -> DataFrame:
    """The venue catalog in the canonical ``venues`` layout, values as stored."""
    return catalog.select(
        "venue_id",
        "category",
        "cattype",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )


def read_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_venues(read_venue_catalog(spark, data_dir))
