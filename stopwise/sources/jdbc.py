"""Relational tables over JDBC, read in parallel by a numeric column.

The check-in table of a relational store is read as ``num_partitions``
range queries on ``partition_column`` (for example ``user_id``), so no single
connection streams the whole table; writes use batched inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 64,
    **options: str,
) -> DataFrame:
    """Read a table, split into ``num_partitions`` ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000, **options: str) -> None:
    """Insert rows in batches of ``batch_size`` per statement group."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
