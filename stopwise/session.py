"""Session settings and shared scratch space.

Jobs that must cut lineage or write intermediate tables do so under the
session's checkpoint folder, which on a cluster names shared storage.  When a
local session has none (as in tests), a fresh temporary folder is used.
"""

from __future__ import annotations

import math
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Runtime settings that the operators are designed around: adaptive execution
# re-plans joins from measured sizes and splits skewed shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


#: Rows of ids, positions and the like that one task joins: some dozen MB.
ROWS_PER_TASK = 500_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "stopwise") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    # With few, small shuffle partitions, merging them only removes parallelism.
    builder = builder.config("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only when unset.

    A cluster names shared storage in ``spark.checkpoint.dir``; a local
    session without one (tests, notebooks) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stopwise-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one job run."""
    return os.path.join(checkpoint_dir(spark), "stopwise", f"{name}-{uuid.uuid4().hex[:12]}")


def tasks_for(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks that should share a shuffle of ``rows``, at least one for each core; counts the rows.

    Spark merges shuffle partitions by their size on disk.  Ids and positions
    take many times more in memory, so the memory of a task that sorts them
    would grow with the table.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / rows_per_task))


def unbroadcast(df: DataFrame) -> DataFrame:
    """``df`` for joins that shuffle it, however small its files are.

    Spark guesses the size of a table from its Parquet files.  Ids and labels
    compress so well that millions of rows pass for few, and would be copied
    to Spark's driver and to every executor.
    """
    return df.hint("merge")


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Frames made and run in this block let go of their shuffle files when they are done.

    Shuffle files otherwise stay on the executors' disks until the garbage
    collector of Spark's driver finds their plan, so a job of many steps would
    hold the sum of all its shuffles.  Use it for results that are stored and
    read back, since a frame that runs again has to shuffle again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder and free the disk that its shuffles took."""
    checkpoint_dir(df.sparkSession)
    with brief_shuffles(df.sparkSession):
        # A frame keeps the setting under which it was made, hence the new one.
        return df.select("*").checkpoint()
