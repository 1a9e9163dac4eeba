"""Spark session setup, shared working directory management, and helpers for running plans safely on a cluster."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from flightstate import files

# Maximum row count for broadcasting a narrow table.
MAX_BROADCAST_ROWS = 500_000


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session for the CLI. Master, memory and shuffle partitions come from `spark-submit`."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = _create_temp_dir(
            spark, f"file:{Path(tempfile.gettempdir()).as_posix()}", "session"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted when the application exits."""
    return _create_temp_dir(spark, get_shared_dir(spark), purpose)


def _create_temp_dir(spark: SparkSession, parent: str, purpose: str) -> str:
    temp_dir = files.ManagedDirectory(
        spark, f"{parent.rstrip('/')}/flightstate-{purpose}-{uuid.uuid4().hex}"
    )
    temp_dir.remove_at_exit()
    return temp_dir.path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def has_rows(rows: DataFrame) -> bool:
    """Return whether the DataFrame has any rows. Unlike `isEmpty`, this stops at the first non-empty partition."""
    return bool(rows.select().take(1))


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame if its row count is small enough, otherwise a sort-merge join."""
    row_count = rows.count() if row_count is None else row_count
    return broadcast(rows) if row_count <= MAX_BROADCAST_ROWS else rows.hint("merge")


def prepare_skewed_lookup(group_aggregates: DataFrame) -> DataFrame:
    """Prepare a lookup with one row per group for joining back to its potentially skewed source rows.

    Joining directly on the aggregation output would force each group into a single task. After checkpointing,
    the lookup is either small enough to broadcast, or Spark can split the skewed partitions.
    """
    return broadcast_if_small(checkpoint(group_aggregates))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within a `with` block. Partitions are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def job_settings(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply Spark settings tuned for this library's files, without overriding any already set."""
    defaults = {
        # The default file open cost of 4 MB would limit each task to 32 poll files.
        "spark.sql.files.openCostInBytes": "256k",
        # Cap listing parallelism; otherwise Spark launches one task per directory or file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        # The default INT96 type has no statistics, so timestamp filters could not skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        **(more or {}),
    }
    applied_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
