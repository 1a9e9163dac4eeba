"""Idempotent table writes on plain Parquet, and job progress tracking."""

import posixpath
import uuid
from collections import deque
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from flightstate import files
from flightstate.cluster import broadcast_if_small, job_settings
from flightstate.functions import ColumnOrName
from flightstate.sources.tables import empty_table


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    rebalance: bool = True,
) -> None:
    """Overwrite only the partitions present in `df`, using dynamic partition overwrite.

    Rebalancing adds a shuffle but evens out file sizes by coalescing small partitions and splitting
    large ones. It can be skipped if the data is already ordered by partition.
    """
    writer = (
        df.hint("rebalance", *partition_by) if rebalance else df
    ).write.partitionBy(*partition_by)
    with job_settings(df.sparkSession):
        writer.options(partitionOverwriteMode="dynamic", **(options or {})).save(
            path, file_format, "overwrite"
        )


def truncate_partitions(
    template_df: DataFrame, partition_dirs: Iterable[str], file_format: str = "parquet"
) -> None:
    """Truncate partitions, which `replace_partitions` cannot do. Missing partitions are skipped."""
    spark = template_df.sparkSession
    for partition_dir in partition_dirs:
        if files.exists(spark, partition_dir):
            empty_table(spark, template_df.schema).write.save(
                partition_dir, file_format, "overwrite"
            )


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table in evenly sized files. For idempotency, pass only rows not already stored."""
    with job_settings(df.sparkSession):
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).mode(
            "append"
        ).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Write a batch to its own partition. Rewriting the same batch ID overwrites that partition."""
    replace_partitions(
        df.withColumn("batch", lit(batch_id)), path, ["batch"], rebalance=False
    )


class StepMarkerStore:
    """Tracks completed steps as empty marker files in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def __contains__(self, step: object) -> bool:
        return files.exists(self.spark, f"{self.path}/{step}")

    def add(self, step: object) -> None:
        """Mark a step as completed."""
        files.touch(self.spark, f"{self.path}/{step}")

    def steps(self) -> set[str]:
        """Return the names of all completed steps."""
        return set(
            map(
                posixpath.basename,
                files.glob(self.spark, f"{files.escape_glob(self.path)}/*"),
            )
        )


def get_or_create_job_id(spark: SparkSession, job_dir: str) -> str:
    """Return a unique job ID that is stable for the lifetime of `job_dir`."""
    id_store = StepMarkerStore(spark, f"{job_dir}/_identity")
    if not id_store.steps():
        id_store.add(uuid.uuid4().hex)
    return min(id_store.steps())


class SnapshotTable:
    """A single-writer table that stores each full snapshot or appended delta in a new directory.

    The current state is the latest snapshot plus subsequent deltas. Only directories with a success marker count,
    so an interrupted write leaves the last committed state readable. Each directory name includes the step that
    wrote it, which lets a restarted job check whether that step committed.
    """

    # Number of snapshots retained for in-flight readers. Older snapshots from the same run are deleted.
    KEPT = 3
    ADDITION = "plus"

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.last_step: str | None = None
        self.folders: list[str] = []
        self._version, self._written = 0, deque([[]])
        for marker in files.glob(spark, f"{path}/v*_*_*/_SUCCESS"):
            self._take_in(posixpath.dirname(marker))

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        """Read the current state using the table's session or the given one, such as a micro-batch's session."""
        spark = spark or self.spark
        if not self.folders:
            return empty_table(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*self.folders)

    def replace(self, df: DataFrame, step: object) -> None:
        """Write `df` as the next snapshot. It may be derived from the current snapshot."""
        self._written.append([self._write(df, step, "")])
        if len(self._written) > self.KEPT:
            for expired_dir in self._written.popleft():
                expired_dir.remove()

    def add(self, df: DataFrame, step: object) -> None:
        """Append `df` as a delta without rewriting the current snapshot."""
        self._written[-1].append(self._write(df, step, self.ADDITION))

    def _write(
        self, df: DataFrame, step: object, write_type: str
    ) -> files.ManagedDirectory:
        dir_name = (
            f"v{self._version + 1:010d}_{write_type}{uuid.uuid4().hex[:8]}_{step}"
        )
        version_dir = files.ManagedDirectory(self.spark, f"{self.path}/{dir_name}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("append").parquet(version_dir.path)
        self._take_in(version_dir.path)
        return version_dir

    def _take_in(self, version_dir: str) -> None:
        version, write_id, self.last_step = posixpath.basename(version_dir).split(
            "_", 2
        )
        self._version = int(version.removeprefix("v"))
        self.folders = (
            [*self.folders, version_dir]
            if write_id.startswith(self.ADDITION)
            else [version_dir]
        )


class LatestPerAircraftTable:
    """A table of the latest row per aircraft by the `order_by` columns. Upsert cost scales with the rows changed.

    Each step appends a delta for its own aircraft, and reads deduplicate to the latest row (merge-on-read).
    Deltas are compacted into a new snapshot every `FOLD_STEPS` steps.
    """

    FOLD_STEPS = 30

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order_by: Sequence[ColumnOrName],
    ):
        self.table = SnapshotTable(spark, path, schema)
        self.order = order_by
        self.columns = empty_table(spark, schema).columns

    def has_step(self, step: object) -> bool:
        """Return whether `step` is the most recently committed step."""
        return self.table.last_step == str(step)

    def read(self) -> DataFrame:
        """Return the latest row for each aircraft."""
        return self._latest(self.table.read())

    def of(self, df: DataFrame) -> DataFrame:
        """Return the latest stored row for each aircraft in `df`. Other aircraft are filtered out at read time."""
        stored_df = self.table.read(df.sparkSession)
        if not self.table.folders:
            return stored_df
        return self._latest(
            stored_df.join(
                broadcast_if_small(df.select("icao24").distinct()),
                "icao24",
                "left_semi",
            )
        )

    def upsert(self, df: DataFrame, step: object) -> None:
        """Upsert the latest row for each aircraft in `df`, unless `step` is already the last committed step."""
        if self.has_step(step):
            return
        updates_df = df.select(*self.columns)
        if len(self.table.folders) < self.FOLD_STEPS:
            self.table.add(self._latest(updates_df), step)
        else:
            self.table.replace(
                self._latest(self.table.read(df.sparkSession).union(updates_df)), step
            )

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self.columns), struct(*self.order))
        return df.groupBy("icao24").agg(latest_row.alias("row")).select("row.*")
