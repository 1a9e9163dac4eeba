"""Base classes and helpers for streaming jobs: query lifecycle, sinks and state handling."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightstate import files
from flightstate.cluster import cached, is_local, job_settings
from flightstate.functions import ColumnOrName
from flightstate.functions.clock import seconds_between
from flightstate.settings import MAX_DELAY_SECONDS, TRIGGER_SECONDS
from flightstate.sinks.tables import LatestPerAircraftTable, SnapshotTable, write_batch
from flightstate.sources.tables import read_table_or_empty

PROCESSING_TIME_TRIGGER = {"processingTime": f"{TRIGGER_SECONDS} seconds"}
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# Spark also drops rows that lie exactly on the watermark, hence the extra second.
WATERMARK_DELAY = f"{MAX_DELAY_SECONDS + 1} seconds"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


@dataclass(frozen=True)
class StreamJob(ABC):
    """One or more streaming queries over the same source, with their output at `folder/table`."""

    folder: str
    schema: ClassVar[str]

    @abstractmethod
    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, fully configured except for checkpoint location and trigger."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the job's current output."""
        return read_table_or_empty(spark, self.path("table"), self.schema)

    def start(
        self, source: DataFrame, trigger: Mapping = PROCESSING_TIME_TRIGGER
    ) -> list[StreamingQuery]:
        """Start or resume the queries without blocking. If one fails to start, the others are stopped."""
        queries = []
        with job_settings(
            source.sparkSession, self._settings(source.sparkSession)
        ), ExitStack() as cleanup:
            for name, writer in self.writers(source).items():
                writer = writer.option(
                    "checkpointLocation", self.path(f"checkpoints/{name}")
                )
                queries.append(writer.trigger(**trigger).start())
                cleanup.callback(queries[-1].stop)
            cleanup.pop_all()
        return queries

    def run(
        self, source: DataFrame, trigger: Mapping = PROCESSING_TIME_TRIGGER
    ) -> None:
        """Run until all queries terminate. If one fails, stop the others and raise its error."""
        # A query copies the config at startup, but its file source keeps reading the session's config.
        with job_settings(source.sparkSession):
            active_queries = self.start(source, trigger)
            try:
                while active_queries:
                    active_queries = [
                        query
                        for query in active_queries
                        if not query.awaitTermination(1)
                    ]
            finally:
                for query in active_queries:
                    query.stop()

    def replay(self, spark: SparkSession, stages: Iterable[DataFrame]) -> DataFrame:
        """Process all available data after each replay stage and return the final output."""
        for source in stages:
            self.run(source, AVAILABLE_NOW_TRIGGER)
        return self.read(spark)

    def path(self, name: str) -> str:
        """Return the path of `name` under the job's directory."""
        return f"{self.folder}/{name}"

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends to the named Parquet table. The file sink's log makes this exactly-once."""
        return df.writeStream.format("parquet").option("path", self.path(name))

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        settings = {
            # No output waits on the watermark, so no-data micro-batches would only add overhead.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
            # Merge sessions before the shuffle so a hot key's reports are not all merged in one task.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        }
        if not is_local(spark):
            # RocksDB keeps large state off-heap, and changelog checkpointing uploads only the changes.
            settings["spark.sql.streaming.stateStore.providerClass"] = (
                f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
            )
            settings[
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
            ] = "true"
        if files.qualify_path(spark, self.folder).startswith("file:"):
            # A mounted file system already provides atomic renames and checksums.
            manager_class = f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
            settings["spark.sql.streaming.checkpointFileManagerClass"] = manager_class
            settings["spark.sql.streaming.checkpoint.fileChecksum.enabled"] = "false"
        return settings


class UpsertJob(StreamJob):
    """A job that merges each micro-batch into a snapshot table exactly once."""

    @abstractmethod
    def changes(self, source: DataFrame) -> DataFrame:
        """Return the stream of rows to merge."""

    @abstractmethod
    def merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Return the snapshot with one micro-batch of changes applied."""

    def read(self, spark: SparkSession) -> DataFrame:
        return SnapshotTable(spark, self.path("table"), self.schema).read()

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        table = SnapshotTable(source.sparkSession, self.path("table"), self.schema)

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if table.last_step == str(batch_id):
                # Already merged before a restart. Spark must still evaluate the batch to update its state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.replace(
                    self.merge(table.read(batch_df.sparkSession), batch_df), batch_id
                )

        return {
            "table": self.changes(source)
            .writeStream.outputMode("update")
            .foreachBatch(upsert_batch)
        }


def make_stateful_batch_handler(
    state_table: LatestPerAircraftTable,
    transform: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
    path: str,
) -> Callable[[DataFrame, int], None]:
    """Build a `foreachBatch` handler that appends results to a table and keeps one state row per aircraft.

    `transform` takes the new rows and their aircraft's state, and returns the results and the state updates.
    State is committed last, so a batch retried before that commit recomputes and overwrites the same results.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not state_table.has_step(batch_id):
            with cached(batch_df):
                results, state_updates = transform(batch_df, state_table.of(batch_df))
                write_batch(results, path, batch_id)
                state_table.upsert(state_updates, batch_id)

    return process_batch


def is_on_time(
    event_time_col: str = "polled_at", arrival_time_col: str = "received_at"
) -> Column:
    """Check whether a row arrived within the allowed delay. Unlike a watermark, this is independent of batching."""
    return (
        seconds_between(event_time_col, arrival_time_col)
        .between(0, MAX_DELAY_SECONDS)
        .eqNullSafe(True)
    )


def deduplicate_stream(
    stream: DataFrame, key: Iterable[ColumnOrName], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears. Requires the update output mode.

    `dropDuplicates` would send every duplicate of a key to one task, whereas an aggregation combines them before
    the shuffle. Update mode emits every key a micro-batch touched, so the output is filtered to keys seen in no
    other batch. The watermark evicts state if the key includes the event time.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*key)
        .agg(
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"), *aggregates
        )
        .filter("_is_new")
        .drop("_is_new")
    )
