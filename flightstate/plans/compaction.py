"""Compact the lake's many small JSON files into a few typed Parquet files per day."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count, count_distinct

from flightstate.cluster import has_rows
from flightstate.operators.documents import extract_lake_states
from flightstate.schemas import FEED_FIELDS, to_ddl
from flightstate.sinks.tables import truncate_partitions, replace_partitions
from flightstate.sources.lake import Lake
from flightstate.sources.tables import read_partitions

log = logging.getLogger(__name__)

COMPACTED_SCHEMA = f"folder_date date, object_path string, state_index int, timestamp timestamp, {to_ddl(FEED_FIELDS)}"


class CompactionError(RuntimeError):
    """Raised when the compacted row count does not match the number of states in the lake."""


def run_compaction(lake: Lake, dates: Collection[date], path: str) -> int:
    """Overwrite and verify the given date partitions of the compacted table at `path`, and return the rows written.

    Source files are not modified, and each row records its source path. A partition is truncated if its source
    files contain no states, and left unchanged if there are no source files for that date.
    """
    states = extract_lake_states(lake.read(dates)).select(
        "folder_date",
        "object_path",
        "state_index",
        col("polled_at").alias("timestamp"),
        *FEED_FIELDS,
    )
    written_count, written_dates = (
        _write_and_verify(states, path) if has_rows(states) else (0, [])
    )
    for day in sorted(set(dates) - set(written_dates)):
        log.warning("the lake has no states for %s", day)
        if has_rows(lake.read([day])):
            truncate_partitions(
                states.drop("folder_date"), [f"{path}/folder_date={day}"]
            )
    log.info("compacted %d states of %d dates", written_count, len(written_dates))
    return written_count


def _write_and_verify(states: DataFrame, path: str) -> tuple[int, list[date]]:
    """Write `states`, which must be non-empty, and return the verified row count and the dates written."""
    observation = Observation()
    observed_states = states.observe(
        observation,
        count("*").alias("states"),
        collect_set("folder_date").alias("dates"),
    )
    replace_partitions(observed_states, path, ["folder_date"])
    written_count = read_partitions(
        states.sparkSession,
        path,
        COMPACTED_SCHEMA,
        "folder_date",
        observation.get["dates"],
    ).count()
    # The observed count needs no extra scan, but task retries can inflate it. Rescan the lake only on a mismatch.
    if written_count != observation.get["states"] and written_count != (
        expected := states.count()
    ):
        raise CompactionError(f"read {expected} states but wrote {written_count}")
    return written_count, observation.get["dates"]


def describe_compacted(spark: SparkSession, path: str) -> DataFrame:
    """Summarize a compacted table by date: source file count, state statistics and output file count."""
    states = spark.read.schema(COMPACTED_SCHEMA).parquet(path)
    return states.groupBy("folder_date").agg(
        count_distinct("object_path").alias("source_files"),
        count("*").alias("states"),
        count_distinct("icao24").alias("aircraft"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        avg("baro_altitude").alias("avg_altitude"),
        count_distinct("_metadata.file_name").alias("output_files"),
    )
