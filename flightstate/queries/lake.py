"""Data lake queries: daily jobs, maintenance and reconciliation with the topic.

`lake_files` is an archive of the lake. Jobs that read partition directories run on a copy restored from it.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flightstate.cluster import checkpoint, create_scratch_dir
from flightstate.functions.clock import utc_date
from flightstate.functions.lake_paths import folder_date, is_poll_file
from flightstate.operators import lake_checks, layers
from flightstate.operators.documents import extract_lake_positions, extract_lake_states
from flightstate.operators.messages import decode
from flightstate.operators.polls import describe_polls, build_poll_documents
from flightstate.plans import (
    archives,
    compaction,
    daily_batch,
    market_report,
    signal_history,
    summaries,
)
from flightstate.schemas import FEED_FIELDS
from flightstate.settings import SOUTHEAST_ASIA, BoundingBox
from flightstate.sinks.stores import FolderStore
from flightstate.sources.lake import Lake, restore_lake
from flightstate.sources.tables import read_for_parsing, read_reports, read_table
from flightstate.sources.topics import FolderTopic
from flightstate.streaming.ingest import LakeReplay


def _read_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "lake_files")


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_for_parsing(spark, data_dir, "flight_messages")


def _restore_scratch_lake(objects: DataFrame) -> Lake:
    return restore_lake(objects, create_scratch_dir(objects.sparkSession, "lake"))


def daily_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily batch for every date partition and return both stored reports together.

    The 'airlines' report has one row per day and origin country, and 'density' one per day and hour. `run_date` is
    the partition date, which differs from a position's event date for midnight polls and late uploads.
    """
    lake = _restore_scratch_lake(_read_lake_objects(spark, data_dir))
    store = FolderStore(create_scratch_dir(spark, "reports"))
    daily_batch.run_daily_batch(lake, store, *lake.dates())
    return daily_batch.read_both_reports(spark, store)


def batch_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly density from all date partitions, merging late and midnight files by event hour.

    One row per hour with positions, regardless of source partition. Aircraft are deduplicated across partitions,
    and `folder_dates` is the number of contributing date partitions.
    """
    output_dir = create_scratch_dir(spark, "density")
    summaries.run_backfill(
        _restore_scratch_lake(_read_lake_objects(spark, data_dir)),
        output_dir,
        date.min,
        date.max,
    )
    return summaries.density_history(spark, output_dir).read()


def regional_market_job(
    spark: SparkSession, data_dir: str, region: BoundingBox = SOUTHEAST_ASIA
) -> DataFrame:
    """Compute and store daily and weekly market share and density per airline and country in `region`.

    One row per period, dimension ('airline' or 'country') and operator, across all date partitions. Positions are
    assigned to periods by event time rather than partition date.
    """
    lake = _restore_scratch_lake(_read_lake_objects(spark, data_dir))
    output_dir = create_scratch_dir(spark, "market")
    return market_report.run_market_report(
        lake, lake.dates(), region, FolderStore(output_dir), output_dir
    )


def lake_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact every date partition to Parquet and summarize the output.

    One row per partition date, with input and output file counts and the state count, aircraft count, time range
    and mean altitude as read back. Small files slow down later scans; compaction merges them without losing states.
    """
    lake = _restore_scratch_lake(_read_lake_objects(spark, data_dir))
    output_dir = create_scratch_dir(spark, "compacted")
    compaction.run_compaction(lake, lake.dates(), output_dir)
    return compaction.describe_compacted(spark, output_dir)


def lake_day_positions(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the positions in one date partition, defaulting to the day before the latest partition.

    One row per array element with an ICAO address, including truncated vectors, keyed by file path and array index.
    This is the source table for the daily reports.
    """
    if day is None:
        latest_date = (
            read_table(spark, data_dir, "lake_files")
            .filter(is_poll_file())
            .agg(F.max(folder_date()))
            .first()[0]
        )
        day = (
            latest_date - timedelta(days=1) if latest_date else daily_batch.yesterday()
        )
    lake = _restore_scratch_lake(
        _read_lake_objects(spark, data_dir).filter(folder_date() == day)
    )
    fields = ("callsign", "origin_country", "longitude", "latitude")
    return extract_lake_positions(lake.read([day]), *fields, "baro_altitude").select(
        "object_path",
        "state_index",
        col("polled_at").alias("timestamp"),
        "icao24",
        *fields,
        col("baro_altitude").alias("altitude"),
    )


def lake_normalize_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize both lake layouts into one table of typed states, recording the source of each timestamp.

    One row per state object or complete vector, keyed by file path and array index. The timestamp comes from the
    state, falling back to the document and then to the partition hour.
    """
    return extract_lake_states(_read_lake_objects(spark, data_dir)).select(
        "object_path",
        "state_index",
        "layout",
        "ts_source",
        col("polled_at").alias("timestamp"),
        *FEED_FIELDS,
    )


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lake by bucket and hour to find missing hours, unexpected files and compaction candidates.

    All objects and their sizes in bytes are counted, including unreadable ones. Objects outside the date partitions
    are grouped into one row per bucket with a null date and hour.
    """
    return lake_checks.build_inventory(read_table(spark, data_dir, "lake_files"))


def lake_date_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects in each date partition with their sizes, without opening them.

    The listing is recursive and includes empty, temporary and deeply nested files. `hour` is null for files
    outside an hour partition.
    """
    lake = restore_lake(
        _read_lake_objects(spark, data_dir),
        create_scratch_dir(spark, "lake"),
        only_polls=False,
    )
    return lake.list_objects(*lake.dates())


def lake_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every lake object for load failures, skipped records and duplicate uploads.

    The verdict is 'stray', 'unreadable', 'empty' or 'ok', and unreadable files are copied to quarantine. Among valid
    files with identical content, the one whose path sorts first is treated as the original.
    """
    return archives.audit_lake(
        _read_lake_objects(spark, data_dir), create_scratch_dir(spark, "quarantine")
    )


def lake_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each day's layouts, fields and value types to detect schema drift in the feed early.

    One row per partition date, layout, field and JSON type, with value and file counts. Vector fields are named by
    position, and unknown fields are included.
    """
    return lake_checks.profile_json_types(_read_lake_objects(spark, data_dir))


def lake_write_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as poll documents in both JSON and Parquet, then read them back and summarize them.

    One row per format and poll time, with its hour partition and state counts. The first and last ICAO addresses
    are included to verify that ordering is preserved.
    """
    documents = checkpoint(build_poll_documents(read_reports(spark, data_dir)))
    output_dir = create_scratch_dir(spark, "polls")

    def round_trip(file_format: str) -> DataFrame:
        archives.write_polls(documents, f"{output_dir}/{file_format}", file_format)
        stored_polls = archives.read_polls(
            spark, f"{output_dir}/{file_format}", file_format
        )
        return describe_polls(stored_polls, *archives.HOUR_PARTITION_COLUMNS).select(
            lit(file_format).alias("file_format"), "*"
        )

    return round_trip("json").union(round_trip("parquet"))


def lake_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the lake's states to the topic and return the decoded messages.

    This rebuilds the speed layer after loss of the topic or serving table. The lake is read as a file stream one
    week at a time, and each state becomes one message with its original timestamp.
    """
    lake = _restore_scratch_lake(_read_lake_objects(spark, data_dir))
    work_dir = create_scratch_dir(spark, "republish")
    job = LakeReplay(work_dir, FolderTopic(f"{work_dir}/topic"), days_per_period=7)
    job.catch_up(lake)
    fields = (
        "icao24",
        "callsign",
        "longitude",
        "latitude",
        "baro_altitude",
        "vertical_rate",
    )
    return decode(job.read(spark), *fields).drop("well_formed")


def layer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake with the topic by hour.

    Either layer can lose polls. An hour is a 'match' if both position and aircraft counts agree; otherwise it is
    'differs', 'batch_only' or 'speed_only'. Neither side is deduplicated.
    """
    return layers.reconcile(
        _read_lake_objects(spark, data_dir), _read_messages(spark, data_dir)
    )


def merged_serving_view(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Compute weekly country totals, reading completed days from the lake and the rest from the topic.

    The lake is complete but lags by a day. `cutoff` defaults to the topic's last day and determines which single
    source each position is read from. Aircraft present in both sources are counted once.
    """
    if cutoff is None:
        cutoff = (
            read_table(spark, data_dir, "flight_messages")
            .agg(utc_date(F.max("appended_at")))
            .first()[0]
        )
    return layers.weekly_country_totals(
        _read_lake_objects(spark, data_dir),
        _read_messages(spark, data_dir),
        cutoff or date.max,
    )


def lake_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge signals found only in the topic into the lake's signal history and return the result.

    One row per ICAO address and last contact time, with the layers that contain it. Values come from the first
    lake record, falling back to the first topic message if the lake has no record.
    """
    history_dir = create_scratch_dir(spark, "signals")
    signal_history.merge_into_history(
        layers.extract_lake_signals(_read_lake_objects(spark, data_dir)), history_dir
    )
    signal_history.merge_into_history(
        layers.extract_topic_signals(_read_messages(spark, data_dir)), history_dir
    )
    return signal_history.read_history(spark, history_dir)
