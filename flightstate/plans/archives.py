"""Jobs that maintain date-partitioned tables: topic archive, regional extract, alerts, sketches and poll documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofmonth,
    isnull,
    month,
    octet_length,
    when,
    year,
    zeroifnull,
)

from flightstate import files
from flightstate.cluster import checkpoint
from flightstate.functions.clock import (
    get_distinct_dates,
    format_iso,
    hour_start,
    parse_iso,
    utc_date,
    utc_hour,
)
from flightstate.functions.feed import KEEP_NULLS_OPTIONS
from flightstate.functions.lake_paths import folder_date
from flightstate.operators.areas import filter_region_reports
from flightstate.operators.descents import classify_alerts
from flightstate.operators.lake_checks import inspect_objects, with_duplicate_of
from flightstate.operators.messages import decode
from flightstate.operators.sketches import build_daily_sketches
from flightstate.operators.traffic import to_positions
from flightstate.schemas import FEED_FIELDS, TABLE_SCHEMAS, to_ddl
from flightstate.settings import DEFAULT_RULE, AlertRule, BoundingBox
from flightstate.sinks.tables import append_rows, replace_partitions
from flightstate.sources.tables import read_partitions, read_table_or_empty

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")
POLL_DOCUMENT_SCHEMA = (
    f"polled_at string, states array<struct<timestamp string, {to_ddl(FEED_FIELDS)}>>, "
    "year int, month int, day int, hour int"
)


def _overwrite_date_partitions(
    df: DataFrame, path: str, date_column: str, rebalance: bool = True
) -> DataFrame:
    replace_partitions(df, path, [date_column], rebalance=rebalance)
    return read_table_or_empty(df.sparkSession, path, df.schema)


def store_region(reports: DataFrame, region: BoundingBox, path: str) -> DataFrame:
    """Write a region's reports partitioned by date and return the table. Input must cover complete days.

    Historical data is stored in arrival order, so each task writes only a few dates and no shuffle is needed.
    """
    return _overwrite_date_partitions(
        filter_region_reports(reports, region), path, "analysis_date", rebalance=False
    )


def store_alerts(
    reports: DataFrame,
    landing_ceiling: float,
    path: str,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Write classified alerts partitioned by date and return the table. Input must cover complete days."""
    return _overwrite_date_partitions(
        classify_alerts(reports, landing_ceiling, rule), path, "analysis_date"
    )


def store_sketches(reports: DataFrame, path: str) -> DataFrame:
    """Write a distinct-aircraft sketch per day and country and return the table. Input must cover complete days."""
    return _overwrite_date_partitions(
        build_daily_sketches(to_positions(reports)), path, "day"
    )


def archive_messages(messages: DataFrame, path: str) -> DataFrame:
    """Decode messages not yet archived, append them partitioned by arrival date, and return the archive.

    Writes are append-only because a day's earlier messages may have expired from the topic since the last run.
    """
    spark = messages.sparkSession
    dates = get_distinct_dates(messages, "appended_at")
    archived_ids = read_partitions(
        spark, path, "message_id bigint, appended_on date", "appended_on", dates
    )
    new_messages = decode(
        messages.dropDuplicates(["message_id"]).join(
            archived_ids, "message_id", "left_anti"
        )
    ).drop("payload")
    output_df = new_messages.withColumn("appended_on", utc_date("appended_at"))
    append_rows(output_df, path, ["appended_on"])
    return read_table_or_empty(spark, path, output_df.schema)


def archive_raw_messages(messages: DataFrame, path: str) -> None:
    """Append messages not yet in the raw archive, unmodified and partitioned by the hour of `appended_at`."""
    spark = messages.sparkSession
    new_messages = messages.dropDuplicates(["message_id"])
    dates = get_distinct_dates(messages, "appended_at")
    day_paths = (
        f"{path}/year={day.year}/month={day.month}/day={day.day}" for day in dates
    )
    if existing_paths := [
        files.escape_glob(day_path)
        for day_path in day_paths
        if files.exists(spark, day_path)
    ]:
        archived_ids = spark.read.schema("message_id bigint").parquet(
            *existing_paths, recursiveFileLookup=True
        )
        new_messages = new_messages.join(archived_ids, "message_id", "left_anti")
    append_rows(
        new_messages.withColumns(_hour_partition_values("appended_at")),
        path,
        HOUR_PARTITION_COLUMNS,
    )


def describe_raw_archive(spark: SparkSession, path: str) -> DataFrame:
    """Summarize the raw archive by hour and topic partition."""
    messages = read_table_or_empty(spark, path, TABLE_SCHEMAS["flight_messages"])
    return messages.groupBy(
        hour_start("appended_at").alias("hour_start"), "topic_partition"
    ).agg(
        count("*").alias("messages"),
        F.min("message_id").alias("first_message_id"),
        F.max("message_id").alias("last_message_id"),
        count_if(isnull("payload")).alias("null_payloads"),
        F.sum(zeroifnull(octet_length("payload"))).alias("payload_bytes"),
        F.max("appended_at").alias("last_appended_at"),
    )


def _hour_partition_values(timestamp_column: str) -> dict[str, Column]:
    day = utc_date(timestamp_column)
    return dict(
        zip(
            HOUR_PARTITION_COLUMNS,
            (year(day), month(day), dayofmonth(day), utc_hour(timestamp_column)),
        )
    )


def audit_lake(objects: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate each lake object and copy unreadable ones to quarantine. Input must cover complete days."""
    is_unreadable = col("verdict") == "unreadable"
    audit_results = checkpoint(
        inspect_objects(objects).withColumn("body", when(is_unreadable, col("body")))
    )
    unreadable_objects = audit_results.filter(is_unreadable).select(
        "object_path", "modified_at", "body"
    )
    replace_partitions(
        unreadable_objects.withColumn("folder_date", folder_date()),
        quarantine_path,
        ["folder_date"],
    )
    return with_duplicate_of(audit_results.drop("modified_at", "body"))


def write_polls(documents: DataFrame, path: str, file_format: str) -> None:
    """Write `build_poll_documents` output to hourly partitions as 'json' or 'parquet'. Input must cover complete hours."""
    if file_format not in ("json", "parquet"):
        raise ValueError(f"polls are stored as json or parquet, not as {file_format}")
    output_df = documents.withColumns(
        {**_hour_partition_values("polled_at"), "polled_at": format_iso("polled_at")}
    )
    replace_partitions(
        output_df,
        path,
        HOUR_PARTITION_COLUMNS,
        file_format,
        KEEP_NULLS_OPTIONS,
        rebalance=False,
    )


def read_polls(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the poll documents written by `write_polls`."""
    return read_table_or_empty(
        spark, path, POLL_DOCUMENT_SCHEMA, file_format
    ).withColumn("polled_at", parse_iso("polled_at"))
