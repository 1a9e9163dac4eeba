"""Daily batch layer job that builds the country summary and hourly density tables from a day's lake partitions."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from flightstate.cluster import cached, checkpoint, job_settings
from flightstate.functions.clock import hour_start
from flightstate.operators.documents import flatten, parse_lake_documents
from flightstate.operators.traffic import summarize_by_country, compute_hourly_density
from flightstate.sinks.stores import FolderStore, Store
from flightstate.sources.lake import Lake
from flightstate.sources.tables import read_table_or_empty

log = logging.getLogger(__name__)

# The 'airlines' table is grouped by country of registration, the only operator information in the feed.
AIRLINES_SCHEMA = "run_date date, analysis_date date, origin_country string, unique_flights bigint, total_positions bigint"
DENSITY_SCHEMA = "run_date date, analysis_date date, hour int, flight_count bigint, unique_aircraft bigint, avg_density double"


@dataclass(frozen=True)
class DailyReport:
    """Input and output counts for a daily batch run."""

    documents: int = 0
    unreadable_documents: int = 0
    positions: int = 0
    airline_rows: int = 0
    density_rows: int = 0


def yesterday() -> date:
    """Return yesterday's date in UTC."""
    return datetime.now(timezone.utc).date() - timedelta(days=1)


def run_daily_batch(lake: Lake, store: Store, *run_dates: date) -> DailyReport:
    """Write the `airlines` and `density` tables for the given lake partition dates, defaulting to yesterday in UTC.

    Rows are keyed by `run_date` because a poll near midnight can land in the next day's partition, so a rerun
    overwrites only its own rows. Multiple dates are processed in one pass with the same result as separate runs.
    The JSON is parsed once, and both tables are derived from hourly counts per aircraft.
    """
    run_dates = run_dates or (yesterday(),)
    with job_settings(lake.spark):
        hourly_counts = checkpoint(_aggregate_files(lake.read(run_dates)))
    has_icao24 = col("icao24").isNotNull()
    found_dates, *input_counts = hourly_counts.agg(
        collect_set("run_date"),
        F.sum("documents"),
        F.sum("unreadable"),
        F.sum(when(has_icao24, col("positions")).otherwise(0)),
    ).first()
    for day in sorted(set(run_dates) - set(found_dates)):
        log.warning("the lake has no files for %s", day)
    if not found_dates:
        return DailyReport()

    def save_table(table: str, df: DataFrame, key_column: str) -> int:
        with cached(df):
            store.save(
                table,
                df,
                ["run_date", "analysis_date", key_column],
                covering=found_dates,
            )
            return df.count()

    positions = hourly_counts.filter(has_icao24)
    report = DailyReport(
        *input_counts,
        airline_rows=save_table(
            "airlines",
            summarize_by_country(positions, by=["run_date"]),
            "origin_country",
        ),
        density_rows=save_table(
            "density", compute_hourly_density(positions, by=["run_date"]), "hour"
        ),
    )
    log.info("daily batch finished: %s", report)
    return report


def read_both_reports(spark: SparkSession, store: FolderStore) -> DataFrame:
    """Union both tables, with the source table in `report` and the counts renamed to `aircraft` and `positions`."""

    def read_report(
        name: str, schema: str, aircraft_column: str, positions_column: str
    ) -> DataFrame:
        df = read_table_or_empty(spark, f"{store.root}/{name}", schema).withColumn(
            "report", lit(name)
        )
        return df.withColumnsRenamed(
            {aircraft_column: "aircraft", positions_column: "positions"}
        )

    airlines = read_report(
        "airlines", AIRLINES_SCHEMA, "unique_flights", "total_positions"
    )
    density = read_report("density", DENSITY_SCHEMA, "unique_aircraft", "flight_count")
    return airlines.unionByName(density, allowMissingColumns=True).select(
        "run_date",
        "report",
        "analysis_date",
        "origin_country",
        "hour",
        "aircraft",
        "positions",
        "avg_density",
    )


def _aggregate_files(objects: DataFrame) -> DataFrame:
    """Count states by run date, hour, country and `icao24`. Each document is counted once, on its first row."""
    fields = ["icao24", "origin_country"]
    return (
        flatten(parse_lake_documents(objects, fields), fields)
        .groupBy(
            col("folder_date").alias("run_date"),
            hour_start("polled_at").alias("polled_at"),
            *fields,
        )
        .agg(
            count("*").alias("positions"),
            count_if(zeroifnull("state_index") == 0).alias("documents"),
            count_if(~col("readable")).alias("unreadable"),
        )
    )
