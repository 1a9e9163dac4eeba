"""Incrementally maintained summary tables: the backfilled density and the country summary with late reports.

Distinct aircraft counts are not additive across loads. Each load therefore stores partial counts per aircraft,
which are much smaller than its reports, and the affected dates are recomputed from the partial counts of all
loads. Each step overwrites only data it can recompute, and marking a load as finished is the final step.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from flightstate.functions.clock import (
    DAY,
    get_distinct_dates,
    is_on_dates,
    slot,
    slot_start,
    utc_date,
)
from flightstate.operators.documents import extract_lake_positions
from flightstate.operators.traffic import (
    summarize_by_country,
    compute_hourly_density,
    count_hourly_positions,
    to_positions,
    tally,
)
from flightstate.sinks.tables import StepMarkerStore, replace_partitions
from flightstate.sources.lake import Lake
from flightstate.sources.tables import (
    read_partitions,
    read_table_or_empty,
    list_partition_dates,
)

log = logging.getLogger(__name__)

PARTIAL_COUNTS_SCHEMA = "analysis_date date, load_date date, polled_at timestamp, origin_country string, icao24 string, positions bigint"


@dataclass(frozen=True)
class SummaryTable:
    """A summary table under `folder`, partitioned by `analysis_date`, and the partial counts it is built from."""

    spark: SparkSession
    folder: str
    schema: str
    summarize: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the current summary."""
        return read_table_or_empty(self.spark, f"{self.folder}/table", self.schema)

    def finished_loads(self) -> set[date]:
        """Return the dates of the fully applied loads."""
        return set(map(date.fromisoformat, self._ledger().steps()))

    def store_tallies(self, partial_counts: DataFrame) -> None:
        """Stage partial counts before their loads are applied. They must have a `load_date` column."""
        dated_counts = partial_counts.withColumn("analysis_date", utc_date("polled_at"))
        replace_partitions(
            dated_counts, f"{self.folder}/tallies", ["analysis_date", "load_date"]
        )

    def apply(self, load_dates: Collection[date]) -> None:
        """Merge loads with staged partial counts into the table, rewriting only the affected date partitions."""
        pattern = f"{self.folder}/tallies/analysis_date=*/load_date={{{','.join(map(str, load_dates))}}}"
        if affected_dates := list_partition_dates(self.spark, pattern, "analysis_date"):
            counts = read_partitions(
                self.spark,
                f"{self.folder}/tallies",
                PARTIAL_COUNTS_SCHEMA,
                "analysis_date",
                affected_dates,
            )
            included_counts = counts.filter(
                col("load_date").isin(*self.finished_loads(), *load_dates)
            )
            replace_partitions(
                self.summarize(included_counts),
                f"{self.folder}/table",
                ["analysis_date"],
            )
        for load_date in load_dates:
            self._ledger().add(load_date)
        log.info(
            "loads %s to %s refreshed %d dates",
            min(load_dates),
            max(load_dates),
            len(affected_dates),
        )

    def _ledger(self) -> StepMarkerStore:
        return StepMarkerStore(self.spark, f"{self.folder}/finished")


def density_history(spark: SparkSession, folder: str) -> SummaryTable:
    """Return the hourly density table for the whole lake, with one load per folder date."""
    return SummaryTable(
        spark,
        folder,
        "analysis_date date, hour int, flight_count bigint, unique_aircraft bigint, avg_density double, "
        "folder_dates bigint",
        lambda partial_counts: compute_hourly_density(
            partial_counts, folder_dates=count_distinct("load_date")
        ),
    )


def run_backfill(
    lake: Lake, folder: str, start_date: date, end_date: date, days_per_step: int = 7
) -> list[date]:
    """Merge the pending folder dates in an inclusive range into `density_history`, and return them.

    An interruption loses at most one step. A date without folders stays unfinished, as its files may still arrive.
    """
    history = density_history(lake.spark, folder)
    pending = sorted(
        {day for day in lake.dates() if start_date <= day <= end_date}
        - history.finished_loads()
    )
    for offset in range(0, len(pending), days_per_step):
        days = pending[offset : offset + days_per_step]
        positions = to_positions(extract_lake_positions(lake.read(days)))
        history.store_tallies(
            count_hourly_positions(positions, col("folder_date").alias("load_date"))
        )
        history.apply(days)
    return pending


def country_history(spark: SparkSession, folder: str) -> SummaryTable:
    """Return the daily country summary table, including late-arrival counts, with one load per arrival date."""
    is_late = col("load_date") > utc_date("polled_at")
    return SummaryTable(
        spark,
        folder,
        "analysis_date date, origin_country string, unique_flights bigint, total_positions bigint, "
        "late_positions bigint, loads bigint, last_load_date date",
        lambda partial_counts: summarize_by_country(
            partial_counts,
            F.sum(when(is_late, col("positions")).otherwise(0)).alias("late_positions"),
            count_distinct("load_date").alias("loads"),
            F.max("load_date").alias("last_load_date"),
        ),
    )


def run_country_refresh(
    reports: DataFrame, folder: str, end_date: date = date.max
) -> list[date]:
    """Upsert the pending daily loads into `country_history`, oldest first, and return their dates.

    Each load is applied only once, so `end_date` (inclusive) should be a day that has already ended.
    Partial counts for all pending loads are computed in one scan.
    """
    history = country_history(reports.sparkSession, folder)
    arrival_dates = {
        day for day in get_distinct_dates(reports, "received_at") if day <= end_date
    }
    if pending := sorted(arrival_dates - history.finished_loads()):
        new_positions = to_positions(
            reports.filter(is_on_dates("received_at", pending))
        )
        load_date = utc_date("received_at").alias("load_date")
        day_start = slot_start(slot("polled_at", DAY), DAY).alias("polled_at")
        history.store_tallies(
            tally(new_positions, load_date, day_start, "origin_country")
        )
    for pending_date in pending:
        history.apply([pending_date])
    return pending
