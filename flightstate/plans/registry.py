"""Per-aircraft tables maintained by incrementally merging loads: the registry and the callsign history."""

import re
from abc import ABC, abstractmethod
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flightstate.cluster import has_rows
from flightstate.functions.clock import (
    get_distinct_dates,
    get_min_timestamp,
    timestamp_literal,
    is_on_dates,
    utc_date,
)
from flightstate.operators import identity
from flightstate.sinks.tables import StepMarkerStore, SnapshotTable, replace_partitions
from flightstate.sources.tables import read_partitions

ENTRY_SCHEMA = (
    "icao24 string, first_seen timestamp, last_seen timestamp, reports bigint, "
    + ", ".join(
        f"{name} struct<polled_at timestamp, state_id bigint, value string>"
        for name in identity.IDENTITY_FIELDS
    )
)
VERSION_SCHEMA = "icao24 string, version bigint, callsign string, valid_from timestamp, valid_to timestamp, reports bigint"
SIGHTING_SCHEMA = "icao24 string, polled_at timestamp, state_id bigint, callsign string"


class MergedTable(ABC):
    """A snapshot table under `folder` that tracks merged loads to make merges idempotent.

    Each load is first staged in its own partition. Any number of loads therefore needs only one scan of
    the reports, and each merge reads only the table and that partition.
    """

    schema: ClassVar[str]
    staged_schema: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._staged_path = f"{folder}/staged"
        self._table = SnapshotTable(spark, f"{folder}/table", self.schema)
        self._loads = StepMarkerStore(spark, f"{folder}/loads")

    def read(self) -> DataFrame:
        """Read the table as of the last completed load."""
        return self._table.read()

    def merge(self, reports: DataFrame, load_id: str) -> bool:
        """Merge a load of reports unless `load_id` was already merged. Return whether the load was new."""
        if not re.fullmatch(r"[\w-]+", load_id, re.ASCII):
            raise ValueError(
                f"a load names a folder, so it may only have letters, digits, '_' and '-': {load_id!r}"
            )
        if load_id in self._merged_loads():
            return False
        self._merge_in_turn(reports.withColumn("load", lit(load_id)), [load_id])
        return True

    def merge_daily_loads(
        self, reports: DataFrame, end_date: date = date.max
    ) -> list[date]:
        """Merge one load per arrival date, oldest first, and return the newly merged dates.

        Each load is merged only once, so `end_date` (inclusive) should be a day that has already ended.
        """
        merged_ids = self._merged_loads()
        days = [
            day
            for day in get_distinct_dates(reports, "received_at")
            if day <= end_date and str(day) not in merged_ids
        ]
        if days:
            new_reports = reports.filter(is_on_dates("received_at", days)).withColumn(
                "load", utc_date("received_at")
            )
            self._merge_in_turn(new_reports, [str(day) for day in days])
        return days

    def _merged_loads(self) -> set[str]:
        if self._table.last_step is not None:
            # The job may have been interrupted between writing the last snapshot and its completion marker.
            self._loads.add(self._table.last_step)
        return self._loads.steps()

    def _merge_in_turn(self, reports: DataFrame, load_ids: list[str]) -> None:
        replace_partitions(
            self._contribution(reports), self._staged_path, ["load"], rebalance=False
        )
        for load_id in load_ids:
            self._table.replace(self._merged(self._staged(load_id)), load_id)
            self._loads.add(load_id)

    def _staged(self, *load_ids: str) -> DataFrame:
        return read_partitions(
            self.spark, self._staged_path, self.staged_schema, "load", load_ids
        )

    @abstractmethod
    def _contribution(self, reports: DataFrame) -> DataFrame:
        """Build the rows to stage from the reports, preserving their `load` column."""

    @abstractmethod
    def _merged(self, staged: DataFrame) -> DataFrame:
        """Return the current table merged with the staged rows of one load."""


class AircraftRegistry(MergedTable):
    """One record per aircraft with its first and last seen times, report count and latest known identity."""

    schema = staged_schema = ENTRY_SCHEMA

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .withColumns(
                {name: col(f"{name}.value") for name in identity.IDENTITY_FIELDS}
            )
        )

    def _contribution(self, reports: DataFrame) -> DataFrame:
        return identity.merge_entries(
            identity.build_registry_entries(reports, "load"), "load"
        ).hint("rebalance", "load")

    def _merged(self, staged: DataFrame) -> DataFrame:
        return identity.merge_entries(self._table.read().unionByName(staged))


class CallsignHistory(MergedTable):
    """SCD Type 2 callsign history per aircraft. Staged sightings are retained because a late one can split a version."""

    schema, staged_schema = VERSION_SCHEMA, SIGHTING_SCHEMA

    def _contribution(self, reports: DataFrame) -> DataFrame:
        return identity.extract_callsign_sightings(reports, "load")

    def _merged(self, staged: DataFrame) -> DataFrame:
        merged_ids = self._loads.steps()
        if not merged_ids:
            return identity.build_callsign_versions(staged)
        if not has_rows(staged):
            return self.read()
        since = timestamp_literal(get_min_timestamp(staged, "polled_at"))
        return identity.update_callsign_versions(
            self.read(), self._staged(*merged_ids), staged, since
        )
