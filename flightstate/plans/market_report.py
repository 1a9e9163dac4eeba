"""Market report of each airline's and country's share of regional traffic, updated incrementally from the lake."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, concat, lit

from flightstate import files
from flightstate.cluster import cached, checkpoint, job_settings
from flightstate.functions.clock import utc_date, week_start
from flightstate.functions.geo import inside
from flightstate.functions.text import airline
from flightstate.operators.documents import extract_lake_positions
from flightstate.operators.market import compute_operator_shares
from flightstate.operators.traffic import to_positions, tally
from flightstate.settings import BoundingBox
from flightstate.sinks.stores import Store
from flightstate.sinks.tables import truncate_partitions, replace_partitions
from flightstate.sources.lake import Lake
from flightstate.sources.tables import read_partitions, list_partition_dates

MARKET_TABLE = "market"
MARKET_SCHEMA = (
    "grain string, period_start date, dimension string, operator string, positions bigint, aircraft bigint, "
    "position_share double, aircraft_share double, avg_density double"
)
PARTIAL_COUNTS_SCHEMA = "week date, load_date date, day date, country string, airline string, icao24 string, positions bigint"


def run_market_report(
    lake: Lake,
    dates: Collection[date],
    region: BoundingBox,
    store: Store,
    state_dir: str,
) -> DataFrame:
    """Load the given lake partition dates, recompute the affected weeks, and return the stored report.

    Distinct aircraft counts are not additive, so each load writes partial counts per aircraft and day to `state_dir`,
    and each week is computed from the partial counts of all loads. Loads are idempotent and can run in any order.
    """
    spark, path = lake.spark, f"{state_dir}/tallies"
    if dates := set(dates) & set(lake.dates()):
        partition_glob = f"{files.escape_glob(path)}/week=*/load_date={{{','.join(map(str, dates))}}}"
        _overwrite_partial_counts(
            _compute_partial_counts(lake.read(dates), region),
            path,
            files.glob(spark, partition_glob),
        )
        weeks = list_partition_dates(spark, partition_glob, "week")
        days = [
            week + timedelta(days=weekday) for week in weeks for weekday in range(7)
        ]
        with cached(
            compute_operator_shares(
                read_partitions(spark, path, PARTIAL_COUNTS_SCHEMA, "week", weeks)
            )
        ) as report:
            store.save(
                MARKET_TABLE,
                report,
                ["period_start", "grain", "dimension", "operator"],
                covering=days,
            )
    return store.read(spark, MARKET_TABLE, MARKET_SCHEMA)


def _compute_partial_counts(objects: DataFrame, region: BoundingBox) -> DataFrame:
    positions = extract_lake_positions(
        objects, "callsign", "origin_country", "latitude", "longitude"
    ).filter(inside(region))
    return tally(
        to_positions(positions),
        col("folder_date").alias("load_date"),
        utc_date("polled_at").alias("day"),
        col("origin_country").alias("country"),
        airline().alias("airline"),
    ).withColumn("week", week_start("day"))


def _overwrite_partial_counts(
    partial_counts: DataFrame, path: str, existing_partitions: list[str]
) -> None:
    """Overwrite the partial counts for the loaded dates and truncate their partitions that no longer have positions."""
    if existing_partitions:
        with job_settings(partial_counts.sparkSession):
            partial_counts = checkpoint(partial_counts)
        partition_suffix = concat(
            lit("/week="), "week", lit("/load_date="), "load_date"
        )
        current_suffixes = tuple(
            partial_counts.agg(collect_set(partition_suffix)).first()[0]
        )
        stale_partitions = [
            partition
            for partition in existing_partitions
            if not partition.endswith(current_suffixes)
        ]
        truncate_partitions(partial_counts.drop("week", "load_date"), stale_partitions)
    replace_partitions(partial_counts, path, ["week", "load_date"])
