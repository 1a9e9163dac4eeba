"""Gap-based sessionization that avoids shuffling individual reports.

A gap longer than the threshold cannot fit inside a time bucket as wide as the threshold. Reports are therefore
pre-aggregated map-side per key and bucket, and only the resulting *bursts* are sorted. The number of bursts
per key is bounded by the time range, regardless of how many reports the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag

from flightstate.functions.clock import seconds_between, slot


def aggregate_bursts(
    reports: DataFrame,
    key_columns: Sequence[str],
    gap_seconds: float,
    *aggregates: Column
) -> DataFrame:
    """Aggregate reports to one row per key and time bucket, with `first_at`, `last_at` and the given aggregates."""
    return (
        reports.groupBy(*key_columns, slot("polled_at", gap_seconds).alias("_slot"))
        .agg(
            F.min("polled_at").alias("first_at"),
            F.max("polled_at").alias("last_at"),
            *aggregates
        )
        .drop("_slot")
    )


def sessionize_bursts(
    reports: DataFrame,
    key_columns: Sequence[str],
    gap_seconds: float,
    *aggregates: Column
) -> DataFrame:
    """Return the bursts with a `session` number that increments after each gap longer than `gap_seconds`."""
    window = Window.partitionBy(*key_columns).orderBy("first_at")
    is_new_session = (
        seconds_between(lag("last_at").over(window), "first_at") > gap_seconds
    )
    return (
        aggregate_bursts(reports, key_columns, gap_seconds, *aggregates)
        .withColumn("session", is_new_session)
        .withColumn("session", count_if("session").over(window))
    )
