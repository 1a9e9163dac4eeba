"""Descent queries over the historical state reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightstate.cluster import create_scratch_dir
from flightstate.operators import descents, serving, sketches
from flightstate.plans.archives import store_alerts
from flightstate.settings import DEFAULT_RULE, LANDING_CEILING, AlertRule
from flightstate.sources.tables import read_reports


def enriched_flights(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Rebuild the serving table by adding airspace and descent flags to every historical report.

    No rows are filtered out. A flag is null if a missing value prevents it from being evaluated.
    """
    return serving.flag_history(read_reports(spark, data_dir), rule)


def descent_alerts(
    spark: SparkSession, data_dir: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return all rapid-descent alerts inside the monitored airspace.

    One row per report that violates `rule`, including duplicates. Thresholds are exclusive and airspace bounds are
    inclusive. A report missing a required value raises no alert.
    """
    alerts = enriched_flights(spark, data_dir, rule).filter("descent_alert")
    return alerts.select(
        "state_id", *serving.POSITION_COLUMNS, "altitude", "descent_rate"
    )


def descent_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and store each alert as a landing, emergency or ordinary descent, and return daily counts per class.

    Most alerts are routine approaches, so classification helps prioritize the rest. Squawk 7700 indicates an
    emergency; any other alert at or below 3,000 m is a landing.
    """
    stored_alerts = store_alerts(
        read_reports(spark, data_dir),
        LANDING_CEILING,
        create_scratch_dir(spark, "alerts"),
    )
    return descents.summarize_alert_classes(stored_alerts)


def delta_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the altitude change between consecutive reports from each aircraft.

    One row per position, with the elapsed seconds and derived vertical rate. Null altitudes are not skipped: they
    produce a null delta for both that report and the next.
    """
    altitude = col("baro_altitude").alias("altitude")
    return descents.with_altitude_changes(read_reports(spark, data_dir)).select(
        "state_id",
        "icao24",
        "polled_at",
        altitude,
        "delta_altitude",
        "delta_seconds",
        "derived_rate",
    )


def descent_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive alerts into episodes with their duration, altitude loss and steepest rate.

    A descent raises an alert on every poll, so these are collapsed into one row. An episode ends at the aircraft's
    next non-alert report or at a gap of more than two minutes.
    """
    return descents.sessionize_alerts(read_reports(spark, data_dir))


def descent_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each aircraft's descent rate so that one noisy report is not mistaken for a dive.

    One row per position with a vertical rate. The current rate has weight 0.3 and the previous smoothed rate 0.7.
    Smoothing resets after a gap of more than two minutes.
    """
    return descents.smooth_descent_rates(read_reports(spark, data_dir))


def vertical_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the reported vertical rate, which alerts rely on, with the rate derived from altitude.

    One row per day and position source, using consecutive reports at most a minute apart. Includes the mean error
    and how often both rates, or only one, would indicate a rapid descent.
    """
    return descents.compare_vertical_rates(read_reports(spark, data_dir))


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alternative thresholds, counting the alerts raised and how many of them were landings.

    One row per combination of four rate and three altitude thresholds, including those with no alerts. An alert
    counts as a landing if the aircraft is on the ground within the next twenty minutes.
    """
    return descents.backtest_limits(
        read_reports(spark, data_dir), (-3, -5, -8, -15), (300, 500, 3000)
    )


def approx_descent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate descent rate quantiles per altitude band for tuning alert thresholds.

    One row per 1 km band. The median, p90 and p99 come from a quantile sketch; the report count and steepest rate
    are exact.
    """
    return sketches.estimate_descent_quantiles(read_reports(spark, data_dir))
