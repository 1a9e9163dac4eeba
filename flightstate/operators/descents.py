"""Descent analysis over stored reports: alert classification, sessionization, backtesting and vertical rates."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from flightstate.functions import is_true
from flightstate.functions.clock import seconds_between, utc_date
from flightstate.functions.descent import descent_class, descent_rate, is_alert
from flightstate.operators.tracks import seconds_since_previous
from flightstate.primitives.recurrences import solve_recurrences
from flightstate.primitives.sequences import Sequences, by_aircraft
from flightstate.settings import DEFAULT_RULE, VIETNAM, AlertRule, BoundingBox

# Maximum gap between consecutive reports in the same descent.
DESCENT_GAP_SECONDS = 120

# An alert counts as the start of a landing if the aircraft is on the ground within this time.
LANDING_WAIT_SECONDS = 1200


def classify_alerts(
    reports: DataFrame, landing_ceiling: float, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return each alert with its `descent_class`: emergency, landing or descent."""
    return reports.filter(is_alert(rule)).select(
        "state_id",
        "icao24",
        "callsign",
        "polled_at",
        col("baro_altitude").alias("altitude"),
        descent_rate().alias("descent_rate"),
        descent_class(col("baro_altitude"), landing_ceiling).alias("descent_class"),
        utc_date("polled_at").alias("analysis_date"),
    )


def summarize_alert_classes(classified_alerts: DataFrame) -> DataFrame:
    """Aggregate alert count, distinct aircraft and maximum descent rate per day and class."""
    return classified_alerts.groupBy("analysis_date", "descent_class").agg(
        count("*").alias("alerts"),
        count_distinct("icao24").alias("aircraft"),
        F.max("descent_rate").alias("max_descent_rate"),
    )


def with_altitude_changes(reports: DataFrame) -> DataFrame:
    """Add altitude and time deltas from the aircraft's previous report, and the derived vertical rate."""
    lagged = by_aircraft(reports).with_previous("polled_at", "baro_altitude").rows
    climb = col("baro_altitude") - col("previous.baro_altitude")
    seconds = seconds_since_previous()
    deltas = {
        "delta_altitude": climb,
        "delta_seconds": seconds,
        "derived_rate": try_divide(climb, seconds),
    }
    return lagged.withColumns(deltas).drop("previous")


def compare_vertical_rates(
    reports: DataFrame, max_gap_seconds: int = 60, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Compare reported vertical rates with those derived from altitude, per day and position source."""
    reported = col("vertical_rate")
    derived = col("derived_rate")
    reported_rapid = reported < rule.rate_threshold
    derived_rapid = derived < rule.rate_threshold
    return (
        with_altitude_changes(reports)
        .filter(
            reported.isNotNull()
            & derived.isNotNull()
            & (col("delta_seconds") <= max_gap_seconds)
        )
        .groupBy(utc_date("polled_at").alias("analysis_date"), "position_source")
        .agg(
            count("*").alias("pairs"),
            avg(F.abs(reported - derived)).alias("mean_abs_error"),
            count_if(reported_rapid & derived_rapid).alias("both_rapid"),
            count_if(reported_rapid & ~derived_rapid).alias("reported_only"),
            count_if(derived_rapid & ~reported_rapid).alias("derived_only"),
        )
    )


def sessionize_alerts(reports: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Group each aircraft's consecutive alerts into sessions, with altitude lost and maximum descent rate."""
    lagged = by_aircraft(
        reports.withColumn("alert", is_true(is_alert(rule)))
    ).with_previous("polled_at", "alert")
    continues_session = is_true(
        col("previous.alert") & (seconds_since_previous() <= DESCENT_GAP_SECONDS)
    )
    report = struct("polled_at", "state_id", "baro_altitude")
    sessions = lagged.runs(
        col("alert") & ~continues_session,
        among=col("alert"),
        first=(F.min, report),
        last=(F.max, report),
        alerts=(F.sum, lit(1)),
        max_descent_rate=(F.max, descent_rate()),
    )
    return sessions.select(
        col("first.state_id").alias("first_state_id"),
        "icao24",
        col("first.polled_at").alias("started_at"),
        col("last.polled_at").alias("ended_at"),
        "alerts",
        (col("first.baro_altitude") - col("last.baro_altitude")).alias("altitude_lost"),
        "max_descent_rate",
    )


def smooth_descent_rates(reports: DataFrame, alpha: float = 0.3) -> DataFrame:
    """Compute an exponential moving average of each aircraft's descent rate, resetting after a reporting gap.

    `alpha` is the weight of the latest report. `run_length` counts the reports since the last reset.
    """
    rates = reports.filter(col("vertical_rate").isNotNull()).select(
        "state_id", "icao24", "polled_at", descent_rate().alias("descent_rate")
    )
    same_run = seconds_since_previous() <= DESCENT_GAP_SECONDS
    rate = col("descent_rate")
    smoothed = solve_recurrences(
        by_aircraft(rates).with_previous("polled_at"),
        rates.columns,
        smoothed_rate=(
            when(same_run, 1 - alpha).otherwise(0),
            when(same_run, alpha * rate).otherwise(rate),
        ),
        run_length=(when(same_run, 1).otherwise(0), lit(1)),
    )
    return smoothed.withColumn("run_length", col("run_length").cast("bigint"))


def with_ground_contacts(
    reports: DataFrame, is_event: Column, tolerance_seconds: int
) -> DataFrame:
    """Return the reports matching `is_event`, with the aircraft's previous and next ground contact times.

    `grounded_at` and `landed_at` are null if the contact is more than `tolerance_seconds` away. Events and ground
    reports are sorted into one timeline, because a range join would match every event to every nearby ground report.
    """
    on_ground = col("on_ground")
    # An on-ground event gets one row per role. The event row sorts after the ground reports of the same poll.
    event_flags = when(is_event & on_ground, lit([False, True])).otherwise(
        array(is_true(is_event))
    )
    relevant = reports.filter(col("icao24").isNotNull() & (is_event | on_ground))
    timeline = Sequences.of(
        relevant.withColumn("is_event", explode(event_flags)),
        ["icao24"],
        ["polled_at", "is_event", "state_id"],
    )
    contact_at = when(~col("is_event"), col("polled_at"))
    with_contacts = timeline.with_max_before("grounded_at", contact_at).with_min_after(
        "landed_at", contact_at
    )
    nearby_contacts = {
        name: when(
            F.abs(seconds_between("polled_at", name)) <= tolerance_seconds, col(name)
        )
        for name in ("grounded_at", "landed_at")
    }
    return (
        with_contacts.rows.filter("is_event")
        .withColumns(nearby_contacts)
        .drop("is_event")
    )


def backtest_limits(
    reports: DataFrame,
    rate_thresholds: Sequence[int],
    min_altitudes: Sequence[int],
    airspace: BoundingBox = VIETNAM,
) -> DataFrame:
    """Count the alerts that each pair of thresholds would have raised, and how many preceded a landing.

    Landings are looked up once, for the alerts of the least restrictive pair, and all pairs are counted in one pass.
    """
    loosest_rule = AlertRule(airspace, max(rate_thresholds), min(min_altitudes))
    aircraft_aggs, result_structs = [], []
    for i, (rate, altitude) in enumerate(product(rate_thresholds, min_altitudes)):
        raised = (col("vertical_rate") < rate) & (col("baro_altitude") > altitude)
        alerts, landed = f"alerts_{i}", f"landed_{i}"
        aircraft_aggs += [
            count_if(raised).alias(alerts),
            count(when(raised, col("landed_at"))).alias(landed),
        ]
        result_structs.append(
            struct(
                lit(rate).alias("rate_threshold"),
                lit(altitude).alias("min_altitude"),
                zeroifnull(F.sum(alerts)).alias("alerts"),
                count_if(col(alerts) > 0).alias("aircraft"),
                zeroifnull(F.sum(landed)).alias("landed_alerts"),
            )
        )
    return (
        with_ground_contacts(reports, is_alert(loosest_rule), LANDING_WAIT_SECONDS)
        .groupBy("icao24")
        .agg(*aircraft_aggs)
        .agg(array(*result_structs).alias("results"))
        .select(inline("results"))
        .withColumn("landed_share", try_divide("landed_alerts", "alerts"))
    )
