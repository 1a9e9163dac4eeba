"""Compute an anomaly score per descent to detect emergencies that have no distress code."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    covar_pop,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from flightstate.cluster import checkpoint
from flightstate.functions.text import standard_callsign
from flightstate.operators.descents import DESCENT_GAP_SECONDS
from flightstate.primitives.bursts import sessionize_bursts
from flightstate.settings import DISTRESS_SQUAWKS

# Vertical rate noise in level flight stays below this threshold (m/s).
MIN_DESCENT_RATE = 1.0

FEATURES = ("rate", "gradient", "unsteadiness", "altitude")

# With four normally distributed features, one descent in 10,000 exceeds this threshold.
ANOMALY_THRESHOLD = 4.85
NUM_REFITS = 2

# Minimum feature variance, so that a near-constant feature cannot dominate the score.
VARIANCE_FLOOR = 0.01


def aggregate_descents(reports: DataFrame) -> DataFrame:
    """Sessionize reports into one row per continuous descent. Callsigns distinguish flights sharing an ICAO address.

    The maximum descent rate is excluded from the mean and standard deviation so that a single outlier is not flagged
    as an emergency. A single-report descent uses that report's rate; the standard deviation requires three reports.
    """
    descent_rate = -col("vertical_rate")
    flight_keys = ["icao24", "callsign"]
    descending_reports = reports.filter(
        col("icao24").isNotNull()
        & ~col("on_ground")
        & (col("vertical_rate") < -MIN_DESCENT_RATE)
    )
    agg_specs = {
        "reports": (F.sum, lit(1)),
        "descent_id": (F.min, col("state_id")),
        "max_rate": (F.max, descent_rate),
        "rate_sum": (F.sum, descent_rate),
        "rate_squares": (F.sum, descent_rate * descent_rate),
        "distress_code": (
            F.max,
            col("squawk").isin(*DISTRESS_SQUAWKS).eqNullSafe(True),
        ),
    }
    for name in ("velocity", "baro_altitude"):
        agg_specs |= {
            f"{name}_sum": (F.sum, col(name)),
            f"{name}_count": (F.sum, col(name).isNotNull().cast("int")),
        }
    bursts = sessionize_bursts(
        descending_reports.withColumn("callsign", standard_callsign()),
        flight_keys,
        DESCENT_GAP_SECONDS,
        *(agg_func(value).alias(name) for name, (agg_func, value) in agg_specs.items()),
    )
    descents = bursts.groupBy(*flight_keys, "session").agg(
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("ended_at"),
        *(agg_func(name).alias(name) for name, (agg_func, _) in agg_specs.items()),
    )
    trimmed_count = col("reports") - 1
    max_rate = col("max_rate")
    mean = when(
        trimmed_count > 0, (col("rate_sum") - max_rate) / trimmed_count
    ).otherwise(max_rate)
    variance = (col("rate_squares") - max_rate * max_rate) / trimmed_count - mean * mean
    return descents.select(
        "descent_id",
        *flight_keys,
        "started_at",
        "ended_at",
        "reports",
        mean.alias("mean_rate"),
        when(trimmed_count > 1, sqrt(greatest(variance, lit(0)))).alias("rate_spread"),
        try_divide("velocity_sum", "velocity_count").alias("mean_velocity"),
        try_divide("baro_altitude_sum", "baro_altitude_count").alias("mean_altitude"),
        "distress_code",
    )


def score_descents(reports: DataFrame) -> DataFrame:
    """Return each descent with its `anomaly_score` (Mahalanobis distance from the baseline) and `is_unusual` flag.

    The baseline is fit on all descents without a distress code, then refit with outliers excluded.
    """
    descents = aggregate_descents(reports)
    descent_features = checkpoint(
        descents.withColumns(
            {
                "rate": log("mean_rate"),
                "gradient": log("mean_rate") - log("mean_velocity"),
                "unsteadiness": log1p("rate_spread"),
                "altitude": col("mean_altitude") / 1000,
            }
        )
    )
    score = lit(0.0)
    for _ in range(1 + NUM_REFITS):
        score = _fit_mahalanobis(
            descent_features.filter(
                ~col("distress_code") & (score <= ANOMALY_THRESHOLD)
            )
        )
    scored = descent_features.select(*descents.columns, score.alias("anomaly_score"))
    return scored.withColumn("is_unusual", col("anomaly_score") > ANOMALY_THRESHOLD)


def _fit_mahalanobis(baseline: DataFrame) -> Column:
    """Return an expression for the Mahalanobis distance from `baseline`. Missing features are scored at the mean."""
    count, means, covariance = (
        baseline.dropna(subset=FEATURES)
        .agg(
            F.count("*"),
            array(*map(avg, FEATURES)),
            array(*(array(*(covar_pop(a, b) for b in FEATURES)) for a in FEATURES)),
        )
        .first()
    )
    if not count:
        return lit(0.0)
    whitening = np.linalg.inv(
        np.linalg.cholesky(
            np.array(covariance) + VARIANCE_FLOOR * np.eye(len(FEATURES))
        )
    )
    deviations = [zeroifnull(col(name) - mean) for name, mean in zip(FEATURES, means)]
    components = (
        sum(weight * deviation for weight, deviation in zip(row, deviations))
        for row in whitening.tolist()
    )
    return sqrt(sum(F.pow(component, 2) for component in components))
