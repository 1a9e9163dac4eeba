"""Column expressions for detecting and classifying rapid descents."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from flightstate.functions.geo import inside
from flightstate.settings import DEFAULT_RULE, EMERGENCY_SQUAWK, AlertRule


def descent_rate() -> Column:
    """Return the descent rate in m/s, or 0 if the aircraft is climbing or level, or the vertical rate is null."""
    return when(col("vertical_rate") < 0, -col("vertical_rate")).otherwise(0.0)


def is_alert(rule: AlertRule = DEFAULT_RULE) -> Column:
    """Check whether a report is a rapid descent. False if the rate is null; null if only the position is missing.

    Each predicate compares a source column with a literal, so the filter is pushed down to the Parquet scan.
    """
    rate = col("vertical_rate")
    return (
        rate.isNotNull()
        & (rate < rule.rate_threshold)
        & (col("baro_altitude") > rule.min_altitude)
        & inside(rule.airspace)
    )


def descent_class(altitude: Column, landing_ceiling: float) -> Column:
    """Classify as 'emergency' for the emergency squawk, else 'landing' at or below the ceiling, else 'descent'."""
    return (
        when(col("squawk") == EMERGENCY_SQUAWK, "emergency")
        .when(altitude <= landing_ceiling, "landing")
        .otherwise("descent")
    )
