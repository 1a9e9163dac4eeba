"""Build the serving table of flagged flights and the dashboard's point-in-time views of it.

The as-of timestamp is a literal in each query plan, so predicate pushdown skips row groups outside the lookback window.
`id_column` names the unique row identifier, which also serves as the tie-breaker.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    format_string,
    lit,
    rint,
    row_number,
    struct,
    when,
)

from flightstate.functions.clock import timestamp_literal, utc_date
from flightstate.functions.descent import descent_rate, is_alert
from flightstate.functions.geo import has_coordinates, inside
from flightstate.primitives.sequences import Sequences
from flightstate.settings import DEFAULT_RULE, AlertRule

# Lookback windows and row limits for the dashboard's two views.
FLIGHTS_WINDOW = timedelta(minutes=5)
ALERTS_WINDOW = timedelta(minutes=1)
MAX_DISPLAYED_FLIGHTS = 500
MAX_DISPLAYED_ALERTS = 10

POSITION_COLUMNS = (
    "timestamp",
    "icao24",
    "callsign",
    "origin_country",
    "longitude",
    "latitude",
)
SERVING_FIELDS = (
    "timestamp timestamp, icao24 string, callsign string, origin_country string, longitude double, "
    "latitude double, altitude double, velocity double, vertical_rate double, in_vietnam boolean, "
    "is_descending boolean, descent_rate double, descent_alert boolean, processed_at timestamp"
)
PROCESSING_DATE = "processed_on"


def flag_flights(
    states: DataFrame,
    id_column: str,
    processed_at: Column,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Build serving rows from states with a `timestamp`. No rows are dropped, and flags use three-valued logic."""
    return states.select(
        id_column,
        *POSITION_COLUMNS,
        col("baro_altitude").alias("altitude"),
        "velocity",
        "vertical_rate",
        inside(rule.airspace).alias("in_vietnam"),
        (col("vertical_rate") < 0).alias("is_descending"),
        descent_rate().alias("descent_rate"),
        is_alert(rule).alias("descent_alert"),
        processed_at.alias("processed_at"),
    )


def flag_history(reports: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Build serving rows from stored reports, using `received_at` as the processing time."""
    return flag_flights(
        reports.withColumnRenamed("polled_at", "timestamp"),
        "state_id",
        col("received_at"),
        rule,
    )


def with_processing_date(flights: DataFrame) -> DataFrame:
    """Add the serving table's partition column."""
    return flights.withColumn(PROCESSING_DATE, utc_date("processed_at"))


def _processed_within(window: timedelta, as_of: datetime) -> Column:
    return col("processed_at").between(
        timestamp_literal(as_of - window), timestamp_literal(as_of)
    )


def _top_k_rows(
    df: DataFrame, order_by: list[Column], limit: int, rank_column: str
) -> DataFrame:
    """Return the top `limit` rows with their rank. Each task keeps a local top-k, and only the global top-k is ranked."""
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn(rank_column, row_number().over(Window.orderBy(*order_by)))
    )


def get_latest_flights(
    serving_df: DataFrame,
    as_of: datetime,
    limit: int = MAX_DISPLAYED_FLIGHTS,
    id_column: str = "state_id",
) -> DataFrame:
    """Return the most recently processed rows in the five minutes up to `as_of`, with their `recency_rank`."""
    newest_first = [desc("processed_at"), desc("timestamp"), desc(id_column)]
    return _top_k_rows(
        serving_df.filter(_processed_within(FLIGHTS_WINDOW, as_of)),
        newest_first,
        limit,
        "recency_rank",
    )


def get_current_alerts(serving_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return all alerts processed in the minute up to `as_of`."""
    return serving_df.filter(
        col("descent_alert") & _processed_within(ALERTS_WINDOW, as_of)
    )


def rank_alerts(alerts: DataFrame, id_column: str = "state_id") -> DataFrame:
    """Add `alert_rank`, with the steepest descent first. Scales to any number of alerts."""
    ranked = (
        Sequences.of(alerts, [], ["vertical_rate", id_column])
        .with_row_number("alert_rank")
        .rows
    )
    return ranked.withColumn("alert_rank", col("alert_rank").cast("int"))


def _alert_count(alerts: DataFrame) -> Column:
    return alerts.agg(count("*")).scalar().alias("alert_count")


def build_alert_panel(
    alerts: DataFrame, limit: int = MAX_DISPLAYED_ALERTS, id_column: str = "state_id"
) -> DataFrame:
    """Return the top alerts by descent rate, each with the total alert count."""
    top_alerts = _top_k_rows(
        alerts, [desc("descent_rate"), asc(id_column)], limit, "alert_rank"
    )
    return top_alerts.select(
        "alert_rank",
        "callsign",
        "altitude",
        "descent_rate",
        "origin_country",
        _alert_count(alerts),
    )


def markers(flights: DataFrame, id_column: str = "state_id") -> DataFrame:
    """Build a map marker for each flight with coordinates, labelled with callsign and altitude. Alerts are red."""
    # Adding 0.0 normalizes -0.0 to 0.0.
    altitude_metres = rint(coalesce("altitude", lit(0.0))) + 0.0
    return flights.filter(has_coordinates()).select(
        id_column,
        "latitude",
        "longitude",
        when(col("descent_alert"), "red").otherwise("blue").alias("color"),
        format_string(
            "%s - Alt: %.0fm", coalesce("callsign", lit("N/A")), altitude_metres
        ).alias("label"),
    )


def compute_live_statistics(
    flights: DataFrame, alerts: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize the displayed flights in one row, or no rows if empty. Null ICAO addresses count as one aircraft."""
    stats = flights.agg(
        count("*").alias("flights_shown"),
        count_distinct(struct("icao24")).alias("active_aircraft"),
        F.max("altitude").alias("max_altitude"),
        avg("velocity").alias("avg_velocity"),
        count_if(has_coordinates()).alias("marker_count"),
    )
    return stats.filter(col("flights_shown") > 0).select(
        timestamp_literal(as_of).alias("as_of"), "*", _alert_count(alerts)
    )
