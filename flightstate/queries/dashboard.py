"""Queries for the live dashboard. `as_of` defaults to the latest arrival time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flightstate.cluster import create_scratch_dir
from flightstate.functions.clock import get_max_timestamp
from flightstate.operators import serving
from flightstate.plans.dashboard import read_serving, refresh_dashboard, store_serving
from flightstate.sources.tables import read_reports


def _load_serving_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime | None
) -> tuple[DataFrame, datetime]:
    flights = serving.flag_history(read_reports(spark, data_dir))
    return flights, as_of or get_max_timestamp(flights, "processed_at")


def latest_flights(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime | None = None,
    limit: int = serving.MAX_DISPLAYED_FLIGHTS,
) -> DataFrame:
    """Return the most recently processed reports from the last five minutes.

    Returns at most `limit` rows, ranked newest first by arrival time, then poll time, then ID. Reports are not
    deduplicated by aircraft, so an aircraft can appear multiple times.
    """
    return serving.get_latest_flights(
        *_load_serving_as_of(spark, data_dir, as_of), limit
    ).select(
        "recency_rank",
        "state_id",
        *serving.POSITION_COLUMNS,
        "altitude",
        "velocity",
        "vertical_rate",
        "processed_at",
    )


def recent_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return all alerts from the last minute, steepest descent first.

    No limit is applied because every alert must be shown. Ties are broken by ascending ID.
    """
    ranked = serving.rank_alerts(
        serving.get_current_alerts(*_load_serving_as_of(spark, data_dir, as_of))
    )
    return ranked.select(
        "alert_rank",
        "state_id",
        *serving.POSITION_COLUMNS,
        "altitude",
        "descent_rate",
        "processed_at",
    )


def top_descents(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the alert panel: the ten steepest descent alerts from the last minute and the total alert count.

    The count is computed before the limit and repeated in every row, so that the panel can show '10 of 72'.
    """
    return serving.build_alert_panel(
        serving.get_current_alerts(*_load_serving_as_of(spark, data_dir, as_of))
    )


def map_markers(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest flights as coloured, labelled map markers.

    Alerts are red and all other markers are blue. The limit on latest flights is applied before rows without
    coordinates are filtered out.
    """
    return serving.markers(
        serving.get_latest_flights(*_load_serving_as_of(spark, data_dir, as_of))
    )


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Write the serving table, refresh all panels from it, and return the live statistics.

    Returns one row, or none if there are no flights: the aircraft count, maximum altitude, mean speed and marker count
    of the displayed flights, plus the total number of current alerts. The markers and the alert list are written
    as of the same timestamp.
    """
    (flights, refresh_time), folder = _load_serving_as_of(
        spark, data_dir, as_of
    ), create_scratch_dir(spark, "dashboard")
    store_serving(flights, f"{folder}/serving")
    return refresh_dashboard(
        read_serving(spark, f"{folder}/serving", refresh_time), refresh_time, folder
    ).statistics
