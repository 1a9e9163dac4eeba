"""Refresh the live dashboard by computing and storing a point-in-time snapshot of its three panels."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightstate import files
from flightstate.cluster import cached
from flightstate.functions.clock import as_utc
from flightstate.operators import serving
from flightstate.sinks.tables import replace_partitions, write_batch
from flightstate.sources.tables import read_partitions, read_table_or_empty


class Panels(NamedTuple):
    """The stored data for each dashboard panel."""

    markers: DataFrame
    alerts: DataFrame
    statistics: DataFrame


def store_serving(flights: DataFrame, path: str) -> None:
    """Write flagged flights partitioned by processing date, as the speed layer does. Input must cover complete days."""
    replace_partitions(
        serving.with_processing_date(flights),
        path,
        [serving.PROCESSING_DATE],
        rebalance=False,
    )


def read_serving(
    spark: SparkSession, path: str, as_of: datetime, id_column: str = "state_id"
) -> DataFrame:
    """Read the one or two date partitions of a serving table needed at `as_of`, without listing other partitions.

    A table written by a streaming query is read through its metadata log, the only record of committed files.
    """
    schema = (
        f"{id_column} bigint, {serving.SERVING_FIELDS}, {serving.PROCESSING_DATE} date"
    )
    dates = sorted(
        {
            as_utc(timestamp).date()
            for timestamp in (as_of - serving.FLIGHTS_WINDOW, as_of)
        }
    )
    if files.exists(spark, f"{path}/_spark_metadata"):
        return read_table_or_empty(spark, path, schema).filter(
            col(serving.PROCESSING_DATE).isin(dates)
        )
    return read_partitions(spark, path, schema, serving.PROCESSING_DATE, dates)


def refresh_dashboard(
    flights: DataFrame, as_of: datetime, output_dir: str, id_column: str = "state_id"
) -> Panels:
    """Write the map markers, steepest descent alerts and statistics under `output_dir`, and return them.

    All panels use the same file listing of the serving table and share one timestamp-based batch ID.
    """
    batch_id = f"{as_utc(as_of):%Y%m%dT%H%M%S.%fZ}"
    alerts = serving.get_current_alerts(flights, as_of)

    def write_panel(name: str, df: DataFrame) -> DataFrame:
        write_batch(df, f"{output_dir}/{name}", batch_id)
        return read_table_or_empty(
            flights.sparkSession, f"{output_dir}/{name}/batch={batch_id}", df.schema
        )

    with cached(
        serving.get_latest_flights(flights, as_of, id_column=id_column)
    ) as latest_flights:
        return Panels(
            write_panel("markers", serving.markers(latest_flights, id_column)),
            write_panel(
                "alerts", serving.build_alert_panel(alerts, id_column=id_column)
            ),
            write_panel(
                "statistics",
                serving.compute_live_statistics(latest_flights, alerts, as_of),
            ),
        )
