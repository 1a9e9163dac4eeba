"""Incremental health checks whose cost scales with the data added since the last run."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from flightstate.functions.clock import get_distinct_dates, is_on_dates
from flightstate.operators.serving import PROCESSING_DATE
from flightstate.plans.health_check import SERVING_CHECK, HealthCheck
from flightstate.sources.tables import read_table_or_empty
from flightstate.streaming.job import AVAILABLE_NOW_TRIGGER, StreamJob


@dataclass(frozen=True)
class HealthMonitor(StreamJob):
    """Use the event stream only to find dates with new events, then recompute those dates from `read_since`.

    `read_since` must return all stored events on or after the given date. It may also return older ones.
    """

    check: HealthCheck
    read_since: Callable[[SparkSession, date], DataFrame]

    def run_once(self, events: DataFrame, as_of: datetime | None = None) -> int:
        """Process all available events, report up to `as_of`, and return the number of new notifications."""
        self.run(events, AVAILABLE_NOW_TRIGGER)
        return self.check.report(events.sparkSession, self.folder, as_of)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.check.slots(spark, self.folder)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        event_time_col = self.check.event_time

        def refresh_affected_dates(batch_df: DataFrame, _: int) -> None:
            if dates := get_distinct_dates(batch_df, event_time_col):
                events = self.read_since(batch_df.sparkSession, dates[0])
                self.check.take_in(
                    events.filter(is_on_dates(event_time_col, dates)), self.folder
                )

        return {
            "days": source.select(event_time_col).writeStream.foreachBatch(
                refresh_affected_dates
            )
        }


def check_serving_table(
    spark: SparkSession, table_path: str, job_dir: str, as_of: datetime
) -> int:
    """Run the health check on the speed layer's serving table and return the number of new notifications."""
    schema = f"timestamp timestamp, processed_at timestamp, {PROCESSING_DATE} date"
    column_mapping = {"timestamp": "polled_at", "processed_at": "received_at"}

    def read_since(session: SparkSession, start_date: date) -> DataFrame:
        return (
            read_table_or_empty(session, table_path, schema)
            .filter(col(PROCESSING_DATE) >= start_date)
            .withColumnsRenamed(column_mapping)
        )

    serving_stream = (
        spark.readStream.schema(schema)
        .parquet(table_path)
        .withColumnsRenamed(column_mapping)
    )
    return HealthMonitor(job_dir, SERVING_CHECK, read_since).run_once(
        serving_stream, as_of
    )
