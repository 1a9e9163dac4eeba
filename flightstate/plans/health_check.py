"""Five-minute health checks for the feed, the topic and the serving table.

Each check stores one row of metrics per time slot with events. A day is re-aggregated whenever it receives new
events, however late. Statuses are derived from the metrics alone, and only changed day partitions are rewritten.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightstate.cluster import checkpoint
from flightstate.functions.clock import get_distinct_dates, utc_date
from flightstate.operators import health
from flightstate.sinks.tables import append_rows, replace_partitions
from flightstate.sources.tables import read_table_or_empty

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class HealthCheck:
    """Health check for one system component. Each method takes the `folder` that holds the check's tables."""

    name: str
    event_time: str
    tally: Callable[[DataFrame], DataFrame]
    judge: Callable[[DataFrame, datetime | None], DataFrame]
    schema: str
    alarming: Sequence[str]

    def slots(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the status of every evaluated time slot."""
        return read_table_or_empty(spark, f"{folder}/slots", self.schema)

    def notices(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the alerts, one per unhealthy slot. The table is append-only, so it can be used as a streaming source."""
        return read_table_or_empty(spark, f"{folder}/notices", self.schema)

    def run(self, events: DataFrame, folder: str, as_of: datetime | None = None) -> int:
        """Aggregate complete days of events, update slot statuses, and return the number of new alerts."""
        self.take_in(events, folder)
        return self.report(events.sparkSession, folder, as_of)

    def take_in(self, events: DataFrame, folder: str) -> None:
        """Recompute and overwrite the metrics for the days in `events`. Input must cover complete days."""
        _overwrite_day_partitions(self.tally(events), f"{folder}/tallies")

    def report(
        self, spark: SparkSession, folder: str, as_of: datetime | None = None
    ) -> int:
        """Write slot statuses, append an alert for each unreported unhealthy slot, and return the new alert count.

        Slots, including empty ones, are evaluated through `as_of` if given, otherwise through the last event.
        """
        metrics = read_table_or_empty(spark, f"{folder}/tallies", self.schema).drop(
            "status", "age_seconds"
        )
        slots = checkpoint(self.judge(metrics, as_of))
        existing_slots = self.slots(spark, folder)
        if changed_dates := get_distinct_dates(
            slots.subtract(existing_slots), "slot_start"
        ):
            # Preserve slots beyond this run's range that were written by a run with a later `as_of`.
            merged_slots = slots.union(
                existing_slots.join(slots, "slot_start", "left_anti")
            )
            _overwrite_day_partitions(
                checkpoint(
                    merged_slots.filter(utc_date("slot_start").isin(changed_dates))
                ),
                f"{folder}/slots",
            )

        unhealthy_slots = slots.filter(col("status").isin(*self.alarming))
        new_alerts = unhealthy_slots.join(
            self.notices(spark, folder), "slot_start", "left_anti"
        )
        if new_alert_count := new_alerts.count():
            append_rows(new_alerts, f"{folder}/notices")
            log.warning(
                "the %s was not healthy in %d newly checked slots",
                self.name,
                new_alert_count,
            )
        return new_alert_count


def _overwrite_day_partitions(slots: DataFrame, path: str) -> None:
    replace_partitions(slots.withColumn("day", utc_date("slot_start")), path, ["day"])


FEED_CHECK = HealthCheck(
    "feed",
    "fetched_at",
    health.feed_tallies,
    health.feed_status,
    "slot_start timestamp, polls bigint, failed_polls bigint, status string, last_good_at timestamp, "
    "age_seconds double",
    alarming=["unhealthy"],
)
TOPIC_CHECK = HealthCheck(
    "topic",
    "appended_at",
    health.topic_tallies,
    health.topic_status,
    "slot_start timestamp, messages bigint, redelivered bigint, undated bigint, late bigint, max_lag_seconds double, "
    "last_message_at timestamp, age_seconds double, status string",
    alarming=["silent", "garbled", "lagging", "repeating"],
)
SERVING_CHECK = HealthCheck(
    "serving table",
    "received_at",
    health.serving_tallies,
    health.serving_status,
    "slot_start timestamp, rows_stored bigint, last_stored_at timestamp, newest_polled_at timestamp, "
    "age_seconds double, status string",
    alarming=["silent", "stale"],
)
