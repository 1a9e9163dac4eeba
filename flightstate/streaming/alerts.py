"""Streaming alert jobs: bounding box alerts, per-aircraft throttled notifications, and distress incidents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    row_number,
    session_window,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from flightstate import files
from flightstate.cluster import checkpoint
from flightstate.functions import is_true
from flightstate.functions.clock import MICROS_PER_SECOND, add_seconds
from flightstate.functions.descent import descent_rate, is_alert
from flightstate.operators.areas import box_alerts
from flightstate.primitives.throttle import throttle
from flightstate.settings import DEFAULT_RULE, DISTRESS_SQUAWKS, AlertRule
from flightstate.sinks.tables import LatestPerAircraftTable
from flightstate.streaming.job import (
    WATERMARK_DELAY,
    StreamJob,
    make_stateful_batch_handler,
    is_on_time,
)


@dataclass(frozen=True)
class BoxAlerts(StreamJob):
    """Stateless job that checks each report against all `boxes`, using each box's own thresholds."""

    boxes: DataFrame
    schema = (
        "state_id bigint, box_id bigint, box_name string, icao24 string, polled_at timestamp, altitude double, "
        "descent_rate double"
    )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"table": self.append_to("table", box_alerts(source, self.boxes))}


@dataclass(frozen=True)
class AlertNotices(StreamJob):
    """Notify on an aircraft's alert immediately, then suppress its further alerts for `wait_seconds`.

    Reports must be in arrival order. Alerts are deduplicated map-side by aircraft and arrival time, then throttled
    with joins, so a hot `icao24` key is spread across many tasks. The state is each aircraft's last notification.
    """

    wait_seconds: int = 300
    rule: AlertRule = DEFAULT_RULE
    schema = (
        "state_id bigint, icao24 string, notice_number bigint, notified_at timestamp, callsign string, "
        "altitude double, descent_rate double"
    )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        alerts = source.filter(is_alert(self.rule) & col("icao24").isNotNull()).select(
            "icao24",
            unix_micros("received_at").alias("moment"),
            struct(
                "state_id",
                "callsign",
                "baro_altitude",
                descent_rate().alias("descent_rate"),
            ).alias("alert"),
        )
        state_table = LatestPerAircraftTable(
            source.sparkSession, self.path("memory"), self.schema, ["notice_number"]
        )
        return {
            "table": alerts.writeStream.foreachBatch(
                make_stateful_batch_handler(state_table, self._step, self.path("table"))
            )
        }

    def _step(
        self, alerts: DataFrame, last_notifications: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        cooldown_micros = max(self.wait_seconds * MICROS_PER_SECOND, 1)
        cooldowns = last_notifications.select(
            "icao24",
            "notice_number",
            (unix_micros("notified_at") + cooldown_micros).alias("until"),
        )
        deduplicated = alerts.groupBy("icao24", "moment").agg(
            F.min("alert").alias("alert")
        )
        is_suppressed = is_true(col("moment") < col("until"))
        candidates = checkpoint(
            deduplicated.join(cooldowns, "icao24", "left").filter(~is_suppressed)
        )
        # Elapsed time bounds the notifications per aircraft, so a plain window can number them without skew.
        notice_number = zeroifnull("notice_number") + row_number().over(
            Window.partitionBy("icao24").orderBy("moment")
        )
        notifications = checkpoint(
            candidates.join(
                throttle(candidates, "icao24", cooldown_micros),
                ["icao24", "moment"],
                "left_semi",
            ).select(
                "alert.state_id",
                "icao24",
                notice_number.alias("notice_number"),
                timestamp_micros("moment").alias("notified_at"),
                "alert.callsign",
                col("alert.baro_altitude").alias("altitude"),
                "alert.descent_rate",
            )
        )
        return notifications, notifications


@dataclass(frozen=True)
class DistressIncidents(StreamJob):
    """Sessionize distress reports by aircraft and squawk. A gap longer than `gap_seconds` closes the incident.

    Reports must be in arrival order; late ones go to the 'untimely' table. An incident is written once it has
    closed. `read` also includes open incidents, and should only be called while the job is idle.
    """

    gap_seconds: int = 900
    schema = (
        "icao24 string, squawk string, started_at timestamp, ended_at timestamp, reports bigint, "
        "min_altitude double, min_vertical_rate double"
    )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        is_distress = col("squawk").isin(*DISTRESS_SQUAWKS)
        sessions = (
            source.filter(is_on_time() & col("icao24").isNotNull())
            .withWatermark("polled_at", WATERMARK_DELAY)
            # Referencing the event time prevents filter pushdown past the watermark, so all traffic advances it.
            .filter(when(is_distress, col("polled_at")).isNotNull())
            .groupBy(
                "icao24",
                "squawk",
                session_window("polled_at", f"{self.gap_seconds} seconds"),
            )
            # State store fields are named after these aggregate functions, and are only readable if the names differ.
            .agg(
                count("*").alias("count"),
                F.min("baro_altitude").alias("min"),
                F.max(-col("vertical_rate")).alias("max"),
            )
        )
        return {
            "table": self.append_to("table", self._describe(sessions)),
            "untimely": self.append_to("untimely", source.filter(~is_on_time())),
        }

    def read(self, spark: SparkSession) -> DataFrame:
        closed_incidents = super().read(spark)
        checkpoint_path = self.path("checkpoints/table")
        if not files.glob(spark, f"{checkpoint_path}/commits/[0-9]*"):
            return closed_incidents
        return closed_incidents.union(
            self._describe(
                spark.read.format("statestore").load(checkpoint_path).select("value.*")
            )
        )

    def _describe(self, sessions: DataFrame) -> DataFrame:
        return sessions.select(
            "icao24",
            "squawk",
            col("session_window.start").alias("started_at"),
            add_seconds("session_window.end", -self.gap_seconds).alias("ended_at"),
            col("count").alias("reports"),
            col("min").alias("min_altitude"),
            (-col("max")).alias("min_vertical_rate"),
        )
