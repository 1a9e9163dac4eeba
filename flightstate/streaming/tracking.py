"""Stateful jobs that track each aircraft across micro-batches. Input must be in arrival order.

Keyed state would put all recent reports for a shared `icao24` address in one state value and one task. Instead,
these jobs buffer the rows they still need in a table and run the batch operators on its union with each
micro-batch, so the work is distributed like any batch job. The buffer rewritten on each micro-batch is bounded by
time. Permanent state is one row per aircraft, and is only accessed for the aircraft in the current micro-batch.
"""

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from flightstate.cluster import cached
from flightstate.functions import is_true
from flightstate.functions.clock import (
    timestamp_literal,
    get_max_timestamp,
    add_seconds,
    seconds_between,
)
from flightstate.functions.descent import descent_class, is_alert
from flightstate.functions.geo import has_coordinates, inside
from flightstate.operators.descents import LANDING_WAIT_SECONDS, with_ground_contacts
from flightstate.operators.messages import extract_message_positions
from flightstate.operators.tracks import crossings, detect_signal_losses
from flightstate.primitives.sequences import Sequences
from flightstate.settings import (
    DEFAULT_RULE,
    MAX_DELAY_SECONDS,
    VIETNAM,
    AlertRule,
    BoundingBox,
)
from flightstate.sinks.tables import LatestPerAircraftTable, SnapshotTable, write_batch
from flightstate.streaming.job import StreamJob, make_stateful_batch_handler, is_on_time

REPORT_BASE_SCHEMA = (
    "state_id bigint, icao24 string, polled_at timestamp, received_at timestamp"
)


@dataclass(frozen=True)
class LandingMonitor(StreamJob):
    """Track the altitude of each aircraft in the airspace from topic messages, and classify rapid descents.

    The vertical rate is derived from consecutive altitudes. A message is accepted only if it is newer than all
    previous messages for its aircraft, so the state is one message per aircraft.
    """

    landing_ceiling: float
    rule: AlertRule = DEFAULT_RULE
    schema = (
        "message_id bigint, icao24 string, timestamp timestamp, altitude double, delta_altitude double, "
        "derived_rate double, status string"
    )
    memory_schema = (
        "appended_at timestamp, message_id bigint, icao24 string, polled_at timestamp, baro_altitude double, "
        "squawk string"
    )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        # Break event-time ties by earliest arrival, since that is the message that was accepted.
        order_by = ["polled_at", -unix_micros("appended_at"), bitwise_not("message_id")]
        state_table = LatestPerAircraftTable(
            source.sparkSession, self.path("memory"), self.memory_schema, order_by
        )
        positions = extract_message_positions(
            source, "latitude", "longitude", "baro_altitude", "squawk"
        )
        airspace_positions = positions.filter(inside(self.rule.airspace)).select(
            *state_table.columns
        )
        return {
            "table": airspace_positions.writeStream.foreachBatch(
                make_stateful_batch_handler(state_table, self._step, self.path("table"))
            )
        }

    def _step(
        self, batch_df: DataFrame, state_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        combined = state_df.withColumn("is_new", lit(False)).union(
            batch_df.withColumn("is_new", lit(True))
        )
        arrival_order = ["is_new", "appended_at", "message_id"]
        first_message = F.min(struct(*arrival_order, "baro_altitude", "squawk")).alias(
            "message"
        )
        messages = (
            combined.groupBy("icao24", "polled_at")
            .agg(first_message)
            .select("icao24", "polled_at", "message.*")
        )
        sequences = Sequences.of(messages, ["icao24"], arrival_order)

        altitude = col("baro_altitude")
        elapsed_seconds = seconds_between("previous.polled_at", "polled_at")
        delta_altitude = altitude - col("previous.baro_altitude")
        is_rapid_descent = (
            delta_altitude / elapsed_seconds < self.rule.rate_threshold
        ) & (altitude > self.rule.min_altitude)
        accepted = (
            sequences.with_max_before("previous", struct("polled_at", "baro_altitude"))
            .rows.filter(col("is_new") & (isnull("previous") | (elapsed_seconds > 0)))
            .select(
                "message_id",
                "icao24",
                col("polled_at").alias("timestamp"),
                altitude.alias("altitude"),
                delta_altitude.alias("delta_altitude"),
                (delta_altitude / elapsed_seconds).alias("derived_rate"),
                when(
                    is_rapid_descent, descent_class(altitude, self.landing_ceiling)
                ).alias("status"),
            )
        )
        return accepted, messages.filter("is_new")


class ReorderingJob(StreamJob):
    """A job that processes reports in event-time (`polled_at`) order, allowing up to ten minutes of lateness.

    Later reports go to the 'untimely' table. The job computes its own *watermark*, ten minutes before the latest
    arrival. No report polled before the watermark can still be accepted, so results up to that point are final.
    """

    held_schema: ClassVar[str]

    @abstractmethod
    def relevant(self, source: DataFrame) -> DataFrame:
        """Filter the stream to the reports this job needs, with at least the columns of `held_schema`."""

    @abstractmethod
    def settle(
        self, reports: DataFrame, watermark: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Return the results that are final at the watermark, and the reports to buffer for later results."""

    @abstractmethod
    def provisional(self, buffered: DataFrame) -> DataFrame:
        """Return provisional results for the buffered reports, assuming no more data arrives."""

    def sink(self, spark: SparkSession) -> Callable[[DataFrame, int], None]:
        """Return the function that writes a micro-batch's finalized rows."""
        return lambda finalized, batch_id: write_batch(
            finalized, self.path("table"), batch_id
        )

    def held(self, spark: SparkSession) -> SnapshotTable:
        """Return the table of buffered reports."""
        return SnapshotTable(spark, self.path("held"), self.held_schema)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        buffer_table = self.held(source.sparkSession)
        write_results = self.sink(source.sparkSession)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The buffer is committed last, so a retry before that commit recomputes and overwrites the same results.
            if buffer_table.last_step != str(batch_id):
                with cached(
                    buffer_table.read(batch_df.sparkSession).union(batch_df)
                ) as reports:
                    watermark = add_seconds(
                        timestamp_literal(get_max_timestamp(reports, "received_at")),
                        -MAX_DELAY_SECONDS,
                    )
                    finalized, pending = self.settle(reports, watermark)
                    write_results(finalized, batch_id)
                    buffer_table.replace(pending, batch_id)

        on_time_reports = self.relevant(
            source.filter(is_on_time() & col("icao24").isNotNull())
        )
        return {
            "table": on_time_reports.select(
                *buffer_table.read().columns
            ).writeStream.foreachBatch(process_batch),
            "untimely": self.append_to("untimely", source.filter(~is_on_time())),
        }

    def read_final(self, spark: SparkSession) -> DataFrame:
        """Read the finalized results, which later reports cannot change."""
        return super().read(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read both finalized and recent provisional results. Should only be called while the job is idle."""
        return self.read_final(spark).unionByName(
            self.provisional(self.held(spark).read())
        )


@dataclass(frozen=True)
class AirspaceCrossings(ReorderingJob):
    """Detect aircraft entering or leaving an airspace. The state is each aircraft's last finalized report."""

    airspace: BoundingBox = VIETNAM
    schema = (
        "state_id bigint, icao24 string, crossing string, polled_at timestamp, previous_polled_at timestamp, "
        "latitude double, longitude double"
    )
    held_schema = f"{REPORT_BASE_SCHEMA}, latitude double, longitude double"

    def relevant(self, source: DataFrame) -> DataFrame:
        return source.filter(has_coordinates())

    def settle(
        self, reports: DataFrame, watermark: Column
    ) -> tuple[DataFrame, DataFrame]:
        is_final = col("polled_at") < watermark
        return reports.filter(is_final), reports.filter(~is_final)

    def sink(self, spark: SparkSession) -> Callable[[DataFrame, int], None]:
        def detect_crossings(
            finalized: DataFrame, state_df: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            return crossings(state_df.union(finalized), self.airspace), finalized

        return make_stateful_batch_handler(
            self._memory(spark), detect_crossings, self.path("table")
        )

    def provisional(self, buffered: DataFrame) -> DataFrame:
        return crossings(
            self._memory(buffered.sparkSession).of(buffered).union(buffered),
            self.airspace,
        )

    def _memory(self, spark: SparkSession) -> LatestPerAircraftTable:
        return LatestPerAircraftTable(
            spark, self.path("memory"), self.held_schema, ["polled_at", "state_id"]
        )


@dataclass(frozen=True)
class LostContact(ReorderingJob):
    """Notify when an airborne aircraft stops reporting. Relies on other traffic to advance the watermark."""

    silence_seconds: int = 600
    schema = (
        "state_id bigint, icao24 string, last_heard_at timestamp, latitude double, longitude double, "
        "altitude double, vertical_rate double"
    )
    held_schema = f"{REPORT_BASE_SCHEMA}, on_ground boolean, latitude double, longitude double, baro_altitude double, vertical_rate double"

    def relevant(self, source: DataFrame) -> DataFrame:
        return source

    def settle(
        self, reports: DataFrame, watermark: Column
    ) -> tuple[DataFrame, DataFrame]:
        pending = reports.filter(
            add_seconds("polled_at", self.silence_seconds) >= watermark
        )
        return detect_signal_losses(reports, watermark, self.silence_seconds), pending

    def provisional(self, buffered: DataFrame) -> DataFrame:
        return detect_signal_losses(
            buffered, buffered.agg(F.max("polled_at")).scalar(), self.silence_seconds
        )


@dataclass(frozen=True)
class AlertLandings(ReorderingJob):
    """Track each alert until its aircraft lands, timing out after `wait_seconds`."""

    wait_seconds: int = LANDING_WAIT_SECONDS
    rule: AlertRule = DEFAULT_RULE
    schema = "state_id bigint, icao24 string, alerted_at timestamp, landed_at timestamp, seconds_to_ground double"
    held_schema = f"{REPORT_BASE_SCHEMA}, on_ground boolean, alert boolean"

    def relevant(self, source: DataFrame) -> DataFrame:
        return source.withColumn("alert", is_alert(self.rule)).filter(
            col("alert") | col("on_ground")
        )

    def settle(
        self, reports: DataFrame, watermark: Column
    ) -> tuple[DataFrame, DataFrame]:
        has_timed_out = add_seconds("polled_at", self.wait_seconds) < watermark
        has_landed = is_true(col("landed_at") < watermark)
        # A report can be both an alert and a ground contact. Each role is buffered separately for as long as needed.
        open_alerts = (
            self._follow(reports.filter(~has_timed_out))
            .filter(~has_landed)
            .withColumn("on_ground", lit(False))
        )
        ground_contacts = reports.filter(
            col("on_ground") & (col("polled_at") >= watermark)
        ).withColumn("alert", lit(False))
        resolved_alerts = self._follow(reports).filter(has_timed_out | has_landed)
        return _select_alert_outcomes(resolved_alerts), open_alerts.select(
            *reports.columns
        ).union(ground_contacts)

    def provisional(self, buffered: DataFrame) -> DataFrame:
        return _select_alert_outcomes(self._follow(buffered))

    def _follow(self, reports: DataFrame) -> DataFrame:
        return with_ground_contacts(reports, col("alert"), self.wait_seconds)


def _select_alert_outcomes(alerts: DataFrame) -> DataFrame:
    seconds_to_ground = seconds_between("polled_at", "landed_at").alias(
        "seconds_to_ground"
    )
    return alerts.select(
        "state_id",
        "icao24",
        col("polled_at").alias("alerted_at"),
        "landed_at",
        seconds_to_ground,
    )
