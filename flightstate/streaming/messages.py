"""Jobs that consume the live topic: the speed layer, typed and raw archives, quarantine and deduplication."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnull, sha2, unhex
from pyspark.sql.streaming import DataStreamWriter

from flightstate.cluster import cached
from flightstate.operators.messages import decode, validate
from flightstate.operators.serving import (
    PROCESSING_DATE,
    SERVING_FIELDS,
    flag_flights,
    with_processing_date,
)
from flightstate.plans.archives import archive_raw_messages
from flightstate.schemas import FEED_FIELDS, TABLE_SCHEMAS
from flightstate.settings import DEFAULT_RULE, AlertRule
from flightstate.sinks.stores import ConnectorStore
from flightstate.sinks.tables import write_batch
from flightstate.sources.tables import read_table_or_empty
from flightstate.sources.topics import Topic
from flightstate.streaming.job import (
    AVAILABLE_NOW_TRIGGER,
    WATERMARK_DELAY,
    StreamJob,
    deduplicate_stream,
    is_on_time,
)


@dataclass(frozen=True)
class SpeedLayer(StreamJob):
    """Decode each message, add airspace and rapid descent flags, and append it to the serving table.

    The job is stateless and has no shuffle. A malformed message becomes a row of nulls; a sink failure stops the job.
    If `store` is set, rows go to its 'flights' table instead of the job's directory.
    """

    rule: AlertRule = DEFAULT_RULE
    store: ConnectorStore | None = None
    schema = f"message_id bigint, {SERVING_FIELDS}"

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        flights = flag_flights(
            decode(source), "message_id", current_timestamp(), self.rule
        )
        if self.store:
            return {"table": self.store.stream_writer("flights", flights)}
        return {
            "table": self.append_to("table", with_processing_date(flights)).partitionBy(
                PROCESSING_DATE
            )
        }


class ReportHistory(StreamJob):
    """Write the topic to the typed report table that feeds the live views and analyses.

    `received_at` is the timestamp of the micro-batch that writes the report. Messages without a parseable
    timestamp cannot be placed in the history, and are left to the `Quarantine` job.
    """

    schema = TABLE_SCHEMAS["flight_states"]

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        timestamped_messages = decode(source).filter(col("timestamp").isNotNull())
        reports = timestamped_messages.select(
            col("message_id").alias("state_id"),
            col("timestamp").alias("polled_at"),
            *FEED_FIELDS,
            current_timestamp().alias("received_at"),
        )
        return {"table": self.append_to("table", reports)}


@dataclass(frozen=True)
class TopicArchive(StreamJob):
    """Copy raw messages to hourly partitions under `archive`, deduplicated by ID, before topic retention expires.

    The checkpoint avoids rereading old messages, but writes are idempotent even without it.
    """

    archive: str
    schema = TABLE_SCHEMAS["flight_messages"]

    def catch_up(self, spark: SparkSession, topic: Topic) -> None:
        """Archive all messages not archived by earlier runs, then return."""
        self.run(topic.read_stream(spark, from_start=True), AVAILABLE_NOW_TRIGGER)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table_or_empty(spark, self.archive, self.schema)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "archive": source.writeStream.foreachBatch(
                lambda batch_df, _: archive_raw_messages(batch_df, self.archive)
            )
        }


class Quarantine(StreamJob):
    """Split messages into valid and invalid. The main output holds the invalid ones with their rejection reasons."""

    schema = f"{TABLE_SCHEMAS['flight_messages']}, reason string"

    def read_accepted(self, spark: SparkSession) -> DataFrame:
        """Read the messages that have passed validation so far."""
        return read_table_or_empty(
            spark, self.path("accepted"), TABLE_SCHEMAS["flight_messages"]
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        def route_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                write_batch(
                    batch_df.filter(isnull("reason")).drop("reason"),
                    self.path("accepted"),
                    batch_id,
                )
                write_batch(
                    batch_df.filter(~isnull("reason")), self.path("table"), batch_id
                )

        return {"table": validate(source).writeStream.foreachBatch(route_batch)}


class Deduplication(StreamJob):
    """Deduplicate messages by payload. Messages must be ordered by `appended_at`.

    Payload hashes are kept in state only until the watermark passes them. Messages that arrive too late to be
    checked, or have no parseable timestamp, go to the 'untimely' table.
    """

    schema = (
        "message_id bigint, timestamp timestamp, icao24 string, callsign string, longitude double, "
        "latitude double, baro_altitude double"
    )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        fields = ("icao24", "callsign", "longitude", "latitude", "baro_altitude")
        decoded = decode(source, *fields)
        on_time = is_on_time("timestamp", "appended_at")
        deduplicated = deduplicate_stream(
            decoded.filter(on_time).withWatermark("timestamp", WATERMARK_DELAY),
            ["timestamp", *fields, unhex(sha2("payload", 256))],
            F.min("message_id").alias("message_id"),
        ).select("message_id", "timestamp", *fields)
        return {
            "table": deduplicated.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, self.path("table"), batch_id
                )
            ),
            "untimely": self.append_to(
                "untimely", decoded.filter(~on_time).select(*source.columns)
            ),
        }
