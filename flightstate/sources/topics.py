"""Kafka and file-based message topics that connect ingestion to the speed layer.

Both implementations read messages with the `flight_messages` schema and publish rows with a `payload` column.
The remaining columns of a published row are source metadata, used as the message key and sort order.
"""

import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from flightstate import files
from flightstate.cluster import job_settings
from flightstate.functions.clock import as_utc, timestamp_literal
from flightstate.schemas import TABLE_SCHEMAS
from flightstate.sinks.tables import StepMarkerStore
from flightstate.sources.tables import read_table_or_empty

PARTITION_BITS = 16

# FolderTopic message ID layout, from high to low bits: batch sequence number, writer task, row within the task.
PLACE_BITS, TASK_BITS, ROW_BITS = 24, 14, 25
# Number of low bits that monotonically_increasing_id() uses for the row index.
SPARK_ROW_BITS = 33


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Spark writes to Kafka with at-least-once semantics, so a retry can produce a duplicate message with the same key.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_stream(self, spark: SparkSession, from_start: bool = False) -> DataFrame:
        """Stream messages. A new query starts at the latest offsets, or at the earliest if `from_start` is set."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest" if from_start else "latest",
        }
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**options | self._connection())
            .load()
        )

    def read_since(self, spark: SparkSession, start_date: date) -> DataFrame:
        """Read messages appended on or after `start_date` (UTC), subject to broker retention."""
        start_millis = int(as_utc(start_date).timestamp()) * 1000
        start_options = {
            "startingTimestamp": start_millis,
            "startingOffsetsByTimestampStrategy": "latest",
        }
        options = {"subscribe": self.name, **start_options, **self._connection()}
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def publish(self, messages: DataFrame, batch_id: str) -> None:
        """Publish messages and wait for acknowledgement from all in-sync replicas."""
        options = {"topic": self.name, "kafka.acks": "all", **self._connection()}
        to_kafka_records(messages).write.format("kafka").options(**options).mode(
            "append"
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for deployments without a broker. Supports multiple publishers.

    Each batch is committed by renaming its directory, so the file system must support atomic renames.
    """

    path: str

    def read_stream(self, spark: SparkSession, from_start: bool = True) -> DataFrame:
        """Stream all messages from the beginning of the topic, regardless of `from_start`."""
        files.make_dirs(spark, self.path)
        return spark.readStream.schema(TABLE_SCHEMAS["flight_messages"]).parquet(
            self.path, recursiveFileLookup=True
        )

    def read(
        self, spark: SparkSession, schema: str = TABLE_SCHEMAS["flight_messages"]
    ) -> DataFrame:
        """Read all published messages. `schema` may also include the metadata columns they were published with."""
        return read_table_or_empty(spark, self.path, schema)

    def read_since(self, spark: SparkSession, start_date: date) -> DataFrame:
        """Read messages appended on or after `start_date` (UTC)."""
        return self.read(spark).filter(
            col("appended_at") >= timestamp_literal(start_date)
        )

    def publish(self, messages: DataFrame, batch_id: str) -> None:
        """Publish messages as a batch, unless `batch_id` has already been published.

        Message IDs increase across batches. Within a batch, they follow the sort order of the non-`payload` columns.
        """
        spark = messages.sparkSession
        target_dir = f"{self.path}/batch={batch_id}"
        if files.exists(spark, target_dir):
            return
        task_id = spark_partition_id().cast("bigint")
        row_index = monotonically_increasing_id() % 2**SPARK_ROW_BITS
        message_id = (
            shiftleft(
                task_id + (self._claim_place(spark, batch_id) << TASK_BITS), ROW_BITS
            )
            + row_index
        )
        is_in_range = (task_id < 2**TASK_BITS) & (row_index < 2**ROW_BITS)
        envelope = {
            "message_id": when(is_in_range, message_id).otherwise(
                raise_error("too many messages for one batch")
            ),
            "topic_partition": lit(0),
            "appended_at": current_timestamp(),
        }
        staging_dir = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        with job_settings(spark):
            messages.orderBy(*messages.drop("payload").columns).withColumns(
                envelope
            ).write.parquet(staging_dir)
        files.move(spark, staging_dir, target_dir)

    def _claim_place(self, spark: SparkSession, batch_id: str) -> int:
        """Reserve the next batch sequence number. On a conflict with another publisher, try the following number."""
        claims_dir = f"{self.path}/_places"
        first_free = bisect_left(
            range(2**PLACE_BITS),
            True,
            key=lambda n: not files.exists(spark, f"{claims_dir}/{n}"),
        )
        for sequence_number in count(first_free):
            claims = StepMarkerStore(spark, f"{claims_dir}/{sequence_number}")
            claims.add(batch_id)
            if len(claims.steps()) == 1:
                return sequence_number


Topic = KafkaTopic | FolderTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The ID combines offset and partition, so it is unique within the topic."""
    return records.select(
        (shiftleft("offset", PARTITION_BITS) + col("partition")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("appended_at"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Keys are unique per row to avoid partition skew from high-volume addresses."""
    return messages.select(
        to_json(_build_metadata_struct(messages)).alias("key"),
        col("payload").alias("value"),
    )


def _build_metadata_struct(messages: DataFrame) -> Column:
    return struct(*(name for name in messages.columns if name != "payload"))
