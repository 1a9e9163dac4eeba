"""Reconcile and merge the batch layer (the lake) and the speed layer (the topic)."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    unix_date,
    when,
)

from flightstate.functions.clock import (
    HOUR,
    hour_start,
    timestamp_literal,
    slot_start,
    utc_date,
    week_start,
)
from flightstate.operators.documents import extract_lake_positions, extract_lake_states
from flightstate.operators.messages import decode, extract_message_positions

SIGNAL_KEY = ("icao24", "last_contact")
SIGNAL_VALUES = ("longitude", "latitude", "baro_altitude")


def _union_layers(batch: DataFrame, speed: DataFrame, *columns: str) -> DataFrame:
    return batch.select(*columns, lit(True).alias("in_batch")).union(
        speed.select(*columns, lit(False))
    )


def reconcile(objects: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare hourly position and aircraft counts between the batch and speed layers."""
    batch_count = col("batch_positions")
    speed_count = col("speed_positions")
    status = (
        when(speed_count == 0, "batch_only")
        .when(batch_count == 0, "speed_only")
        .when(
            (batch_count == speed_count)
            & (col("batch_aircraft") == col("speed_aircraft")),
            "match",
        )
        .otherwise("differs")
    )
    return (
        _union_layers(
            extract_lake_positions(objects),
            extract_message_positions(messages),
            "polled_at",
            "icao24",
        )
        .groupBy(hour_start("polled_at").alias("hour_start"), "icao24")
        .agg(
            count_if("in_batch").alias("batch"),
            count_if(~col("in_batch")).alias("speed"),
        )
        .groupBy("hour_start")
        .agg(
            *(F.sum(layer).alias(f"{layer}_positions") for layer in ("batch", "speed")),
            *(
                count_if(col(layer) > 0).alias(f"{layer}_aircraft")
                for layer in ("batch", "speed")
            ),
        )
        .withColumns({"difference": speed_count - batch_count, "status": status})
    )


def compare_outputs(density: DataFrame, serving_rows: DataFrame) -> DataFrame:
    """Full outer join the batch layer's density table to hourly aggregates of the speed layer's serving table."""
    batch = density.select(
        slot_start(unix_date("analysis_date") * 24 + col("hour"), HOUR).alias(
            "hour_start"
        ),
        "flight_count",
        "unique_aircraft",
    )
    speed = (
        serving_rows.filter(col("icao24").isNotNull())
        .groupBy(hour_start("timestamp").alias("hour_start"))
        .agg(
            count("*").alias("served_positions"),
            count_if("in_vietnam").alias("airspace_positions"),
            count_if("descent_alert").alias("alerts"),
        )
    )
    return batch.join(speed, "hour_start", "full").fillna(0)


def weekly_country_totals(
    objects: DataFrame, messages: DataFrame, cutoff: datetime | date
) -> DataFrame:
    """Compute weekly totals per country, using the lake before the cutoff and the topic from the cutoff onward."""
    columns = ("polled_at", "origin_country", "icao24")
    before_cutoff = col("polled_at") < timestamp_literal(cutoff)
    batch = extract_lake_positions(objects, "origin_country").filter(before_cutoff)
    speed = (
        extract_message_positions(messages, "origin_country")
        .filter(~before_cutoff)
        .select("message_id", *columns)
        .distinct()
    )
    return (
        _union_layers(batch, speed, *columns)
        .groupBy(
            week_start(utc_date("polled_at")).alias("week_start"), "origin_country"
        )
        .agg(
            count_if("in_batch").alias("batch_positions"),
            count_if(~col("in_batch")).alias("speed_positions"),
            count_distinct("icao24").alias("unique_flights"),
        )
    )


def extract_lake_signals(objects: DataFrame) -> DataFrame:
    """Extract signal records from the lake. A signal is one transmission, keyed by `icao24` and `last_contact`."""
    records = extract_lake_states(objects, [*SIGNAL_KEY, *SIGNAL_VALUES])
    return _select_signals(
        records.withColumn("place", col("state_index").cast("bigint")), "lake"
    )


def extract_topic_signals(messages: DataFrame) -> DataFrame:
    """Extract signal records from topic messages."""
    records = decode(messages, *SIGNAL_KEY, *SIGNAL_VALUES)
    return _select_signals(
        records.withColumns({"object_path": lit(""), "place": col("message_id")}),
        "topic",
    )


def _select_signals(records: DataFrame, layer: str) -> DataFrame:
    return records.filter(
        col("icao24").isNotNull() & col("last_contact").isNotNull()
    ).select(
        *SIGNAL_KEY,
        lit(layer).alias("found_in"),
        "object_path",
        "place",
        *SIGNAL_VALUES,
    )


def merge_signals(records: DataFrame) -> DataFrame:
    """Deduplicate signals, keeping the first lake record or else the first message. The result can be merged again."""
    record = struct("object_path", "place", *SIGNAL_VALUES)
    layer = when(F.min("found_in") == F.max("found_in"), F.min("found_in")).otherwise(
        "both"
    )
    first_record = F.min(struct(col("found_in") == "topic", record.alias("record")))[
        "record"
    ]
    merged = records.groupBy(*SIGNAL_KEY).agg(
        layer.alias("found_in"), first_record.alias("first")
    )
    return merged.select(*SIGNAL_KEY, "found_in", "first.*")
