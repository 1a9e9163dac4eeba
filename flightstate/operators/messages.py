"""Decode and validate topic messages. All functions support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from flightstate.functions import evaluate_once
from flightstate.functions.clock import parse_iso
from flightstate.functions.feed import cast_json_value
from flightstate.functions.geo import inside
from flightstate.functions.text import null_if_empty
from flightstate.operators.documents import with_json_object
from flightstate.schemas import FEED_FIELDS, to_ddl
from flightstate.settings import GLOBE


def decode(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse each `payload`, adding `well_formed`, `timestamp` and the typed feed `fields` (all by default).

    A malformed payload keeps its row, with null fields. A type mismatch nulls only the affected field.
    """
    field_types = {name: FEED_FIELDS[name] for name in fields or FEED_FIELDS}
    # Read arrays as strings first, because an invalid element breaks parsing of the rest of the object.
    array_fields = {
        name: "string"
        for name, dtype in field_types.items()
        if dtype.startswith("array")
    }
    state = col("_state")

    def parse_array(name: str) -> Column:
        is_quoted = col("payload").rlike(rf'"{name}"\s*:\s*"')
        return cast_json_value(
            when(state[name].isNotNull() & ~is_quoted, state[name]), field_types[name]
        )

    return (
        with_json_object(
            messages,
            "_state",
            col("payload"),
            to_ddl({"timestamp": "string", **field_types, **array_fields}),
        )
        .withColumn("well_formed", state.isNotNull())
        .withColumn("timestamp", evaluate_once(parse_iso(state["timestamp"])))
        .withColumns(
            {
                name: parse_array(name) if name in array_fields else state[name]
                for name in field_types
            }
        )
        .drop("_state")
    )


def extract_message_positions(messages: DataFrame, *fields: str) -> DataFrame:
    """Decode messages and keep those with an ICAO address and a valid timestamp, renamed to `polled_at`."""
    decoded = decode(messages, "icao24", *fields).withColumnRenamed(
        "timestamp", "polled_at"
    )
    return decoded.filter(col("icao24").isNotNull() & col("polled_at").isNotNull())


def validate(messages: DataFrame) -> DataFrame:
    """Add a `reason` column with the first failed validation check, or null for a valid message."""
    reason = (
        when(null_if_empty("payload").isNull(), "empty")
        .when(~col("well_formed"), "malformed")
        .when(null_if_empty("icao24").isNull(), "no_address")
        .when(isnull("timestamp"), "bad_time")
        .when(isnull("latitude") | isnull("longitude"), "no_position")
        .when(~inside(GLOBE), "out_of_range")
    )
    return decode(messages, "icao24", "latitude", "longitude").select(
        *messages.columns, reason.alias("reason")
    )
