"""Conversions between the feed's JSON values and typed fields."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    substring,
    timestamp_seconds,
    to_json,
    when,
)

from flightstate.functions.clock import format_iso
from flightstate.schemas import FEED_FIELDS

# Spark's JSON reader accepts non-standard JSON unless these options are disabled.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# Inclusive range of epoch seconds covering the years 1 to 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# Randomly generated to avoid collisions with input data.
STRING_MARKER = f"~{uuid.uuid4().hex[:10]}"
# Matches the opening quote of a string that resembles a number, array or boolean, never a closing or escaped quote.
AMBIGUOUS_STRING_PATTERN = (
    r'"(?=[-+.0-9 \[\\tf])(?<!\\")(?=[-+.0-9eE ]*+["\[\\]|true"|false")'
)


def mark_json_strings(json_text: Column) -> Column:
    """Prefix ambiguous JSON strings with a marker to distinguish them from other types once parsing strips quotes."""
    return regexp_replace(json_text, AMBIGUOUS_STRING_PATTERN, f'"{STRING_MARKER}')


def cast_json_value(raw_value: Column, data_type: str) -> Column:
    """Cast a raw JSON value to a feed type. Type mismatches, such as a word or marked string, yield null."""
    if data_type == "string":
        return replace(raw_value, lit(STRING_MARKER))
    if data_type == "boolean":
        return when(raw_value.isin("true", "false"), raw_value == "true")
    if data_type.startswith("array"):
        return from_json(raw_value, data_type, STRICT_JSON_OPTIONS)
    # Require a trailing digit, since a plain cast would also accept 'NaN', 'Infinity' and '1f'.
    return when(
        substring(raw_value, -1, 1).between("0", "9"), raw_value.try_cast(data_type)
    )


def parse_epoch_seconds(raw_value: Column) -> Column:
    """Parse a string of epoch seconds as a timestamp. Invalid or out-of-range values yield null."""
    seconds = cast_json_value(raw_value, "double")
    return when(seconds.between(*EPOCH_RANGE), timestamp_seconds(seconds))


def is_complete_vector(vector: Column) -> Column:
    """Check whether a state vector has an element for every feed field. The result is never null."""
    return vector.isNotNull() & (size(vector) >= len(FEED_FIELDS))


def get_vector_value(vector: Column, field: str) -> Column:
    """Return a field's raw string value from a state vector, or null if the vector is too short."""
    return get(vector, list(FEED_FIELDS).index(field))


def parse_vector_fields(vector: Column) -> dict[str, Column]:
    """Parse a state vector into typed columns, keyed by feed field name."""
    return {
        name: cast_json_value(get_vector_value(vector, name), data_type)
        for name, data_type in FEED_FIELDS.items()
    }


def build_named_state(
    timestamp: Column, fields: Mapping[str, Column] | None = None
) -> Column:
    """Build a state struct with named fields: an ISO 8601 timestamp string followed by the feed fields.

    If `fields` is omitted, values come from the columns with the same names.
    """
    values = (
        col(name) if fields is None else fields[name].alias(name)
        for name in FEED_FIELDS
    )
    return struct(format_iso(timestamp).alias("timestamp"), *values)


def to_payload(timestamp: Column, fields: Mapping[str, Column] | None = None) -> Column:
    """Serialize a state struct as a single-line JSON topic message, including null fields."""
    return to_json(build_named_state(timestamp, fields), KEEP_NULLS_OPTIONS)


def to_vector(fields: Mapping[str, Column]) -> Column:
    """Build a state vector for serialization with `to_json`. Missing fields are null."""
    return array(*(fields.get(name, lit(None)).cast("variant") for name in FEED_FIELDS))
