"""Parse poll documents, from the lake or directly from the feed, into typed states.

States come in two layouts: *vector* (a positional array in feed order) and *named* (a JSON object).
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    posexplode_outer,
    size,
    try_variant_get,
    when,
)

from flightstate.functions import evaluate_once
from flightstate.functions.clock import parse_iso
from flightstate.functions.feed import (
    STRICT_JSON_OPTIONS,
    parse_epoch_seconds,
    is_complete_vector,
    mark_json_strings,
    cast_json_value,
    get_vector_value,
)
from flightstate.functions.lake_paths import folder_date, folder_time, is_poll_file
from flightstate.schemas import FEED_FIELDS, to_ddl

# Randomized so that input text cannot spoof the end sentinel.
END_SENTINEL = f"_end_{uuid.uuid4().hex[:12]}"
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def with_json_object(
    df: DataFrame, name: str, json_text: Column, schema: str
) -> DataFrame:
    """Add a struct column parsed from JSON text. It is null unless the text is exactly one well-formed object.

    `from_json` alone cannot distinguish malformed JSON from `{}`, and ignores content after the first value.
    The text is therefore wrapped in an array with a trailing sentinel, and is valid only if the sentinel is parsed.
    For duplicate keys, the last value wins. Variant schemas set a session config to allow duplicate keys.
    """
    if "variant" in schema:
        df.sparkSession.conf.set(DUPLICATE_KEYS_SETTING, True)
    wrapped = concat(lit("["), json_text, lit(f',{{"{END_SENTINEL}":true}}]'))
    parsed = from_json(
        wrapped, f"array<struct<{schema}, {END_SENTINEL} boolean>>", STRICT_JSON_OPTIONS
    )
    is_valid = (size(name) == 2) & get(name, 1)[END_SENTINEL]
    return df.withColumn(name, evaluate_once(parsed)).withColumn(
        name, when(is_valid, get(name, 0))
    )


def parse_documents(df: DataFrame, fields: Iterable[str] = FEED_FIELDS) -> DataFrame:
    """Parse each row's `body`, adding `readable`, `document_time` and `elements`.

    Each entry of `states` becomes one element, with its values stored in `vector` or `named` as strings for
    `cast_json_value`. Both are null if the entry is neither an array nor an object. Objects are pruned to `fields`.

    Nearly every document has a single layout and is parsed in one pass with that layout's schema. The rest
    fall back to slower variant parsing, which supports mixed layouts.
    """
    body, fields = col("body"), list(fields)
    # Marking strings costs an extra pass, so skip it when only string fields are requested.
    source = (
        body
        if {FEED_FIELDS[name] for name in fields} == {"string"}
        else mark_json_strings(body)
    )
    vector_schema = "array<array<string>>"
    named_schema = (
        f"array<struct<{to_ddl(dict.fromkeys(['timestamp', *fields], 'string'))}>>"
    )

    def try_parse(
        input_df: DataFrame, name: str, condition: Column, states_type: str
    ) -> DataFrame:
        return with_json_object(
            input_df,
            name,
            when(condition, source),
            f"time string, states {states_type}",
        )

    def get_states(name: str, states_type: str) -> Column:
        return coalesce(
            f"{name}.states",
            try_variant_get("_mixed.states", "$", states_type),
            array(),
        )

    looks_named = body.contains('"icao24"')
    parsed = try_parse(df, "_vectors", ~looks_named, vector_schema)
    parsed = try_parse(parsed, "_named", looks_named, named_schema)
    parsed = try_parse(
        parsed, "_mixed", isnull("_vectors.states") & isnull("_named.states"), "variant"
    )
    return parsed.select(
        *df.columns,
        (
            ~isnull("_vectors.states") | ~isnull("_named.states") | ~isnull("_mixed")
        ).alias("readable"),
        parse_epoch_seconds(
            cast_json_value(
                coalesce("_mixed.time", "_vectors.time", "_named.time"), "string"
            )
        ).alias("document_time"),
        arrays_zip(
            get_states("_vectors", vector_schema).alias("vector"),
            get_states("_named", named_schema).alias("named"),
        ).alias("elements"),
    )


def is_state(element: Column) -> Column:
    """Return whether an element is an object or a complete vector."""
    return element["named"].isNotNull() | is_complete_vector(element["vector"])


def element_field(element: Column, name: str) -> Column:
    """Extract a feed field from an element of either layout and cast it to its schema type."""
    return cast_json_value(
        coalesce(get_vector_value(element["vector"], name), element["named"][name]),
        FEED_FIELDS[name],
    )


def parse_lake_documents(
    objects: DataFrame, fields: Iterable[str] = FEED_FIELDS
) -> DataFrame:
    """Filter lake objects to poll files and parse them, adding their partition date and hour."""
    poll_files = objects.filter(is_poll_file()).select(
        "object_path",
        folder_date().alias("folder_date"),
        folder_time().alias("folder_time"),
        "body",
    )
    return parse_documents(poll_files, fields).drop("body")


def flatten(documents: DataFrame, fields: Iterable[str] = FEED_FIELDS) -> DataFrame:
    """Explode the output of `parse_lake_documents` into one row per element, with typed `fields`.

    A document without elements yields one row with null fields. `polled_at` is the first non-null of the element
    timestamp, document time and partition hour, and `ts_source` records which was used.
    """
    element = col("element")
    exploded = documents.select(
        "*", posexplode_outer("elements").alias("state_index", "element")
    )
    element_time = parse_iso(cast_json_value(element["named"]["timestamp"], "string"))
    return exploded.withColumn("own_time", evaluate_once(element_time)).select(
        "object_path",
        "folder_date",
        "readable",
        "state_index",
        is_state(element).alias("is_state"),
        when(element["named"].isNull(), "vector").otherwise("named").alias("layout"),
        when(col("own_time").isNotNull(), "state")
        .when(col("document_time").isNotNull(), "document")
        .otherwise("folder")
        .alias("ts_source"),
        coalesce("own_time", "document_time", "folder_time").alias("polled_at"),
        *(element_field(element, name).alias(name) for name in fields),
    )


def extract_lake_states(
    objects: DataFrame, fields: Iterable[str] = FEED_FIELDS
) -> DataFrame:
    """Extract states (objects and complete vectors) from the lake, including those without an ICAO address."""
    return (
        flatten(parse_lake_documents(objects, fields), fields)
        .filter("is_state")
        .drop("is_state")
    )


def extract_lake_positions(objects: DataFrame, *fields: str) -> DataFrame:
    """Extract all lake elements that have an ICAO address, including incomplete vectors, with the extra `fields`."""
    all_fields = ["icao24", *fields]
    return flatten(parse_lake_documents(objects, all_fields), all_fields).filter(
        col("icao24").isNotNull()
    )
