"""Prepare collected polls for the topic and the data lake, and rebuild poll documents from typed reports.

A *prepared* poll has the `RECEIPT_FIELDS` columns, its lake `document`, and its `messages`: one payload per
element of `states`, null where the element is skipped. A poll with nothing to store has a null `lake_path`.
"""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from flightstate.functions import evaluate_once
from flightstate.functions.feed import (
    is_complete_vector,
    build_named_state,
    to_payload,
    parse_vector_fields,
)
from flightstate.functions.lake_paths import build_poll_path
from flightstate.functions.text import clean_callsign
from flightstate.operators.documents import parse_documents
from flightstate.operators.pages import convert_pages_to_documents

RECEIPT_FIELDS = {
    "poll_id": "bigint",
    "fetched_at": "timestamp",
    "source": "string",
    "states_stored": "bigint",
    "messages_sent": "bigint",
    "skipped_vectors": "bigint",
    "lake_path": "string",
}


def prepare_responses(responses: DataFrame) -> DataFrame:
    """Prepare already deduplicated feed responses. The topic and lake get the same named states, with cleaned callsigns."""
    polls = _with_messages(
        responses.withColumn("body", _successful_response_body()), clean_callsigns=True
    )
    document = concat(lit('{"states":['), array_join("messages", ","), lit("]}"))
    return _select_prepared_columns(polls, lit("api"), col("messages_sent"), document)


def prepare_crawl(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Prepare each poll from its scraped page, falling back to the feed response if the page has no flights.

    The lake stores the poll as a feed document, including incomplete vectors. Callsigns are passed through unchanged.
    """

    def build_candidate(source: str, body: Column) -> Column:
        return struct(
            lit(source).alias("source"),
            "collector_id",
            "fetched_at",
            body.alias("body"),
        ).alias(source)

    candidates = (
        convert_pages_to_documents(pages)
        .select("poll_id", build_candidate("page", col("body")))
        .join(
            responses.dropDuplicates(["poll_id"]).select(
                "poll_id", build_candidate("api", _successful_response_body())
            ),
            "poll_id",
            "full",
        )
    )
    preferred = when(col("page.body").isNull(), coalesce("api", "page")).otherwise(
        col("page")
    )
    polls = candidates.withColumn("chosen", preferred).select("poll_id", "chosen.*")
    return _select_prepared_columns(
        _with_messages(polls, clean_callsigns=False),
        col("source"),
        size("messages"),
        col("body"),
    )


def extract_response_states(responses: DataFrame, *fields: str) -> DataFrame:
    """Return one row per complete vector in successful responses, with its collector, fetch time and typed `fields`."""
    documents = parse_documents(
        responses.withColumn("body", _successful_response_body()), fields=[]
    )
    vector = col("vector")
    typed_fields = parse_vector_fields(vector)
    return (
        documents.withColumn("vector", explode("elements.vector"))
        .filter(is_complete_vector(vector))
        .select(
            "collector_id",
            "fetched_at",
            *(typed_fields[name].alias(name) for name in fields),
        )
    )


def _successful_response_body() -> Column:
    return when(col("http_status") == HTTPStatus.OK.value, col("body"))


def _with_messages(polls: DataFrame, clean_callsigns: bool) -> DataFrame:
    def build_payload(element: Column) -> Column:
        fields = parse_vector_fields(element["vector"])
        if clean_callsigns:
            fields["callsign"] = clean_callsign(fields["callsign"])
        return when(
            is_complete_vector(element["vector"]), to_payload(col("fetched_at"), fields)
        )

    return (
        parse_documents(polls, fields=[])
        .withColumn("messages", evaluate_once(transform("elements", build_payload)))
        .withColumn("messages_sent", size(array_compact("messages")))
    )


def _select_prepared_columns(
    polls: DataFrame, source: Column, states_stored: Column, document: Column
) -> DataFrame:
    is_stored = states_stored > 0
    prepared_polls = polls.withColumns(
        {
            "source": when(is_stored, source).otherwise("none"),
            "states_stored": states_stored,
            "skipped_vectors": size("messages") - col("messages_sent"),
            "lake_path": when(
                is_stored, build_poll_path(col("collector_id"), col("fetched_at"))
            ),
            "document": when(is_stored, document),
        }
    )
    return prepared_polls.select(
        *(col(name).cast(dtype) for name, dtype in RECEIPT_FIELDS.items()),
        "document",
        "messages",
    )


def explode_poll_messages(prepared_polls: DataFrame) -> DataFrame:
    """Return one row per non-null message, with the poll's fetch time and the message's index in the poll."""
    messages = posexplode("messages").alias("state_index", "payload")
    exploded = prepared_polls.select("fetched_at", "poll_id", "lake_path", messages)
    return exploded.filter(col("payload").isNotNull())


def build_poll_documents(reports: DataFrame) -> DataFrame:
    """Build one document per poll time, with all its reports as named `states` ordered by `state_id`.

    The data is range-partitioned by time, so the documents can be written to hourly folders without another shuffle.
    """
    keyed_state = struct("state_id", build_named_state(col("polled_at")).alias("state"))
    states = sort_array(collect_list(keyed_state))["state"].alias("states")
    return reports.repartitionByRange("polled_at").groupBy("polled_at").agg(states)


def describe_polls(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Summarize each poll from `build_poll_documents`: state count, count with coordinates, first and last ICAO address."""
    # Referencing nested fields individually lets the Parquet scan prune the rest.
    addresses = col("states.icao24")
    coordinates_present = zip_with(
        "states.latitude",
        "states.longitude",
        lambda lat, lon: lat.isNotNull() & lon.isNotNull(),
    )
    return documents.select(
        "polled_at",
        *passthrough_columns,
        size(addresses).cast("bigint").alias("states"),
        size(array_remove(coordinates_present, False))
        .cast("bigint")
        .alias("positioned"),
        element_at(addresses, 1).alias("first_icao24"),
        element_at(addresses, -1).alias("last_icao24"),
    )
