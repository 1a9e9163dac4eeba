"""Tests that compare the catalog queries with independent reference SQL on the sample tables."""

import json

import pytest
from pyspark.sql.functions import isnull

from flightstate.operators.messages import decode
from flightstate.queries import catalog, sql
from flightstate.schemas import FEED_FIELDS
from tests.support import assert_same_rows, collect_records, run_sql

QUERIES = catalog()

# Queries that sort rows within each key, mapped to a slice size small enough to split many keys in the sample.
SLICED = {
    "airspace_visits": 20,
    "alert_threshold_backtest": 20,
    "callsign_history": 20,
    "delta_altitude": 20,
    "descent_episodes": 20,
    "descent_smoothing": 20,
    "feed_gaps": 20,
    "flight_legs": 20,
    "ingest_latency": 10,
    "poll_outages": 3,
    "recent_alerts": 3,
}


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = run_sql(sql.build_statement(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", SLICED)
def test_slicing_skewed_keys_preserves_results(spark, data_dir, slice_rows, name):
    slice_rows(SLICED[name])
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(sql.build_statement(name), data_dir)
    )


def test_speed_layer_flags_every_message(spark, either_dir):
    serving_df = QUERIES["speed_layer_job"](spark, either_dir)
    assert serving_df.filter(isnull("processed_at")).isEmpty()
    assert_same_rows(
        serving_df.drop("processed_at"), run_sql("{{flagged_messages}}", either_dir)
    )


def test_deduplication_keeps_each_on_time_payload_once(spark, either_dir):
    deduped_df = QUERIES["stream_dedupe"](spark, either_dir)
    assert_same_rows(
        deduped_df.drop("message_id"),
        run_sql("{{distinct_timely_payloads}}", either_dir),
    )
    source_messages = run_sql(
        f"WITH {{{{messages}}}} SELECT {', '.join(deduped_df.columns)} FROM messages",
        either_dir,
    )
    messages_by_id = {
        row["message_id"]: row for row in collect_records(source_messages)
    }
    assert all(
        row == messages_by_id.pop(row["message_id"])
        for row in collect_records(deduped_df)
    )


def test_date_listing_includes_every_object_under_date_prefix(spark, either_dir):
    listing_df = QUERIES["lake_date_listing"](spark, either_dir)
    assert listing_df.filter(isnull("modified_at")).isEmpty()
    assert_same_rows(
        listing_df.drop("modified_at"), run_sql("{{dated_objects}}", either_dir)
    )


def test_lake_replay_publishes_every_state_with_all_fields(spark, either_dir):
    published_df = QUERIES["lake_replay"](spark, either_dir)
    expected = run_sql(
        sql.build_statement("lake_normalize_states"), either_dir
    ).drop_columns(["layout", "ts_source"])
    decoded_df = decode(
        published_df.select("object_path", "state_index", "payload")
    ).drop("payload", "well_formed")
    assert_same_rows(decoded_df, expected)
    assert_same_rows(
        published_df.drop("payload"),
        expected.select(published_df.drop("payload").columns),
    )


def test_state_message_payloads_match_source_reports(spark, either_dir):
    reports = collect_records(run_sql("FROM flight_states", either_dir), "state_id")
    messages = collect_records(QUERIES["state_messages"](spark, either_dir), "state_id")
    assert [json.loads(row["payload"]) for row in messages] == [
        {"timestamp": row["polled_at"].isoformat(timespec="microseconds")}
        | {name: row[name] for name in FEED_FIELDS}
        for row in reports
    ]
