"""Test the catalog queries against small edge-case tables and empty tables."""

import os

import pytest

from flightstate.queries import catalog, sql
from flightstate.sources.replay import BATCH_BYTES_SETTING, stream_in_order
from flightstate.sources.tables import table_path
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, run_sql

QUERIES = catalog()

# Streaming queries whose results depend on arrival order, mapped to their source tables.
ORDERED_STREAMS = {
    "landing_watch_job": "flight_messages",
    "stream_airspace_crossings": "flight_states",
    "stream_alert_landings": "flight_states",
    "stream_alert_notices": "flight_states",
    "stream_emergency_sessions": "flight_states",
    "stream_hourly_density": "flight_states",
    "stream_live_stats": "flight_states",
    "stream_lost_contact": "flight_states",
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql_on_edge_cases(spark, odd_dir, name):
    expected = run_sql(sql.build_statement(name), odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, odd_dir), expected)


def test_table_exceeding_micro_batch_size_is_replayed_in_multiple_batches(
    spark, odd_dir, configure
):
    configure(
        BATCH_BYTES_SETTING,
        os.path.getsize(table_path(odd_dir, "flight_states")) // 3 + 1,
    )
    assert len(list(stream_in_order(spark, odd_dir, "flight_states"))) == 3


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    # The backtest returns one row per threshold pair, even if none triggers an alert.
    assert QUERIES[name](spark, empty_dir).toArrow().num_rows == (
        12 if name == "alert_threshold_backtest" else 0
    )


def test_missing_stream_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="flight_messages"):
        QUERIES["speed_layer_job"](spark, str(tmp_path))
