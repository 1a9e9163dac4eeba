"""Tests for scratch directories, snapshot tables, and the physical plans of queries that must scale."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from flightstate import cluster
from flightstate.queries import catalog
from flightstate.sinks.tables import SnapshotTable
from tests.support import collect_column


@pytest.fixture
def plan(spark, data_dir, capsys):
    def explain(query_name):
        catalog()[query_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.create_scratch_dir(spark, "test")


def test_scratch_dir_is_created_under_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert Path(cluster.create_scratch_dir(spark, "test")).parent == tmp_path


def test_broadcasts_only_within_row_limit(spark, capsys):
    for row_count, strategy in (
        (10, "BroadcastHashJoin"),
        (cluster.MAX_BROADCAST_ROWS + 1, "SortMergeJoin"),
    ):
        spark.range(100).join(
            cluster.broadcast_if_small(spark.range(row_count)), "id"
        ).explain()
        assert strategy in capsys.readouterr().out


def test_snapshot_table_expires_only_snapshots_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "n int").replace(
        spark.range(1).select(lit(0).alias("n")), "earlier_run"
    )
    table = SnapshotTable(spark, str(tmp_path), "n int")
    assert table.last_step == "earlier_run"
    for step in range(5):
        table.replace(table.read().withColumn("n", col("n") + 1), step)
    assert collect_column(SnapshotTable(spark, str(tmp_path), "n int").read(), "n") == [
        5
    ]
    assert [path.name.split("_", 2)[2] for path in sorted(tmp_path.iterdir())] == [
        "earlier_run",
        "2",
        "3",
        "4",
    ]


def test_alert_threshold_and_time_range_filters_are_pushed_down(plan):
    assert "LessThan(vertical_rate,-5.0)" in plan("descent_alerts")
    latest_flights_plan = plan("latest_flights")
    assert (
        "GreaterThanOrEqual(received_at" in latest_flights_plan
        and "TakeOrderedAndProject" in latest_flights_plan
    )


def test_scans_prune_unused_columns(plan):
    assert "ReadSchema: struct<polled_at:timestamp,icao24:string>" in plan(
        "hourly_density"
    )
    assert (
        "struct<state_id:bigint,polled_at:timestamp,icao24:string,baro_altitude:double>"
        in plan("delta_altitude")
    )


def test_tracks_are_shuffled_once_and_sliced_by_literals(plan, slice_rows):
    assert plan("flight_legs").count(") Exchange") == 1
    slice_rows(100)
    sliced_plan = plan("delta_altitude")
    assert "_slice" in sliced_plan and "json" not in sliced_plan.lower()


@pytest.mark.parametrize(
    "name",
    ["alert_threshold_backtest", "box_traffic", "close_encounters", "top_descents"],
)
def test_range_and_neighbour_joins_are_equi_joins(plan, name):
    physical_plan = plan(name)
    assert "CartesianProduct" not in physical_plan and "NestedLoop" not in physical_plan
