"""Streaming job tests on handcrafted micro-batches: thresholds, batch boundaries, restarts and batch retries."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    current_timestamp,
    length,
    lit,
    timestamp_millis,
)

from flightstate.functions.feed import to_payload
from flightstate.operators.documents import extract_lake_states
from flightstate.operators.messages import decode
from flightstate.queries import sql
from flightstate.schemas import FEED_FIELDS, TABLE_SCHEMAS
from flightstate.sinks.stores import ConnectorStore
from flightstate.sinks.tables import LatestPerAircraftTable
from flightstate.sources.lake import Lake
from flightstate.sources.topics import FolderTopic, from_kafka_records, to_kafka_records
from flightstate.streaming import alerts, live_views, messages, tracking
from flightstate.streaming import job as stream_job
from flightstate.streaming.ingest import FeedIngest, LakeReplay
from flightstate.streaming.job import AVAILABLE_NOW_TRIGGER
from tests.support import (
    CRUISING_STATE,
    make_arrow_table,
    at,
    collect_column,
    frame,
    message,
    named,
    collect_records,
    report,
    collect_tuples,
    vector,
)


class IncrementalInput:
    """An append-only input table. After each appended batch, the job restarts and processes all available rows."""

    def __init__(self, spark, folder: Path, table: str):
        self.spark = spark
        self.table = table
        self.path = folder / f"{table}.parquet"
        self.rows = 0
        self.path.mkdir()

    def send(self, job, batch: list[dict]) -> None:
        pq.write_table(
            make_arrow_table(self.table, batch, self.rows + 1),
            self.path / f"{self.rows}.parquet",
        )
        self.rows += len(batch)
        self.drain(job)

    def drain(self, job) -> None:
        job.run(
            self.spark.readStream.schema(TABLE_SCHEMAS[self.table]).parquet(
                str(self.path)
            ),
            AVAILABLE_NOW_TRIGGER,
        )

    def repeat_last_batch(self, job) -> None:
        """Rerun the last batch, simulating a crash after the sink writes but before the checkpoint commit."""
        for commits_dir in Path(job.folder).glob("checkpoints/*/commits"):
            max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name)).unlink()
        self.drain(job)

    def play(self, job, batches: list[list[dict]]) -> None:
        for batch_index, batch in enumerate(batches):
            self.send(job, batch)
            if batch_index == 1:
                self.repeat_last_batch(job)


DIVING = {"vertical_rate": -9.0}
OUTSIDE = {"latitude": 30.0}

# Batches are in arrival order. Each timestamp is at or near a threshold of one of the jobs.
REPORT_BATCHES = [
    [
        report(0, 0, icao24="lands", squawk="7700", **DIVING),
        report(0, 0, icao24="fades", **OUTSIDE),
        report(0, 0, icao24="overshoots", squawk="7600", **DIVING),
        report(299, 0, icao24="lands", callsign=None, **DIVING),
        report(1200, 0, icao24="weaves"),
    ],
    [
        report(600, 600, icao24="fades"),
        report(599.5, 600.5, icao24="untimely", squawk="7700", **DIVING),
        report(900, 300, icao24="lands", squawk="7700", **DIVING),
        report(
            900.001,
            300,
            icao24="overshoots",
            squawk="7600",
            baro_altitude=None,
            vertical_rate=None,
        ),
        report(1100, 399, icao24="weaves", **OUTSIDE),
        report(1499, 0, icao24=None, velocity=None, **DIVING),
    ],
    [
        report(899, 600, icao24="lands", **DIVING),
        report(1190, 310, icao24="lands", **DIVING),
        report(1200, 300, icao24="lands", on_ground=True),
        report(1200.001, 300, icao24="overshoots", on_ground=True),
        report(1000, 600, icao24="weaves"),
        report(1700, -1, icao24="untimely"),
        report(3600, 0, icao24="weaves", squawk="7500", **OUTSIDE),
        report(3600, 0, icao24="weaves", on_ground=None, **DIVING),
    ],
]

REPORT_JOBS = {
    "stream_airspace_crossings": tracking.AirspaceCrossings,
    "stream_alert_landings": tracking.AlertLandings,
    "stream_alert_notices": alerts.AlertNotices,
    "stream_emergency_sessions": alerts.DistressIncidents,
    "stream_hourly_density": live_views.LiveDensity,
    "stream_live_positions": live_views.LivePositions,
    "stream_live_stats": live_views.LiveStatistics,
    "stream_lost_contact": tracking.LostContact,
}
JOBS_ACCEPTING_LATE_REPORTS = {
    "stream_alert_notices",
    "stream_live_positions",
    "stream_live_stats",
}


def test_lost_contacts_and_closed_incidents_are_written_when_watermark_advances(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stream_job, "is_local", lambda _: False)
    source = IncrementalInput(spark, tmp_path, "flight_states")
    lost_contact_job = tracking.LostContact(f"{tmp_path}/silences")
    incidents_job = alerts.DistressIncidents(f"{tmp_path}/incidents")
    for batch in (
        [report(0, icao24="fades", squawk="7700"), report(1600)],
        [report(1615, squawk="7600")],
    ):
        source.send(lost_contact_job, batch)
        source.drain(incidents_job)
    assert collect_column(lost_contact_job.read_final(spark), "icao24") == ["fades"]
    assert collect_column(
        spark.read.parquet(incidents_job.path("table")), "icao24"
    ) == ["fades"]
    assert collect_column(incidents_job.read(spark), "squawk") == ["7600", "7700"]
    assert "RocksDB" in (tmp_path / "incidents/checkpoints/table/offsets/0").read_text()


def test_alert_is_finalized_as_soon_as_no_earlier_landing_can_arrive(spark, tmp_path):
    job = tracking.AlertLandings(f"{tmp_path}/job")
    source = IncrementalInput(spark, tmp_path, "flight_states")
    source.send(job, [report(0, 0, **DIVING), report(100, 600, on_ground=True)])
    assert job.read_final(spark).isEmpty()
    source.send(job, [report(701, 0, icao24="other", on_ground=True)])
    assert collect_tuples(job.read_final(spark), "state_id", "seconds_to_ground") == [
        (1, 100.0)
    ]
    assert collect_column(job.held(spark).read(), "icao24") == ["other"]


def test_coverage_and_box_alerts_count_each_report_once(spark, tmp_path):
    base_box = {
        "box_name": "area",
        "lat_min": 20.0,
        "lat_max": 20.0,
        "lon_min": 100.0,
        "lon_max": 105.0,
    }
    boxes = [
        base_box,
        base_box | {"descent_threshold": -9.0},
        base_box | {"lon_min": 106.0},
        base_box | {"lon_max": 1e300},
    ]
    box_alerts_job = alerts.BoxAlerts(
        f"{tmp_path}/boxes", frame(spark, "airspace_boxes", boxes)
    )
    coverage_job = live_views.LiveCoverage(f"{tmp_path}/coverage")
    source = IncrementalInput(spark, tmp_path, "flight_states")
    for batch in (
        [report(9000, **DIVING)],
        [report(0, 9900), report(0, 9900, longitude=500.0, **DIVING)],
    ):
        source.send(coverage_job, batch)
        source.drain(box_alerts_job)
    source.repeat_last_batch(coverage_job)
    source.repeat_last_batch(box_alerts_job)
    assert collect_tuples(
        coverage_job.read(spark), "positions", "last_polled_at", "aircraft_estimate"
    ) == [(2, at(9000), 1)]
    assert collect_tuples(box_alerts_job.read(spark), "state_id", "box_id") == [
        (1, 1),
        (1, 4),
        (3, 4),
    ]


# The malformed payloads are synthetic test data.
MESSAGE_BATCHES = [
    [
        message(named(0, baro_altitude=4000.0), 1),
        message("{", 1),
        message(named(600, icao24="other"), 600),
    ],
    [
        message(named(0, baro_altitude=4000.0), 600),
        message(named(600, icao24="other"), 600, message_id=3),
        message(named(100, baro_altitude=3000.0), 600),
        message(named(50, baro_altitude=3500.0), 600),
    ],
    [
        message(named(0, baro_altitude=4001.0), 600),
        message(named(110, baro_altitude=2950.0), 700),
        message(named(120, baro_altitude=2000.0, squawk="7700"), 721),
        message(named(130, baro_altitude=1000.0, **OUTSIDE), 721),
    ],
]


def test_landing_monitor_keeps_per_aircraft_state_across_batches(spark, tmp_path):
    job = tracking.LandingMonitor(str(tmp_path / "job"), landing_ceiling=3000)
    IncrementalInput(spark, tmp_path, "flight_messages").play(job, MESSAGE_BATCHES)
    assert collect_tuples(job.read(spark), "message_id", "derived_rate", "status") == [
        (1, None, None),
        (3, None, None),
        (6, -10.0, "landing"),
        (9, -5.0, None),
        (10, -95.0, "emergency"),
    ]


def test_deduplication_drops_duplicates_after_restart_and_evicts_expired_state(
    spark, tmp_path
):
    job = messages.Deduplication(str(tmp_path / "job"))
    source = IncrementalInput(spark, tmp_path, "flight_messages")
    source.play(
        job,
        [*MESSAGE_BATCHES, [message(named(9000), 9000)], [message(named(9000), 9001)]],
    )
    assert collect_column(job.read(spark), "message_id") == [1, 3, 6, 7, 8, 9, 11, 12]
    assert collect_column(spark.read.parquet(job.path("untimely")), "message_id") == [
        2,
        10,
    ]
    assert (
        spark.read.format("statestore").load(job.path("checkpoints/table")).count() == 1
    )


def test_speed_layer_and_quarantine_account_for_every_message(spark, tmp_path):
    speed_job = messages.SpeedLayer(f"{tmp_path}/speed")
    quarantine_job = messages.Quarantine(f"{tmp_path}/quarantine")
    source = IncrementalInput(spark, tmp_path, "flight_messages")
    for batch in MESSAGE_BATCHES[:2]:
        source.send(speed_job, batch)
        source.drain(quarantine_job)
    source.repeat_last_batch(speed_job)
    source.repeat_last_batch(quarantine_job)
    assert collect_column(speed_job.read(spark), "message_id") == [1, 2, 3, 3, 4, 6, 7]
    assert collect_column(quarantine_job.read_accepted(spark), "message_id") == [
        1,
        3,
        3,
        4,
        6,
        7,
    ]
    assert collect_tuples(quarantine_job.read(spark), "message_id", "reason") == [
        (2, "malformed")
    ]


def test_speed_layer_writes_to_connector_and_fails_on_write_error(spark, tmp_path):
    source = IncrementalInput(spark, tmp_path, "flight_messages")
    store = ConnectorStore("json", {"path": f"{tmp_path}/{{table}}"})
    source.send(
        messages.SpeedLayer(f"{tmp_path}/job", store=store), [message(named(**DIVING))]
    )
    assert collect_column(spark.read.json(f"{tmp_path}/flights"), "descent_alert") == [
        True
    ]
    failing_store = ConnectorStore("json", {**store.options, "compression": "unknown"})
    with pytest.raises(StreamingQueryException):
        source.send(
            messages.SpeedLayer(f"{tmp_path}/job", store=failing_store),
            [message(named())],
        )


def test_feed_ingest_completes_both_outputs_after_partial_failure(spark, tmp_path):
    def make_poll(poll_id, seconds, *states, status=200):
        body = json.dumps({"states": states})
        return {
            "poll_id": poll_id,
            "collector_id": 1,
            "fetched_at": at(seconds),
            "http_status": status,
            "body": body,
        }

    topic = FolderTopic(f"{tmp_path}/topic")
    source = IncrementalInput(spark, tmp_path, "api_polls")
    first_poll = make_poll(1, 0.5, ["short"], vector())
    (tmp_path / "not-a-folder").touch()
    with pytest.raises(StreamingQueryException, match="could not write to the lake"):
        failing_job = FeedIngest(
            f"{tmp_path}/job", topic, f"{tmp_path}/not-a-folder/lake"
        )
        source.send(
            failing_job,
            [
                first_poll,
                first_poll,
                make_poll(2, 15),
                make_poll(3, 30, vector(), status=503),
            ],
        )

    job = FeedIngest(f"{tmp_path}/job", topic, f"{tmp_path}/lake")
    source.send(job, [first_poll, make_poll(4, 45, vector())])
    assert collect_tuples(job.read(spark), "poll_id", "state_index") == [(1, 1), (4, 0)]
    assert collect_tuples(
        job.outputs(spark).receipts(), "poll_id", "source", "skipped_vectors"
    ) == [
        (1, "api", 1),
        (2, "none", 0),
        (3, "none", 0),
        (4, "api", 0),
    ]
    lake_states_df = extract_lake_states(
        Lake(spark, f"{tmp_path}/lake/*").read_everything()
    ).select("polled_at", *FEED_FIELDS)
    expected_state = CRUISING_STATE | {"callsign": "TST100"}
    assert collect_records(lake_states_df, "polled_at") == [
        expected_state | {"polled_at": at(second)} for second in (0.5, 45)
    ]


def test_lake_replay_processes_only_new_files_including_late_arrivals(spark, tmp_path):
    job = LakeReplay(f"{tmp_path}/job", FolderTopic(f"{tmp_path}/topic"))
    for new_files in ({"first": 5, "second": 6}, {"late": 5}):
        for name, day in new_files.items():
            (hour_dir := tmp_path / f"lake/feed-1/2026/01/0{day}/00").mkdir(
                parents=True, exist_ok=True
            )
            (hour_dir / f"{name}.json").write_text(
                json.dumps({"states": [vector(icao24=name)]})
            )
        job.catch_up(Lake(spark, f"{tmp_path}/lake/*"))
    payloads = collect_column(job.topic.read(spark), "payload", "message_id")
    assert [json.loads(payload)["icao24"] for payload in payloads] == [
        "first",
        "second",
        "late",
    ]
    assert sorted(path.name for path in (tmp_path / "job").iterdir()) == [
        "from-2026-01-05",
        "from-2026-01-06",
    ]


def write_poll_files(root: Path, *paths: str) -> None:
    """Write poll files with one state vector each, using the file stem as the ICAO address."""
    for path in (root / f"{path}.json" for path in paths):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps({"states": [vector(icao24=path.stem)]}))


def read_topic_addresses(spark, topic):
    return collect_column(decode(topic.read(spark)), "icao24", "message_id")


def test_lake_replay_does_not_track_poll_files_in_source_log(spark, tmp_path):
    names = [f"poll{i:03d}" for i in range(200)]
    write_poll_files(tmp_path / "lake/feed-1/2026/01/05/00", *names)
    job = LakeReplay(f"{tmp_path}/job", FolderTopic(f"{tmp_path}/topic"))
    job.catch_up(Lake(spark, f"{tmp_path}/lake/*"))
    assert read_topic_addresses(spark, job.topic) == names
    (source_log,) = tmp_path.glob("job/*/checkpoints/replay/sources/0/[0-9]*")
    assert source_log.read_text().count('"path"') == 1


def test_lake_replay_resumes_after_failure_in_hour_partition_order(spark, tmp_path):
    class FailingTopic(FolderTopic):
        def publish(self, messages, batch):
            super().publish(messages, batch)
            if batch.endswith("-1"):
                raise OSError("topic is gone")

    def run_replay(topic):
        stream_df = Lake(spark, f"{tmp_path}/lake/*").read_stream(
            files_per_batch=2, index=f"{tmp_path}/index [1]"
        )
        LakeReplay(f"{tmp_path}/job", topic).run(stream_df, AVAILABLE_NOW_TRIGGER)

    write_poll_files(
        tmp_path / "lake",
        *(f"feed-{hour % 2}/2026/01/05/0{hour}/{hour}" for hour in range(5, -1, -1)),
    )
    topic = FolderTopic(f"{tmp_path}/topic")
    with pytest.raises(StreamingQueryException, match="topic is gone"):
        run_replay(FailingTopic(topic.path))
    assert read_topic_addresses(spark, topic) == [*"0123"]
    write_poll_files(tmp_path / "lake", "feed-0/2026/01/05/00/late")
    run_replay(topic)
    assert read_topic_addresses(spark, topic) == [*"012345", "late"]


def test_lake_replay_fills_batches_regardless_of_file_listing_partitioning(
    spark, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartitionByRange
    monkeypatch.setattr(
        dataframe_cls,
        "repartitionByRange",
        lambda df, _, *cols: original_repartition(df, 20, *cols),
    )
    write_poll_files(tmp_path / "lake/feed-1/2026/01/05/00", *"abcdefg")
    Lake(spark, f"{tmp_path}/lake/*").read_stream(
        files_per_batch=3, index=f"{tmp_path}/index"
    )
    assert [
        pq.read_metadata(path).num_rows
        for path in sorted(tmp_path.glob("index/*/*.parquet"))
    ] == [3, 3, 1]


def test_lake_replay_started_without_index_resumes_without_duplicates(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake/*")
    topic = FolderTopic(f"{tmp_path}/topic")
    write_poll_files(tmp_path / "lake", "feed-1/2026/01/05/00/first")
    LakeReplay(f"{tmp_path}/job/from-2026-01-05", topic).run(
        lake.read_stream(lake.dates()), AVAILABLE_NOW_TRIGGER
    )
    write_poll_files(
        tmp_path / "lake", "feed-1/2026/01/05/00/late", "feed-1/2026/01/06/00/second"
    )
    LakeReplay(f"{tmp_path}/job", topic).catch_up(lake)
    assert read_topic_addresses(spark, topic) == ["first", "late", "second"]


def test_jobs_sharing_a_topic_publish_each_message_exactly_once_in_order(
    spark, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    source = IncrementalInput(spark, tmp_path, "api_polls")
    body = json.dumps({"states": [vector(icao24="b"), vector(icao24="a")]})
    polls = [
        {"collector_id": 1, "fetched_at": at(-15 * n), "http_status": 200, "body": body}
        for n in range(40)
    ]
    source.send(
        first_job := FeedIngest(f"{tmp_path}/first", topic, f"{tmp_path}/lake"), polls
    )
    source.repeat_last_batch(first_job)
    source.drain(FeedIngest(f"{tmp_path}/second", topic, f"{tmp_path}/other-lake"))
    for name in ("replay", "other-replay"):
        LakeReplay(f"{tmp_path}/{name}", topic).catch_up(
            Lake(spark, f"{tmp_path}/lake/*")
        )
    published = collect_records(decode(topic.read(spark)), "message_id")
    expected_order = [
        (at(second), address) for second in range(-585, 1, 15) for address in "ba"
    ]
    assert [
        (row["timestamp"], row["icao24"]) for row in published
    ] == expected_order * 4
    assert len({row["message_id"] for row in published}) == 320
    assert (
        tracking.LandingMonitor(f"{tmp_path}/watch", 3000)
        .replay(spark, [topic.read_stream(spark)])
        .count()
        == 80
    )


def generate_descent_reports(spark, num_rows, **columns):
    """Generate `num_rows` copies of a descent report, overriding `columns` with expressions based on `state_id`."""
    template_df = frame(spark, "flight_states", [report(0, **DIVING)]).drop("state_id")
    return (
        spark.range(num_rows)
        .toDF("state_id")
        .crossJoin(broadcast(template_df))
        .withColumns(columns)
    )


def test_alert_notices_throttle_a_million_arrival_times_for_one_aircraft(
    spark, tmp_path
):
    job = alerts.AlertNotices(f"{tmp_path}/job")
    source = IncrementalInput(spark, tmp_path, "flight_states")
    hot_key_df = generate_descent_reports(
        spark, 1_000_000, received_at=timestamp_millis(col("state_id") * 7)
    )
    hot_key_df.write.parquet(str(source.path), "append")
    source.drain(job)
    assert collect_tuples(job.read(spark), "notice_number", "state_id") == list(
        enumerate(range(0, 1_000_000, 42_858), 1)
    )


@pytest.mark.parametrize(
    "name", ["stream_live_positions", "stream_airspace_crossings", "landing_watch_job"]
)
def test_small_batch_does_not_rewrite_all_aircraft_state(spark, tmp_path, name):
    seed_df = generate_descent_reports(spark, 100_000, icao24=F.hex("state_id"))
    batches = [[report(second, state_id=-second)] for second in (3600, 3615)]
    if name in REPORT_JOBS:
        job = REPORT_JOBS[name](f"{tmp_path}/job")
        source = IncrementalInput(spark, tmp_path, "flight_states")
    else:
        job = tracking.LandingMonitor(f"{tmp_path}/job", 3000)
        source = IncrementalInput(spark, tmp_path, "flight_messages")
        seed_df = seed_df.select(
            "state_id", "received_at", to_payload(col("polled_at"))
        )
        seed_df = seed_df.toDF("message_id", "appended_at", "payload")
        batches = [[message(named(n))] for n in (1, 2)]
    seed_df.write.parquet(str(source.path), "append")
    stored_row_counts = []
    for batch in batches:
        source.send(job, batch)
        stored_row_counts.append(
            sum(
                pq.read_metadata(path).num_rows
                for path in (tmp_path / "job").rglob("*.parquet")
            )
        )
    assert (
        stored_row_counts[0] >= 100_000
        and stored_row_counts[1] - stored_row_counts[0] <= 3
    )


def test_upserts_are_compacted_periodically_and_survive_restart(
    spark, tmp_path, monkeypatch
):
    def open_table():
        return LatestPerAircraftTable(
            spark, str(tmp_path), "icao24 string, version int", ["version"]
        )

    monkeypatch.setattr(LatestPerAircraftTable, "FOLD_STEPS", 2)
    latest_table = open_table()
    for batch_id, (address, version) in enumerate(
        zip("abacabca", (5, 1, 3, 1, 7, 2, 0, 6))
    ):
        for _ in range(2):
            latest_table.upsert(
                spark.sql(f"SELECT '{address}' AS icao24, {version} AS version"),
                batch_id,
            )
    assert collect_tuples(open_table().read(), "icao24", "version") == [
        ("a", 7),
        ("b", 2),
        ("c", 1),
    ]
    assert (len(open_table().table.folders), len(list(tmp_path.iterdir()))) == (2, 6)


def test_converts_messages_to_and_from_kafka_records(spark):
    messages_df = spark.sql(
        "SELECT * FROM VALUES (1, 0, '{}'), (1, 1, 'é') AS sent(poll_id, state_index, payload)"
    )
    produced_df = to_kafka_records(messages_df)
    assert collect_column(produced_df, "key") == [
        '{"poll_id":1,"state_index":0}',
        '{"poll_id":1,"state_index":1}',
    ]
    consumed_df = produced_df.withColumns(
        {
            "partition": length("value"),
            "offset": lit(2**40),
            "timestamp": current_timestamp(),
            "value": col("value").cast("binary"),
        }
    )
    assert collect_tuples(from_kafka_records(consumed_df), "message_id", "payload") == [
        (2**56 + 1, "é"),
        (2**56 + 2, "{}"),
    ]
