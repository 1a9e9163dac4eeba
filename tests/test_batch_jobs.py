"""Tests for batch job reruns, interruptions and failures. The corrupt files are synthetic."""

import json
import os
from collections import Counter
from dataclasses import dataclass
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, md5, raise_error, substring_index

from flightstate.operators import identity, layers
from flightstate.operators.documents import extract_lake_states
from flightstate.operators.lake_checks import build_inventory
from flightstate.operators.polls import build_poll_documents
from flightstate.operators.serving import flag_history
from flightstate.plans import (
    archives,
    compaction,
    daily_batch,
    health_check,
    signal_history,
    summaries,
)
from flightstate.plans.dashboard import read_serving, refresh_dashboard, store_serving
from flightstate.plans.ingest import IngestError, Ingestion, run_crawl_ingest
from flightstate.plans.market_report import run_market_report
from flightstate.plans.registry import AircraftRegistry, CallsignHistory
from flightstate.settings import SOUTHEAST_ASIA
from flightstate.sinks.stores import ConnectorStore, FolderStore
from flightstate.sinks.tables import replace_partitions
from flightstate.sources.lake import Lake, restore_lake
from flightstate.sources.topics import FolderTopic
from tests.support import (
    DAY,
    assert_same_rows,
    at,
    collect_column,
    frame,
    make_lake_object,
    message,
    named,
    collect_records,
    report,
    make_reports_df,
    collect_tuples,
    vector,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 1, day) for day in (5, 6, 7))


def list_files_recursive(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def poll(seconds: float, *icao_addresses: str) -> dict:
    return {
        "time": int(at(seconds).timestamp()),
        "states": [vector(icao24=icao24) for icao24 in icao_addresses],
    }


def write_file(root: Path, path: str, body: dict | str) -> None:
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    (root / path).write_text(
        json.dumps(body, indent=1) if isinstance(body, dict) else body
    )


@pytest.fixture
def lake(spark, tmp_path):
    """Create a lake with two days of data in two buckets. Monday's last poll lands in Tuesday's partition."""
    root = tmp_path / "lake"
    write_file(root, "a/2026/01/05/23/flights_5900.json", poll(DAY - 60, "one", "two"))
    write_file(root, "a/2026/01/05/23/flights_5915.json", '{"time": 17')
    write_file(root, "a/2026/01/05/23/flights_5930.json.tmp", poll(DAY - 30, "stray"))
    write_file(root, "b/2026/01/06/00/flights_0000.json", poll(DAY - 1, "one"))
    write_file(root, "b/2026/01/06/00/flights_0015.json", poll(DAY + 14, "one", None))
    return Lake(spark, f"{root}/*")


def test_daily_batch_overwrites_only_its_run_date(spark, lake, tmp_path):
    store = FolderStore(str(tmp_path / "out"))
    assert daily_batch.run_daily_batch(lake, store, MONDAY) == daily_batch.DailyReport(
        2, 1, 2, 1, 1
    )
    daily_batch.run_daily_batch(lake, store, TUESDAY)
    write_file(
        tmp_path / "lake", "a/2026/01/06/00/flights_0030.json", poll(DAY + 30, "three")
    )
    daily_batch.run_daily_batch(lake, store, TUESDAY)
    airlines_df = spark.read.parquet(f"{store.root}/airlines")
    assert collect_tuples(
        airlines_df, "run_date", "analysis_date", "unique_flights", "total_positions"
    ) == [
        (MONDAY, MONDAY, 2, 2),
        (TUESDAY, MONDAY, 1, 1),
        (TUESDAY, TUESDAY, 2, 2),
    ]


def test_daily_batch_without_input_files_warns_and_writes_nothing(
    lake, tmp_path, caplog
):
    assert (
        daily_batch.run_daily_batch(lake, FolderStore(str(tmp_path / "out")))
        == daily_batch.DailyReport()
    )
    assert f"no files for {daily_batch.yesterday()}" in caplog.text
    assert not (tmp_path / "out").exists()


def test_rerun_with_no_states_clears_only_that_date_partition(spark, lake, tmp_path):
    store = FolderStore(str(tmp_path / "out"))
    compacted_dir = str(tmp_path / "compacted")
    for dates in ([MONDAY, TUESDAY], [MONDAY]):
        daily_batch.run_daily_batch(lake, store, *dates)
        compaction.run_compaction(lake, dates, compacted_dir)
        write_file(
            tmp_path / "lake", "a/2026/01/05/23/flights_5900.json", poll(DAY - 60)
        )
    assert set(
        collect_column(daily_batch.read_both_reports(spark, store), "run_date")
    ) == {TUESDAY}
    compaction.run_compaction(
        Lake(spark, f"{tmp_path}/lake/a"), [TUESDAY], compacted_dir
    )
    assert collect_tuples(
        compaction.describe_compacted(spark, compacted_dir), "folder_date", "states"
    ) == [(TUESDAY, 3)]


def test_market_report_merges_out_of_order_loads_and_applies_corrections(
    lake, tmp_path
):
    def run_report(*dates):
        report_df = run_market_report(
            lake,
            dates,
            SOUTHEAST_ASIA,
            FolderStore(f"{tmp_path}/out"),
            f"{tmp_path}/job",
        )
        return collect_tuples(
            report_df.filter("operator = 'TST'"),
            "grain",
            "period_start",
            "positions",
            "aircraft",
        )

    assert run_report(TUESDAY, WEDNESDAY) == [
        ("day", MONDAY, 1, 1),
        ("day", TUESDAY, 1, 1),
        ("week", MONDAY, 2, 1),
    ]
    assert (
        run_report(MONDAY)
        == run_report(TUESDAY)
        == [("day", MONDAY, 3, 2), ("day", TUESDAY, 1, 1), ("week", MONDAY, 4, 2)]
    )
    for filename in ("flights_0000.json", "flights_0015.json"):
        write_file(tmp_path / "lake", f"b/2026/01/06/00/{filename}", poll(DAY))
    assert run_report(TUESDAY) == [("day", MONDAY, 2, 2), ("week", MONDAY, 2, 2)]


def test_lists_all_objects_for_date_without_reading_them(lake, tmp_path):
    for path in ("b/2026/01/06/.hidden", "b/2026/01/06/24/deep/empty"):
        write_file(tmp_path / "lake", path, "")
    # Create a sparse file too large for any reader to load.
    os.truncate(tmp_path / "lake/b/2026/01/06/00/flights_0000.json", 2**31)
    assert collect_tuples(
        lake.list_objects(TUESDAY).filter("size_bytes % 1024 = 0"),
        "object_path",
        "hour",
        "size_bytes",
    ) == [
        ("b/2026/01/06/.hidden", None, 0),
        ("b/2026/01/06/00/flights_0000.json", 0, 2**31),
        ("b/2026/01/06/24/deep/empty", None, 0),
    ]
    assert lake.list_objects(WEDNESDAY).isEmpty()


def test_lake_read_matches_binary_file_source_without_collecting_paths(
    spark, lake, tmp_path
):
    filenames = (
        ".draft.json",
        "_temporary/x.json",
        "_k=v/x.json",
        "x._COPYING_/x.json",
        "é [1] 50% +.json",
        "x.json.gz",
    )
    for path in (
        *(f"b/2026/01/06/00/{filename}" for filename in filenames),
        "b/stray.json",
        "stray",
        ".hidden",
    ):
        write_file(tmp_path / "lake", path, path)
    write_file(tmp_path / "lake", "b/2026/01/06/00/empty.json", "")
    write_file(tmp_path / "lake", "b/2026/01/06/00/large.json", " " * 5 * 2**20)
    # Deliberately invalid UTF-8.
    (tmp_path / "lake/b/2026/01/06/00/broken.json").write_bytes(b'{"\xff\x00')
    cases = [
        (lake.read([TUESDAY]), "*/2026/01/06", "*.json"),
        (lake.read_everything(), "*", "*"),
    ]
    for actual_df, dir_glob, file_glob in cases:
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter=file_glob
        )
        files_df = reader.load(f"{tmp_path}/lake/{dir_glob}")
        expected_df = files_df.select(
            substring_index("path", "/lake/", -1), "modificationTime", md5("content")
        )
        assert sorted(actual_df.withColumn("body", md5("body")).collect()) == sorted(
            expected_df.collect()
        )
        assert actual_df.inputFiles() == []


def test_daily_batch_raises_on_missing_lake_or_connector(spark, lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        daily_batch.run_daily_batch(
            Lake(spark, f"{tmp_path}/typo/*"),
            FolderStore(str(tmp_path / "out")),
            MONDAY,
        )
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        daily_batch.run_daily_batch(
            lake, ConnectorStore("missing-connector", {}), MONDAY
        )


def test_connector_row_ids_are_stable_across_reruns(spark, tmp_path):
    store = ConnectorStore("json", {"path": f"{tmp_path}/index-{{table}}"})
    summary_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (1, ''), (2, NULL) AS summary(day, country)"
    )
    for _ in range(2):
        store.save("airlines", summary_df, ["day", "country"])
    assert list(
        Counter(
            collect_column(spark.read.json(f"{tmp_path}/index-airlines"), "row_id")
        ).values()
    ) == [2, 2, 2]


def test_lake_supports_single_bucket_root(spark, lake, tmp_path):
    single_bucket_lake = Lake(spark, f"{tmp_path}/lake/a")
    assert (lake.dates(), single_bucket_lake.dates()) == ([MONDAY, TUESDAY], [MONDAY])
    assert collect_tuples(
        build_inventory(single_bucket_lake.read_everything()),
        "bucket",
        "hour",
        "objects",
        "json_files",
    ) == [("a", 23, 3, 2)]


def test_restore_lake_preserves_files_with_special_characters_in_paths(spark, tmp_path):
    paths = ["../2026/01/05/00/_x:y.json", "é [1]/2026/01/05/00/50% +{a}.json"]
    archive_df = frame(
        spark,
        "lake_files",
        [make_lake_object(path, '{"states":\n["é"]}') for path in paths],
    )
    restored_df = restore_lake(archive_df, str(tmp_path / "deep dir" / "lake")).read(
        [MONDAY]
    )
    assert collect_tuples(restored_df, "object_path", "body") == collect_tuples(
        archive_df, "object_path", "body"
    )
    assert list_files_recursive(tmp_path) == list_files_recursive(
        tmp_path / "deep dir" / "lake"
    )


def test_backfill_merges_out_of_order_dates_and_resumes_after_failure(
    spark, lake, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    assert summaries.run_backfill(lake, output_dir, TUESDAY, WEDNESDAY) == [TUESDAY]
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(summaries.StepMarkerStore, "add")
        summaries.run_backfill(lake, output_dir, MONDAY, WEDNESDAY)
    assert summaries.run_backfill(lake, output_dir, MONDAY, WEDNESDAY) == [MONDAY]
    assert summaries.run_backfill(lake, output_dir, MONDAY, WEDNESDAY) == []
    density_df = summaries.density_history(spark, output_dir).read()
    assert collect_tuples(
        density_df,
        "analysis_date",
        "hour",
        "flight_count",
        "unique_aircraft",
        "folder_dates",
    ) == [
        (MONDAY, 23, 3, 2, 2),
        (TUESDAY, 0, 1, 1, 1),
    ]


def test_compaction_preserves_source_files_and_other_partitions(spark, lake, tmp_path):
    source_files = list_files_recursive(tmp_path / "lake")
    output_dir = tmp_path / "out"
    assert compaction.run_compaction(lake, [MONDAY, TUESDAY], str(output_dir)) == 5
    monday_files = list_files_recursive(output_dir / f"folder_date={MONDAY}")
    assert compaction.run_compaction(lake, [TUESDAY, WEDNESDAY], str(output_dir)) == 3
    assert compaction.run_compaction(lake, [WEDNESDAY], str(output_dir)) == 0
    assert spark.read.parquet(str(output_dir)).count() == 5
    assert (
        list_files_recursive(tmp_path / "lake"),
        list_files_recursive(output_dir / f"folder_date={MONDAY}"),
    ) == (source_files, monday_files)


def test_compaction_raises_on_row_count_mismatch(lake, tmp_path, monkeypatch):
    def lossy_write(df, *args):
        replace_partitions(df.filter(col("state_index") == 0), *args)

    monkeypatch.setattr(compaction, "replace_partitions", lossy_write)
    with pytest.raises(compaction.CompactionError, match="read 2 states but wrote 1"):
        compaction.run_compaction(lake, [MONDAY], str(tmp_path / "out"))


def test_late_load_rewrites_only_affected_partitions(spark, tmp_path):
    reports_df = make_reports_df(
        spark, [report(0), report(DAY), report(60, delay=2 * DAY), report(2 * DAY)]
    )
    assert summaries.run_country_refresh(reports_df, str(tmp_path), TUESDAY) == [
        MONDAY,
        TUESDAY,
    ]
    tuesday_files = list_files_recursive(
        tmp_path / "table" / f"analysis_date={TUESDAY}"
    )
    assert summaries.run_country_refresh(reports_df, str(tmp_path)) == [WEDNESDAY]
    history = summaries.country_history(spark, str(tmp_path))
    history.apply([WEDNESDAY])
    assert (
        list_files_recursive(tmp_path / "table" / f"analysis_date={TUESDAY}")
        == tuesday_files
    )
    assert collect_tuples(
        history.read(),
        "analysis_date",
        "unique_flights",
        "total_positions",
        "late_positions",
        "loads",
    ) == [
        (MONDAY, 1, 2, 1, 2),
        (TUESDAY, 1, 1, 0, 1),
        (WEDNESDAY, 1, 1, 0, 1),
    ]


def test_registry_merge_is_idempotent_and_recovers_from_failure(spark, tmp_path):
    first_df = make_reports_df(spark, [report(100, callsign="NEW", squawk="1000")])
    late_df = make_reports_df(
        spark, [report(50, callsign="OLD"), report(150, callsign=None, squawk="")]
    )
    assert AircraftRegistry(spark, str(tmp_path)).merge(first_df, "first")
    with pytest.raises(Exception, match="executor lost"):
        AircraftRegistry(spark, str(tmp_path)).merge(
            late_df.withColumn("squawk", raise_error("executor lost")), "late"
        )

    registry = AircraftRegistry(spark, str(tmp_path))
    assert collect_tuples(registry.read(), "reports", "callsign", "squawk") == [
        (1, "NEW", "1000")
    ]
    assert registry.merge(late_df, "late")
    assert not registry.merge(late_df, "late") and not registry.merge(first_df, "first")
    assert collect_tuples(
        registry.read(), "first_seen", "reports", "callsign", "squawk"
    ) == [(at(50), 3, "NEW", "")]


def test_callsign_history_with_late_loads_matches_full_recompute(spark, tmp_path):
    loads = [
        [
            ("a", 0, "X"),
            ("a", 10, "A"),
            ("a", 20, "a "),
            ("a", 30, "A"),
            ("a", 40, "B"),
            ("b", 0, "C"),
            ("c", 35, "D"),
        ],
        [("a", 25, "Z"), ("a", 40, "A"), ("c", 25, "D"), ("d", 50, "E")],
        [("a", 25, "Z"), ("b", 60, "C"), ("b", 70, " ")],
        [("b", 5, None)],
    ]
    rows = [
        report(seconds, delay=100 + DAY * load_index, icao24=icao24, callsign=callsign)
        for load_index, load in enumerate(loads)
        for icao24, seconds, callsign in load
    ]
    reports_df = make_reports_df(spark, rows)
    history = CallsignHistory(spark, str(tmp_path))
    assert len(history.merge_daily_loads(reports_df)) == 4
    assert_same_rows(
        history.read(),
        identity.build_callsign_versions(
            identity.extract_callsign_sightings(reports_df)
        ).toArrow(),
    )


def test_signal_history_fills_lake_gaps_regardless_of_merge_order(spark, tmp_path):
    document = {
        "states": [
            vector(last_contact=1, latitude=None),
            vector(last_contact=1),
            vector(last_contact=2),
        ]
    }
    lake_signals_df = layers.extract_lake_signals(
        frame(
            spark, "lake_files", [make_lake_object("a/2026/01/05/00/x.json", document)]
        )
    )
    payloads = [
        named(last_contact=1),
        named(last_contact=DAY, latitude=1.0),
        named(last_contact=DAY, latitude=2.0),
    ]
    topic_signals_df = layers.extract_topic_signals(
        frame(spark, "flight_messages", list(map(message, payloads)))
    )
    for signals_df in (topic_signals_df, lake_signals_df, topic_signals_df):
        signal_history.merge_into_history(signals_df, str(tmp_path))
    history_df = signal_history.read_history(spark, str(tmp_path))
    assert collect_tuples(history_df, "last_contact", "found_in", "latitude") == [
        (1, "both", None),
        (2, "lake", 20.0),
        (DAY, "topic", 1.0),
    ]


def test_out_of_range_contact_times_are_kept_with_bounded_partition_count(
    spark, tmp_path
):
    contact_times = [sign * 10**power for sign in (-1, 1) for power in range(10, 18)]
    messages_df = frame(
        spark,
        "flight_messages",
        [message(named(last_contact=time)) for time in contact_times],
    )
    signal_history.merge_into_history(
        layers.extract_topic_signals(messages_df), str(tmp_path)
    )
    assert collect_column(
        signal_history.read_history(spark, str(tmp_path)), "last_contact"
    ) == sorted(contact_times)
    assert len(list(tmp_path.glob("epoch_day=*"))) == 2


def test_archive_retains_expired_topic_messages_and_deduplicates(spark, tmp_path):
    for message_ids in ([1, 2, 2], [2, 3], [2, 3]):
        messages_df = frame(
            spark,
            "flight_messages",
            [message(named(), message_id=message_id) for message_id in message_ids],
        )
        archive_df = archives.archive_messages(messages_df, str(tmp_path))
    assert collect_tuples(archive_df, "message_id", "appended_on") == [
        (1, MONDAY),
        (2, MONDAY),
        (3, MONDAY),
    ]


def test_region_extract_overwrites_only_partitions_with_new_rows(spark, tmp_path):
    archives.store_region(
        make_reports_df(spark, [report(0), report(DAY)]), SOUTHEAST_ASIA, str(tmp_path)
    )
    rerun_df = make_reports_df(
        spark,
        [report(DAY, state_id=7), report(DAY, latitude=30.0), report(0, latitude=None)],
    )
    stored_df = archives.store_region(rerun_df, SOUTHEAST_ASIA, str(tmp_path))
    assert collect_tuples(stored_df, "state_id", "analysis_date") == [
        (1, MONDAY),
        (7, TUESDAY),
    ]


def test_audit_quarantines_unreadable_files(spark, lake, tmp_path):
    archives.audit_lake(lake.read_everything(), str(tmp_path / "quarantine"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert collect_tuples(quarantined_df, "object_path", "body") == [
        ("a/2026/01/05/23/flights_5915.json", '{"time": 17')
    ]


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_large_poll_is_written_as_one_document_with_sorted_states(
    spark, tmp_path, file_format
):
    large_poll_df = make_reports_df(
        spark, [report(0, time_position=-n, state_id=-n) for n in range(60_000)]
    )
    archives.write_polls(
        build_poll_documents(large_poll_df), str(tmp_path), file_format
    )
    stored_df = archives.read_polls(spark, str(tmp_path), file_format).select(
        "states.time_position"
    )
    assert collect_column(stored_df, "time_position") == [list(range(-59_999, 1))]


def test_write_polls_preserves_nulls_and_overwrites_hourly_partitions(spark, tmp_path):
    for seconds in ([0.5, 3600], [3700]):
        archives.write_polls(
            build_poll_documents(make_reports_df(spark, list(map(report, seconds)))),
            str(tmp_path),
            "json",
        )
    assert collect_column(
        archives.read_polls(spark, str(tmp_path), "json"), "polled_at"
    ) == [at(0.5), at(3700)]
    (first_hour_file,) = tmp_path.glob("year=2026/month=1/day=5/hour=0/*.json")
    assert json.loads(first_hour_file.read_text())["states"] == [named(0.5)]


def make_feed_response(seconds, status=200, body=None, **fields):
    text = body and json.dumps(body)
    return {
        "collector_id": 7,
        "fetched_at": at(seconds),
        "http_status": status,
        "body": text,
    } | fields


def test_health_check_resumes_from_stored_state_and_notifies_once(spark, tmp_path):
    responses = [
        make_feed_response(10),
        make_feed_response(310, 503),
        make_feed_response(2 * DAY, None),
    ]
    output_dir = str(tmp_path)
    health_check.FEED_CHECK.run(frame(spark, "api_polls", responses), output_dir)
    monday_files = list_files_recursive(tmp_path / "slots" / f"day={MONDAY}")
    updated_polls_df = frame(
        spark, "api_polls", [*responses, make_feed_response(2 * DAY + 300, 429)]
    )
    assert [
        health_check.FEED_CHECK.run(updated_polls_df, output_dir, at(2 * DAY + 600))
        for _ in range(2)
    ] == [1, 0]
    slots = collect_records(
        health_check.FEED_CHECK.slots(spark, output_dir), "slot_start"
    )
    assert [row["slot_start"] for row in slots] == [
        at(seconds) for seconds in range(0, 2 * DAY + 601, 300)
    ]
    assert (slots[-1]["status"], slots[-1]["last_good_at"]) == ("silent", at(10))
    assert collect_column(
        health_check.FEED_CHECK.notices(spark, output_dir), "slot_start"
    ) == [at(300), at(2 * DAY), at(2 * DAY + 300)]
    assert list_files_recursive(tmp_path / "slots" / f"day={MONDAY}") == monday_files


def test_dashboard_shows_point_in_time_snapshot(spark, tmp_path):
    rows = [
        report(-1, 0),
        report(0, 0, icao24=None, callsign=None, baro_altitude=-0.4),
        report(239, 0, vertical_rate=-9.0, baro_altitude=1002.5),
        report(240, 0, vertical_rate=-6.0, baro_altitude=1003.5),
        report(300, 0, latitude=None, baro_altitude=None),
        report(301, 0, vertical_rate=-20.0),
    ]
    serving_df = flag_history(make_reports_df(spark, rows))
    panels = refresh_dashboard(serving_df, at(300), str(tmp_path))
    assert collect_tuples(panels.markers, "state_id", "color", "label") == [
        (2, "blue", "N/A - Alt: 0m"),
        (3, "red", "TST100   - Alt: 1002m"),
        (4, "red", "TST100   - Alt: 1004m"),
    ]
    assert collect_tuples(panels.alerts, "descent_rate", "alert_count") == [(6.0, 1)]
    assert collect_tuples(panels.statistics, *panels.statistics.columns) == [
        (at(300), 4, 2, 1003.5, 200.0, 3, 1)
    ]
    assert all(
        panel.isEmpty()
        for panel in refresh_dashboard(serving_df, at(DAY), str(tmp_path))
    )


def test_dashboard_reads_previous_day_only_when_lookback_crosses_midnight(
    spark, tmp_path
):
    store_serving(
        flag_history(make_reports_df(spark, [report(0), report(DAY), report(2 * DAY)])),
        str(tmp_path),
    )
    assert collect_column(
        read_serving(spark, str(tmp_path), at(2 * DAY + 299)), "state_id"
    ) == [2, 3]
    assert collect_column(
        read_serving(spark, str(tmp_path), at(2 * DAY + 300)), "state_id"
    ) == [3]
    assert len(read_serving(spark, str(tmp_path), at(2 * DAY + 300)).inputFiles()) == 1


@dataclass(frozen=True)
class FailingTopic(FolderTopic):
    def publish(self, messages, batch):
        raise ConnectionError("no broker")


def test_crawl_retries_failed_sink_on_rerun_without_duplicates(spark, tmp_path):
    html = (
        "<tr>"
        + "".join(
            f"<td>{cell}</td>" for cell in ("page", "", "", "", "1.5", "2.5", "3")
        )
        + "</tr>"
    )
    pages_df = frame(
        spark,
        "scraped_pages",
        [make_feed_response(0, html=html), make_feed_response(15, html=None)],
    )
    fallback_body = {"states": [vector(icao24="api"), ["short"]]}
    responses = [
        make_feed_response(1, body=poll(1, "unused")),
        make_feed_response(16, body=fallback_body),
        make_feed_response(30, 429),
    ]

    def run_crawl(topic_cls, api_responses):
        ingestion = Ingestion(
            spark,
            f"{tmp_path}/job",
            topic_cls(f"{tmp_path}/topic"),
            f"{tmp_path}/lake",
            "crawl",
        )
        return run_crawl_ingest(
            pages_df, frame(spark, "api_polls", api_responses), ingestion
        )

    with pytest.raises(IngestError, match="topic") as exc_info:
        run_crawl(FailingTopic, responses)
    assert exc_info.value.counts == Counter(
        polls=3, skipped_polls=1, skipped_vectors=1, messages=2, errors=1
    )
    assert {path.name for path in list_files_recursive(tmp_path / "lake")} == {
        "flights_0000.json",
        "flights_0016.json",
    }

    responses.append(make_feed_response(16.5, body=poll(16, "same second")))
    assert (
        run_crawl(FolderTopic, responses)["polls"],
        run_crawl(FolderTopic, responses)["polls"],
    ) == (4, 0)
    published = [
        json.loads(payload)
        for payload in collect_column(
            FolderTopic(f"{tmp_path}/topic").read(spark), "payload"
        )
    ]
    assert [state["icao24"] for state in published] == ["page", "api", "same second"]
    assert published[1] == named(
        icao24="api", timestamp="2026-01-05T00:00:16.000000+00:00"
    )
    assert collect_tuples(
        extract_lake_states(Lake(spark, f"{tmp_path}/lake/*").read([MONDAY])),
        "icao24",
        "object_path",
    ) == [
        ("api", "feed-7/2026/01/05/00/flights_0016.json"),
        ("page", "feed-7/2026/01/05/00/flights_0000.json"),
        ("same second", "feed-7/2026/01/05/00/flights_0016_4.json"),
    ]


def test_late_api_response_for_empty_poll_is_delivered_exactly_once(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    pages_df = frame(spark, "scraped_pages", [make_feed_response(DAY - 1, html="<p>")])
    ingestion = Ingestion(spark, f"{tmp_path}/job", topic, f"{tmp_path}/lake", "crawl")
    late_responses = [make_feed_response(DAY, body=poll(DAY, "a"))]
    run_counts = [
        run_crawl_ingest(pages_df, frame(spark, "api_polls", responses), ingestion)
        for responses in ([], late_responses, late_responses)
    ]
    assert [(counts["polls"], counts["messages"]) for counts in run_counts] == [
        (1, 0),
        (1, 1),
        (0, 0),
    ]
    assert (
        collect_tuples(ingestion.outcomes(), "poll_id", "source"),
        topic.read(spark).count(),
    ) == ([(1, "api")], 1)
