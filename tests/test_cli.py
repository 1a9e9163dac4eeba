"""End-to-end tests for every CLI command, from argument parsing to stored output."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flightstate.cli import COMMANDS, main
from flightstate.cli.arguments import topic
from flightstate.plans import health_check, registry, summaries
from flightstate.queries import catalog
from flightstate.sources.topics import KafkaTopic
from flightstate.streaming.live_views import LivePositions
from tests.support import (
    DAY,
    make_arrow_table,
    at,
    collect_column,
    make_lake_object,
    report,
    collect_tuples,
    vector,
)

MONDAY = "2026-01-05"


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )


def test_docs_cover_every_command_and_query():
    root = Path(__file__).parent.parent
    for doc_path, names in (
        ("README.md", COMMANDS.keys() - {"query"}),
        ("docs/queries.md", catalog()),
    ):
        text = (root / doc_path).read_text(encoding="utf-8")
        assert [name for name in names if f"`{name}" not in text] == []


@pytest.mark.parametrize("name", COMMANDS)
def test_command_fails_without_required_arguments(name, capsys):
    with pytest.raises(SystemExit, match="2"):
        main([name])
    assert "required" in capsys.readouterr().err


def test_parses_connector_options_from_kafka_url():
    options = {"kafka.security.protocol": "SSL", "failOnDataLoss": "false"}
    assert topic(
        "kafka://a:1,b:2/states?kafka.security.protocol=SSL&failOnDataLoss=false"
    ) == (KafkaTopic("a:1,b:2", "states", options))


class Deployment:
    """A working directory for CLI commands. `@` in a command expands to the directory path."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def land(self, relative_path, table_name, rows):
        pq.write_to_dataset(
            make_arrow_table(table_name, rows), self.folder / relative_path
        )

    def run(self, *commands):
        for command in commands:
            main([arg.replace("@", f"{self.folder}/") for arg in command.split()])

    def read(self, relative_path):
        return self.spark.read.parquet(f"{self.folder}/{relative_path}")


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Return a deployment that has ingested one poll with two aircraft, one of them descending slowly."""
    deployment = Deployment(spark, tmp_path_factory.mktemp("site"))
    body = json.dumps(
        {
            "states": [
                vector(vertical_rate=-3.0, last_contact=1),
                vector(icao24="def456"),
            ]
        }
    )
    deployment.land(
        "polls",
        "api_polls",
        [{"collector_id": 1, "fetched_at": at(0), "http_status": 200, "body": body}],
    )
    deployment.run(
        "ingest-feed --polls @polls --topic @topic --lake-root @lake --out @ingest --drain"
    )
    return deployment


def test_poll_flows_through_speed_and_batch_layers(site):
    site.run(
        "speed-layer --topic @topic --out @speed --rate-threshold -2 --drain",
        "dashboard --serving @speed --out @panels",
        f"daily-batch --lake @lake/* --out @reports --date {MONDAY}",
    )
    assert collect_column(site.read("panels/markers"), "color") == ["blue", "red"]
    assert collect_tuples(
        site.read("reports/airlines"), "origin_country", "unique_flights"
    ) == [("Testland", 2)]

    as_of = (datetime.now(timezone.utc) + timedelta(minutes=5)).isoformat()
    for _ in range(2):
        site.run(f"topic-health --topic @topic --out @topic-health --as-of {as_of}")
    site.run(f"serving-health --serving @speed --out @serving-health --as-of {as_of}")
    for check, first_status in (
        ("topic-health", "lagging"),
        ("serving-health", "stale"),
    ):
        statuses = collect_column(site.read(f"{check}/slots"), "status", "slot_start")
        assert (statuses[0], set(statuses[1:])) == (first_status, {"silent"})
        assert (
            collect_column(site.read(f"{check}/notices"), "status", "slot_start")
            == statuses
        )


def test_reports_flow_from_topic_through_history_to_live_views(spark, site):
    box = {
        "box_name": "all",
        "lat_min": 0,
        "lat_max": 90,
        "lon_min": 0,
        "lon_max": 180,
        "descent_threshold": -1,
    }
    site.land("boxes", "airspace_boxes", [box])
    site.run(
        "store-reports --topic @topic --out @history --drain",
        "live positions --reports @history/table --out @positions --drain",
        "box-alerts --reports @history/table --boxes @boxes --out @box-alerts --drain",
    )
    assert collect_column(
        LivePositions(f"{site.folder}/positions").read(spark), "icao24"
    ) == ["abc123", "def456"]
    assert collect_tuples(site.read("box-alerts/table"), "icao24", "polled_at") == [
        ("abc123", at(0))
    ]


@pytest.mark.parametrize(
    ("command", "output", "rows"),
    [
        (
            "landing-watch --topic @topic --landing-ceiling 3000 --out @watch --drain",
            "watch/table",
            2,
        ),
        ("quarantine --topic @topic --out @checked --drain", "checked/accepted", 2),
        ("dedupe --topic @topic --out @distinct --drain", "distinct/untimely", 2),
        (
            "replay-lake --lake @lake/* --topic @new-topic --out @replay --drain",
            "new-topic",
            2,
        ),
        ("archive-topic --messages @topic --out @archive", "archive", 2),
        ("copy-topic --topic @topic --raw @raw --out @copy", "raw", 2),
        (f"list-lake --lake @lake/* --date {MONDAY} --save @listing", "listing", 1),
        (
            f"market-report --lake @lake/* --region -11 29 92 141 --out @shares --date {MONDAY}",
            "shares/market",
            4,
        ),
        (f"compact --lake @lake/* --out @compacted --date {MONDAY}", "compacted", 2),
        (
            f"backfill --lake @lake/* --out @density --first {MONDAY} --last {MONDAY}",
            "density/table",
            1,
        ),
        (
            f"repair-history --lake @lake/* --messages @topic --out @signals --date {MONDAY}",
            "signals",
            1,
        ),
        ("audit-lake --lake @lake/* --out @unreadable --save @verdicts", "verdicts", 1),
    ],
)
def test_topic_and_lake_commands_write_expected_row_counts(site, command, output, rows):
    site.run(command)
    assert site.read(output).count() == rows


def test_page_ingestion_falls_back_to_logged_api_responses(site):
    site.land(
        "pages",
        "scraped_pages",
        [{"collector_id": 1, "fetched_at": at(0), "html": "<p>Closed</p>"}],
    )
    site.run(
        "ingest-pages --pages @pages --polls @polls --topic @crawled --lake-root @crawl-lake --out @crawl"
    )
    assert site.read("crawled").count() == 2


def test_restored_lake_can_be_replayed_by_date(site):
    objects = [
        make_lake_object(
            f"old/2026/01/0{day}/00/x.json", {"states": [vector(icao24=day)]}
        )
        for day in "456"
    ]
    site.land("objects", "lake_files", objects)
    site.run(
        "restore-lake --archive @objects --lake-root @restored",
        f"replay-lake --lake @restored/* --only {MONDAY} 2026-01-06 --topic @two-days --out @replay-days --drain",
    )
    assert [
        json.loads(payload)["icao24"]
        for payload in collect_column(site.read("two-days"), "payload")
    ] == ["5", "6"]


def test_daily_commands_process_only_requested_dates(spark, tmp_path):
    site = Deployment(spark, tmp_path)
    site.land(
        "flight_states.parquet",
        "flight_states",
        [report(second, vertical_rate=-9.0) for second in (0, DAY)],
    )
    reports_arg = "--reports @flight_states.parquet"
    site.run(
        f"write-polls {reports_arg} --out @polls --date {MONDAY}",
        f"extract-region {reports_arg} --region -11 29 92 141 --out @region --date {MONDAY}",
        f"store-alerts {reports_arg} --landing-ceiling 9000 --out @alerts --date {MONDAY}",
        f"store-sketches {reports_arg} --out @sketches --date {MONDAY}",
        f"daily-loads {reports_arg} --out @loads --through {MONDAY}",
        f"train-landings {reports_arg} --model @model",
        f"score-landings {reports_arg} --model @model --save @scores",
        "query descent_alerts --data @ --save @all-alerts",
    )
    assert [
        site.read(name).count() for name in ("polls", "region", "alerts", "sketches")
    ] == [1] * 4
    assert [site.read(name).count() for name in ("scores", "all-alerts")] == [2] * 2
    assert collect_column(
        summaries.country_history(spark, f"{tmp_path}/loads/countries").read(),
        "total_positions",
    ) == [1]
    assert collect_column(
        registry.AircraftRegistry(spark, f"{tmp_path}/loads/aircraft").read(), "reports"
    ) == [1]


def test_health_check_reports_silent_slots_through_as_of_and_includes_late_requests(
    spark, tmp_path
):
    site = Deployment(spark, tmp_path)
    request = {"collector_id": 1, "http_status": 200}
    on_time_polls = [request | {"fetched_at": at(day * DAY)} for day in range(4)]
    late_polls = [request | {"poll_id": 9, "fetched_at": at(300), "http_status": 503}]
    for polls, status in ((on_time_polls, "silent"), (late_polls, "unhealthy")):
        site.land("polls", "api_polls", polls)
        site.run("health-check --polls @polls --out @health --as-of 2026-01-08T00:05")
        statuses = collect_column(
            health_check.FEED_CHECK.slots(spark, f"{tmp_path}/health"),
            "status",
            "slot_start",
        )
        assert (statuses[:2], statuses[-2:], len(statuses)) == (
            ["healthy", status],
            ["healthy", "silent"],
            3 * 288 + 2,
        )
    assert collect_column(site.read("health/notices"), "slot_start") == [at(300)]
