"""Commands that run a batch job once. All are safe for a scheduler to retry after a failure."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from flightstate.cli.arguments import (
    ALERT_RULE_ARGS,
    CONNECTOR_ARGS,
    Commands,
    resolve_as_of_time,
    connector,
    days,
    moment,
    rule,
    read_table_stream,
    table,
)
from flightstate.functions.clock import EPOCH, is_on_dates
from flightstate.models import landing
from flightstate.operators.layers import extract_lake_signals, extract_topic_signals
from flightstate.operators.polls import build_poll_documents
from flightstate.plans import (
    archives,
    compaction,
    daily_batch,
    dashboard,
    health_check,
    registry,
    summaries,
)
from flightstate.plans.market_report import run_market_report
from flightstate.plans.signal_history import merge_into_history
from flightstate.queries import catalog
from flightstate.settings import BoundingBox
from flightstate.sinks.stores import FolderStore
from flightstate.sources.lake import Lake, restore_lake
from flightstate.streaming.health import HealthMonitor, check_serving_table
from flightstate.streaming.ingest import CrawlIngest, union_pages_and_responses
from flightstate.streaming.job import AVAILABLE_NOW_TRIGGER
from flightstate.streaming.messages import SpeedLayer, TopicArchive

commands = Commands()


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _read_reports_for_dates(spark: SparkSession, args: Namespace) -> DataFrame:
    return table(spark, args.reports, "flight_states").filter(
        is_on_dates("polled_at", days(args))
    )


@commands.add("ingest-pages", "--pages", "--polls", "--topic", "--lake-root", "--out")
def ingest_pages(spark: SparkSession, args: Namespace) -> None:
    """Ingest new polls from scraped pages, falling back to the feed's API responses."""
    source = union_pages_and_responses(
        read_table_stream(spark, args.pages, "scraped_pages"),
        read_table_stream(spark, args.polls, "api_polls"),
    )
    CrawlIngest(args.out, args.topic, args.lake_root).run(source, AVAILABLE_NOW_TRIGGER)


@commands.add("dashboard", "--serving", "--out", "--as-of")
def refresh_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's panels from the serving table."""
    as_of = moment(args)
    flights = dashboard.read_serving(
        spark, SpeedLayer(args.serving).path("table"), as_of, "message_id"
    )
    dashboard.refresh_dashboard(flights, as_of, args.out, "message_id").statistics.show(
        truncate=False
    )


@commands.add("health-check", "--polls", "--out", "--as-of")
def check_health(spark: SparkSession, args: Namespace) -> None:
    """Write the feed's status per five-minute window, with a notification for each unhealthy window."""
    monitor = HealthMonitor(
        args.out,
        health_check.FEED_CHECK,
        lambda session, _: table(session, args.polls, "api_polls"),
    )
    monitor.run_once(
        read_table_stream(spark, args.polls, "api_polls"), resolve_as_of_time(args)
    )


@commands.add("topic-health", "--topic", "--out", "--as-of")
def check_topic(spark: SparkSession, args: Namespace) -> None:
    """Write the topic's status per five-minute window, with a notification for each unhealthy window."""
    monitor = HealthMonitor(args.out, health_check.TOPIC_CHECK, args.topic.read_since)
    monitor.run_once(
        args.topic.read_stream(spark, from_start=True), resolve_as_of_time(args)
    )


@commands.add("serving-health", "--serving", "--out", "--as-of")
def check_serving(spark: SparkSession, args: Namespace) -> None:
    """Write the serving table's status per five-minute window, with a notification for each unhealthy window."""
    check_serving_table(
        spark,
        SpeedLayer(args.serving).path("table"),
        args.out,
        resolve_as_of_time(args),
    )


@commands.add("daily-batch", "--lake", "--out", "--date", *CONNECTOR_ARGS)
def run_daily_batch(spark: SparkSession, args: Namespace) -> None:
    """Compute and write the daily country summary and hourly density from the lake."""
    daily_batch.run_daily_batch(
        Lake(spark, args.lake), connector(args) or FolderStore(args.out), *days(args)
    )


@commands.add("market-report", "--lake", "--region", "--out", "--date", *CONNECTOR_ARGS)
def market_report(spark: SparkSession, args: Namespace) -> None:
    """Update a region's daily and weekly market share by airline and country from the lake for the given dates."""
    store = connector(args) or FolderStore(args.out)
    run_market_report(
        Lake(spark, args.lake), days(args), BoundingBox(*args.region), store, args.out
    )


@commands.add("list-lake", "--lake", "--date", "--save")
def list_lake(spark: SparkSession, args: Namespace) -> None:
    """List lake objects and their sizes for the given dates, without reading their contents."""
    _save_or_show(Lake(spark, args.lake).list_objects(*days(args)), args)


@commands.add("backfill", "--lake", "--out", "--first", "--last")
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the density table by merging in a date range from the lake."""
    summaries.run_backfill(Lake(spark, args.lake), args.out, args.first, args.last)


@commands.add("compact", "--lake", "--out", "--date")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact lake data for the given dates into typed Parquet files."""
    compaction.run_compaction(Lake(spark, args.lake), days(args), args.out)


@commands.add("audit-lake", "--lake", "--out", "--save")
def audit_lake(spark: SparkSession, args: Namespace) -> None:
    """Validate every file in the lake and copy unreadable files to the output directory."""
    _save_or_show(
        archives.audit_lake(Lake(spark, args.lake).read_everything(), args.out), args
    )


@commands.add("restore-lake", "--archive", "--lake-root")
def restore(spark: SparkSession, args: Namespace) -> None:
    """Restore poll files from a lake archive to their directories."""
    restore_lake(table(spark, args.archive, "lake_files"), args.lake_root)


@commands.add("repair-history", "--lake", "--messages", "--out", "--date")
def repair_history(spark: SparkSession, args: Namespace) -> None:
    """Merge the union of lake and topic signals for the given dates into the history table."""
    dates = days(args)
    messages = args.messages.read_since(spark, min(dates)).filter(
        is_on_dates("appended_at", dates)
    )
    merge_into_history(
        extract_lake_signals(Lake(spark, args.lake).read(dates)).union(
            extract_topic_signals(messages)
        ),
        args.out,
    )


@commands.add("archive-topic", "--messages", "--out")
def archive_topic(spark: SparkSession, args: Namespace) -> None:
    """Add messages to the archive of typed states."""
    archives.archive_messages(args.messages.read_since(spark, EPOCH.date()), args.out)


@commands.add("copy-topic", "--topic", "--raw", "--out")
def copy_topic(spark: SparkSession, args: Namespace) -> None:
    """Copy new topic messages, unchanged, into hourly lake partitions."""
    TopicArchive(args.out, args.raw).catch_up(spark, args.topic)


@commands.add("write-polls", "--reports", "--out", "--format", "--date")
def write_polls(spark: SparkSession, args: Namespace) -> None:
    """Write reports for the given dates as one document per poll, partitioned by hour."""
    archives.write_polls(
        build_poll_documents(_read_reports_for_dates(spark, args)),
        args.out,
        args.format,
    )


@commands.add("extract-region", "--reports", "--region", "--out", "--date")
def extract_region(spark: SparkSession, args: Namespace) -> None:
    """Write the reports within a region for the given dates."""
    archives.store_region(
        _read_reports_for_dates(spark, args), BoundingBox(*args.region), args.out
    )


@commands.add(
    "store-alerts",
    "--reports",
    "--landing-ceiling",
    "--out",
    "--date",
    *ALERT_RULE_ARGS,
)
def store_alerts(spark: SparkSession, args: Namespace) -> None:
    """Write alerts for the given dates, each classified as a landing, an emergency or a descent."""
    archives.store_alerts(
        _read_reports_for_dates(spark, args), args.landing_ceiling, args.out, rule(args)
    )


@commands.add("store-sketches", "--reports", "--out", "--date")
def store_sketches(spark: SparkSession, args: Namespace) -> None:
    """Write daily sketches for counting distinct aircraft over any date range."""
    archives.store_sketches(_read_reports_for_dates(spark, args), args.out)


@commands.add("daily-loads", "--reports", "--out", "--through")
def daily_loads(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge daily reports into the country summary, aircraft registry and callsign history."""
    reports = table(spark, args.reports, "flight_states")
    end_date = args.through or daily_batch.yesterday()
    summaries.run_country_refresh(reports, f"{args.out}/countries", end_date)
    registry.AircraftRegistry(spark, f"{args.out}/aircraft").merge_daily_loads(
        reports, end_date
    )
    registry.CallsignHistory(spark, f"{args.out}/callsigns").merge_daily_loads(
        reports, end_date
    )


@commands.add("train-landings", "--reports", "--model", "--save")
def train_landings(spark: SparkSession, args: Namespace) -> None:
    """Train the landing model, save it to a new directory, and score a holdout set of the most recent days."""
    _save_or_show(
        landing.train_and_test(table(spark, args.reports, "flight_states"), args.model),
        args,
    )


@commands.add("score-landings", "--reports", "--model", "--save")
def score_landings(spark: SparkSession, args: Namespace) -> None:
    """Predict the landing probability for each descending report using a saved model."""
    _save_or_show(
        landing.score_reports(table(spark, args.reports, "flight_states"), args.model),
        args,
    )


@commands.add("query", "name", "--data", "--save")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over the input tables."""
    _save_or_show(catalog()[args.name](spark, args.data), args)
