"""Commands that run a streaming job until stopped or, with `--drain`, until all available input is processed."""

import time
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from flightstate.cli.arguments import (
    LIVE_VIEWS,
    ALERT_RULE_ARGS,
    CONNECTOR_ARGS,
    Commands,
    connector,
    rule,
    read_table_stream,
    table,
)
from flightstate.sources.lake import Lake
from flightstate.streaming import alerts, messages, tracking
from flightstate.streaming.ingest import FeedIngest, LakeReplay
from flightstate.streaming.job import AVAILABLE_NOW_TRIGGER, StreamJob

STREAM_ARGS = ("--out", "--every", "--drain")

commands = Commands()


def _run_stream_job(job: StreamJob, source: DataFrame, args: Namespace) -> None:
    job.run(
        source,
        (
            AVAILABLE_NOW_TRIGGER
            if args.drain
            else {"processingTime": f"{args.every} seconds"}
        ),
    )


@commands.add("ingest-feed", "--polls", "--topic", "--lake-root", *STREAM_ARGS)
def ingest_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream the feed's logged API responses to the topic and the lake."""
    _run_stream_job(
        FeedIngest(args.out, args.topic, args.lake_root),
        read_table_stream(spark, args.polls, "api_polls"),
        args,
    )


@commands.add("replay-lake", "--lake", "--topic", "--only", *STREAM_ARGS)
def replay_lake(spark: SparkSession, args: Namespace) -> None:
    """Replay states from the lake to the topic, one date at a time."""
    while True:
        LakeReplay(args.out, args.topic).catch_up(Lake(spark, args.lake), args.only)
        if args.drain:
            return
        time.sleep(args.every)


@commands.add("speed-layer", "--topic", *STREAM_ARGS, *ALERT_RULE_ARGS, *CONNECTOR_ARGS)
def speed_layer(spark: SparkSession, args: Namespace) -> None:
    """Add alert flags to flights from the topic and append them to the serving table."""
    _run_stream_job(
        messages.SpeedLayer(args.out, rule(args), connector(args)),
        args.topic.read_stream(spark),
        args,
    )


@commands.add(
    "landing-watch", "--topic", "--landing-ceiling", *STREAM_ARGS, *ALERT_RULE_ARGS
)
def landing_watch(spark: SparkSession, args: Namespace) -> None:
    """Track altitude changes on the topic and classify rapid descents."""
    _run_stream_job(
        tracking.LandingMonitor(args.out, args.landing_ceiling, rule(args)),
        args.topic.read_stream(spark),
        args,
    )


@commands.add("quarantine", "--topic", *STREAM_ARGS)
def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine invalid topic messages, separating them from valid ones."""
    _run_stream_job(messages.Quarantine(args.out), args.topic.read_stream(spark), args)


@commands.add("dedupe", "--topic", *STREAM_ARGS)
def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate retried and redelivered messages from the topic."""
    _run_stream_job(
        messages.Deduplication(args.out), args.topic.read_stream(spark), args
    )


@commands.add("store-reports", "--topic", *STREAM_ARGS)
def store_reports(spark: SparkSession, args: Namespace) -> None:
    """Write topic messages to the typed report history in the 'table' subdirectory."""
    _run_stream_job(
        messages.ReportHistory(args.out), args.topic.read_stream(spark), args
    )


@commands.add("live", "view", "--reports", *STREAM_ARGS, *ALERT_RULE_ARGS)
def live(spark: SparkSession, args: Namespace) -> None:
    """Continuously update a live view from a stream of reports."""
    _run_stream_job(
        LIVE_VIEWS[args.view](args.out, rule(args)),
        read_table_stream(spark, args.reports, "flight_states"),
        args,
    )


@commands.add("box-alerts", "--reports", "--boxes", *STREAM_ARGS)
def box_alerts(spark: SparkSession, args: Namespace) -> None:
    """Monitor a stream of reports across multiple bounding boxes, each with its own alert thresholds."""
    job = alerts.BoxAlerts(args.out, table(spark, args.boxes, "airspace_boxes"))
    _run_stream_job(job, read_table_stream(spark, args.reports, "flight_states"), args)
