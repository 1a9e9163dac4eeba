"""Shared CLI arguments and helpers that build settings, DataFrames and stores from them."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from typing import NamedTuple
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from flightstate.operators.health import CHECK_SECONDS
from flightstate.plans.daily_batch import yesterday
from flightstate.queries import catalog
from flightstate.schemas import TABLE_SCHEMAS
from flightstate.settings import DEFAULT_RULE, TRIGGER_SECONDS, AlertRule, BoundingBox
from flightstate.sinks.stores import ConnectorStore
from flightstate.sources.topics import FolderTopic, KafkaTopic, Topic
from flightstate.streaming import alerts, live_views, tracking
from flightstate.streaming.job import StreamJob

# Maps each view name to a factory that builds its job from an output directory and an alert rule.
LIVE_VIEWS: dict[str, Callable[[str, AlertRule], StreamJob]] = {
    "density": lambda output_dir, _: live_views.LiveDensity(output_dir),
    "statistics": lambda output_dir, rule: live_views.LiveStatistics(
        output_dir, rule=rule
    ),
    "positions": lambda output_dir, rule: live_views.LivePositions(
        output_dir, rule.airspace
    ),
    "coverage": lambda output_dir, _: live_views.LiveCoverage(output_dir),
    "notices": lambda output_dir, rule: alerts.AlertNotices(output_dir, rule=rule),
    "incidents": lambda output_dir, _: alerts.DistressIncidents(output_dir),
    "alert-landings": lambda output_dir, rule: tracking.AlertLandings(
        output_dir, rule=rule
    ),
    "lost-contact": lambda output_dir, _: tracking.LostContact(output_dir),
    "crossings": lambda output_dir, rule: tracking.AirspaceCrossings(
        output_dir, rule.airspace
    ),
}


class Command(NamedTuple):
    """A command handler and the `ARGUMENTS` keys it accepts."""

    run: Callable[[SparkSession, Namespace], None]
    arguments: Sequence[str]


class Commands(dict[str, Command]):
    """Registry of commands, keyed by name."""

    def add(self, name: str, *arguments: str) -> Callable:
        """Return a decorator that registers a function as the handler for the named command."""

        def register(handler: Callable) -> Callable:
            self[name] = Command(handler, arguments)
            return handler

        return register


def topic(text: str) -> Topic:
    """Parse a topic from a directory path or `kafka://SERVERS/NAME[?OPTION=VALUE&...]` with connector options."""
    if not text.startswith("kafka://"):
        return FolderTopic(text)
    url = urlsplit(text)
    _, name = url.path.split("/")
    return KafkaTopic(url.netloc, name, dict(parse_qsl(url.query)))


def setting(text: str) -> tuple[str, str]:
    """Parse `NAME=VALUE` into a (name, value) pair."""
    name, value = text.split("=", 1)
    return name, value


BBOX_ARG_SPEC = {
    "type": float,
    "nargs": 4,
    "metavar": ("LAT_MIN", "LAT_MAX", "LON_MIN", "LON_MAX"),
}
ARGUMENTS = {
    "name": {
        "choices": sorted(catalog()),
        "metavar": "NAME",
        "help": "a query, as shown by 'list'",
    },
    "view": {"choices": list(LIVE_VIEWS)},
    "--data": {"required": True, "help": "folder of the input tables"},
    "--save": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
    "--out": {
        "required": True,
        "help": "the job's own folder, for its tables and its progress",
    },
    "--lake": {
        "required": True,
        "help": "a bucket of the lake, or a pattern for several",
    },
    "--lake-root": {
        "required": True,
        "help": "folder that gets one bucket per collector",
    },
    "--topic": {
        "required": True,
        "type": topic,
        "help": "kafka://SERVERS/NAME[?OPTION=VALUE&...], or a folder",
    },
    "--reports": {"required": True, "help": "Parquet folder of typed reports"},
    "--messages": {
        "required": True,
        "type": topic,
        "help": "a topic, or a Parquet folder of its messages",
    },
    "--polls": {
        "required": True,
        "help": "Parquet folder of the feed's logged answers",
    },
    "--pages": {"required": True, "help": "Parquet folder of scraped pages"},
    "--archive": {"required": True, "help": "Parquet folder of archived lake objects"},
    "--raw": {
        "required": True,
        "help": "folder of the lake that gets the topic's raw messages",
    },
    "--boxes": {"required": True, "help": "Parquet table of watched areas"},
    "--serving": {"required": True, "help": "the speed layer's folder"},
    "--model": {"required": True, "help": "folder of the landing model"},
    "--format": {"choices": ["json", "parquet"], "default": "parquet"},
    "--date": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "the days to process; by default yesterday in UTC",
    },
    "--only": {
        "type": date.fromisoformat,
        "nargs": "+",
        "metavar": "DATE",
        "help": "folder dates; by default all",
    },
    "--first": {
        "required": True,
        "type": date.fromisoformat,
        "help": "first day of the range",
    },
    "--last": {
        "required": True,
        "type": date.fromisoformat,
        "help": "last day of the range",
    },
    "--through": {
        "type": date.fromisoformat,
        "help": "last day to load; by default yesterday in UTC",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO 8601 moment, UTC without an offset; by default now",
    },
    "--region": {"required": True, "help": "edges in degrees", **BBOX_ARG_SPEC},
    "--airspace": {
        "help": "edges of the watched airspace in degrees; by default those of Vietnam",
        **BBOX_ARG_SPEC,
    },
    "--rate-threshold": {
        "type": float,
        "default": DEFAULT_RULE.rate_threshold,
        "help": "m/s, negative",
    },
    "--min-altitude": {
        "type": float,
        "default": DEFAULT_RULE.min_altitude,
        "help": "metres",
    },
    "--landing-ceiling": {
        "required": True,
        "type": float,
        "help": "metres up to which a rapid descent is a landing",
    },
    "--connector": {
        "help": "Spark data source to write to instead of the job's folder"
    },
    "--option": {
        "type": setting,
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "option of the connector",
    },
    "--every": {
        "type": int,
        "default": TRIGGER_SECONDS,
        "metavar": "SECONDS",
        "help": "time between micro-batches",
    },
    "--drain": {
        "action": "store_true",
        "help": "stop once the input that is there has been processed",
    },
}
ALERT_RULE_ARGS = ("--airspace", "--rate-threshold", "--min-altitude")
CONNECTOR_ARGS = ("--connector", "--option")


def table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Recursively read the Parquet files under a path, using the table's schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        path, recursiveFileLookup=True
    )


def read_table_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read an input table as a stream that processes each Parquet file once."""
    return spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(
        path, recursiveFileLookup=True
    )


def rule(args: Namespace) -> AlertRule:
    """Build the alert rule from the `ALERT_RULE_ARGS` arguments."""
    airspace = BoundingBox(*args.airspace) if args.airspace else DEFAULT_RULE.airspace
    return AlertRule(airspace, args.rate_threshold, args.min_altitude)


def connector(args: Namespace) -> ConnectorStore | None:
    """Build a store from the `CONNECTOR_ARGS` arguments, or return None if no connector is specified."""
    return (
        ConnectorStore(args.connector, dict(args.option or []))
        if args.connector
        else None
    )


def days(args: Namespace) -> list[date]:
    """Return the `--date` values, defaulting to yesterday."""
    return args.date or [yesterday()]


def moment(args: Namespace) -> datetime:
    """Return `--as-of`, defaulting to the current time."""
    return args.as_of or datetime.now(timezone.utc)


def resolve_as_of_time(args: Namespace) -> datetime:
    """Return `--as-of` or the last second of the latest completed window, since an open window may appear empty."""
    now = datetime.now(timezone.utc).timestamp()
    return args.as_of or datetime.fromtimestamp(
        now // CHECK_SECONDS * CHECK_SECONDS - 1, timezone.utc
    )
