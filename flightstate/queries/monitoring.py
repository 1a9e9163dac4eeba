"""Health checks for the feed, topic and serving table, and data quality queries over the state reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from flightstate.cluster import create_scratch_dir
from flightstate.functions.clock import get_max_timestamp
from flightstate.operators import health, quality, tracks
from flightstate.plans import health_check
from flightstate.settings import SOUTHEAST_ASIA, BoundingBox
from flightstate.sources.replay import stream_table
from flightstate.sources.tables import read_reports, read_table
from flightstate.streaming.health import HealthMonitor

# When `as_of` is omitted, a check extends this far past the table's latest row, as if data had stopped arriving.
LOOKAHEAD = timedelta(minutes=15)


def _run_health_check(
    spark: SparkSession,
    data_dir: str,
    table: str,
    check: health_check.HealthCheck,
    as_of: datetime | None,
) -> DataFrame:
    monitor = HealthMonitor(
        create_scratch_dir(spark, "health"),
        check,
        lambda session, _: read_table(session, data_dir, table),
    )
    monitor.run_once(stream_table(spark, data_dir, table), as_of)
    return monitor.read(spark)


def feed_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the health check on the request log and return the feed status per five-minute window.

    A window is 'healthy' if any request returned HTTP 200, 'unhealthy' if all failed, and 'silent' if there were no
    requests. Each row includes the age of the last successful response at the end of the window.
    """
    return _run_health_check(
        spark, data_dir, "api_polls", health_check.FEED_CHECK, None
    )


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each collector's consecutive failed requests into outages.

    One row per outage, including single failures, with counts of rate-limited and timed-out requests and the time
    of the collector's next successful request.
    """
    return health.detect_outages(read_table(spark, data_dir, "api_polls"))


def topic_health(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Check the topic for lag, redeliveries and inactivity in five-minute windows.

    One row per window up to `as_of`. The status is 'silent' if there are no messages, 'garbled' if most have no
    parseable timestamp, 'lagging' if most took at least a minute from poll to broker, and 'repeating' if
    redeliveries exceed half the message count. Each of these statuses triggers a notification.
    """
    as_of = (
        as_of
        or get_max_timestamp(
            read_table(spark, data_dir, "flight_messages"), "appended_at"
        )
        + LOOKAHEAD
    )
    return _run_health_check(
        spark, data_dir, "flight_messages", health_check.TOPIC_CHECK, as_of
    )


def serving_health_job(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Check the serving table's write activity and freshness in five-minute windows.

    The history is used as a proxy for the serving table. One row per window up to `as_of`. The status is 'silent'
    if no rows were written and 'stale' if the latest poll is at least a minute old at the end of the window. Both
    statuses trigger a notification.
    """
    as_of = (
        as_of
        or get_max_timestamp(read_reports(spark, data_dir), "received_at") + LOOKAHEAD
    )
    return _run_health_check(
        spark, data_dir, "flight_states", health_check.SERVING_CHECK, as_of
    )


def collector_yield(
    spark: SparkSession, data_dir: str, region: BoundingBox = SOUTHEAST_ASIA
) -> DataFrame:
    """Measure the share of each collector's states that are new and inside `region`, to conserve API quota.

    One row per collector and day, with counts of states, distinct position fixes and in-region fixes. A low
    `useful_share` suggests using a longer poll interval or a smaller bounding box.
    """
    return health.compute_request_yield(
        read_table(spark, data_dir, "api_polls"), region
    )


def feed_gaps(
    spark: SparkSession, data_dir: str, threshold_seconds: float = health.GAP_SECONDS
) -> DataFrame:
    """Find intervals in the history with no polls.

    One row per pair of consecutive poll times more than `threshold_seconds` apart, which defaults to four poll
    intervals.
    """
    return health.detect_poll_gaps(read_reports(spark, data_dir), threshold_seconds)


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly poll-to-serving latency against the target of under one minute.

    One row per poll hour, with the exact median, p95, p99 and maximum latency, and the share of reports that met
    the target.
    """
    return health.compute_hourly_latency(read_reports(spark, data_dir))


def state_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and invalid values for every feed field by day.

    One row per day and field. ICAO addresses, squawks, coordinates and some other fields have validation rules; the
    rest are checked only for missing values.
    """
    return quality.profile_fields(read_reports(spark, data_dir))


def callsign_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw callsign variant with its normalized forms and frequency.

    Both forms trim surrounding whitespace. A blank callsign becomes an empty string in `cleaned`, as in feed
    ingestion, and null in `cleaned_or_null`, as in page ingestion.
    """
    return quality.count_callsign_variants(read_reports(spark, data_dir))


def distinct_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stale and resent reports to one row per position fix.

    A fix is keyed by ICAO address, fix time and coordinates. The feed repeats it until a new one is available, which
    inflates counts. The ID and altitude come from the fix's first report.
    """
    return quality.deduplicate_position_fixes(read_reports(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect implausible position jumps caused by glitches, false positions or shared ICAO addresses.

    A report is a jump if it lies more than 5 km plus 400 m per elapsed second from the aircraft's previous report.
    """
    return tracks.detect_position_jumps(read_reports(spark, data_dir))


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each receiver's total and exclusive coverage.

    One row per receiver, with counts of reports, reports no other receiver picked up, aircraft and active days.
    """
    return quality.compute_receiver_coverage(read_reports(spark, data_dir))
