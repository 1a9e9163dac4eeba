"""Queries that replay the stored tables through the streaming jobs and return each job's final result."""

from pyspark.sql import DataFrame, SparkSession

from flightstate.cluster import create_scratch_dir
from flightstate.settings import LANDING_CEILING
from flightstate.sources.replay import stream_in_order, stream_table
from flightstate.sources.tables import read_table
from flightstate.streaming import alerts, live_views, messages, tracking


def speed_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the serving table by parsing every message and adding airspace and rapid-descent flags.

    One row per message, including duplicates. A malformed message produces a row of nulls instead of failing the
    stream. `processed_at` is the micro-batch timestamp.
    """
    job = messages.SpeedLayer(create_scratch_dir(spark, "speed-layer"))
    return job.replay(spark, [stream_table(spark, data_dir, "flight_messages")])


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid topic messages and return them with their rejection reasons.

    The reason is the first match among 'empty', 'malformed', 'no_address', 'bad_time', 'no_position' and
    'out_of_range'. Valid messages are written to the job's 'accepted' table.
    """
    job = messages.Quarantine(create_scratch_dir(spark, "quarantine"))
    return job.replay(spark, [stream_table(spark, data_dir, "flight_messages")])


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on-time topic messages, removing retries and redeliveries.

    One row per distinct payload. Deduplication state is retained for ten minutes, so messages that took longer to
    reach the broker cannot be checked and are routed to a side table.
    """
    job = messages.Deduplication(create_scratch_dir(spark, "dedupe"))
    return job.replay(spark, stream_in_order(spark, data_dir, "flight_messages"))


def landing_watch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each aircraft's altitude changes in the airspace and label rapid descents as landing or emergency.

    One row per message that is newer than all previously received from that aircraft. The rate is derived from
    consecutive altitudes rather than the reported vertical rate.
    """
    job = tracking.LandingMonitor(
        create_scratch_dir(spark, "landing-watch"), LANDING_CEILING
    )
    return job.replay(spark, stream_in_order(spark, data_dir, "flight_messages"))


def stream_hourly_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly density incrementally, without waiting for the daily batch.

    One row per hour, including the hour in progress, with exact counts of on-time reports.
    """
    job = live_views.LiveDensity(create_scratch_dir(spark, "density"))
    return job.replay(spark, stream_in_order(spark, data_dir, "flight_states"))


def stream_live_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard statistics over a five-minute window that slides every minute.

    Windows use arrival time, so no report is dropped as late. Reports without an ICAO address count as one aircraft.
    """
    job = live_views.LiveStatistics(create_scratch_dir(spark, "statistics"))
    return job.replay(spark, stream_in_order(spark, data_dir, "flight_states"))


def stream_live_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position of each aircraft.

    Reports are ordered by poll time, so a late report never overwrites a newer position. Entries do not expire.
    """
    job = live_views.LivePositions(create_scratch_dir(spark, "positions"))
    return job.replay(spark, [stream_table(spark, data_dir, "flight_states")])


def stream_approx_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft seen in each one-degree grid cell.

    Each cell stores a 4 KB sketch instead of its full set of ICAO addresses. The position count is exact.
    """
    job = live_views.LiveCoverage(create_scratch_dir(spark, "coverage"))
    return job.replay(spark, [stream_table(spark, data_dir, "flight_states")])


def stream_box_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for all monitored areas using per-area thresholds.

    One row per report and area, so a report can raise several alerts. Areas without thresholds use the defaults.
    """
    job = alerts.BoxAlerts(
        create_scratch_dir(spark, "box-alerts"),
        read_table(spark, data_dir, "airspace_boxes"),
    )
    return job.replay(spark, [stream_table(spark, data_dir, "flight_states")])


def stream_alert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit rapid-descent notifications, throttled to one per aircraft every five minutes.

    An aircraft's first alert triggers a notification immediately. The cooldown starts at the arrival time of its
    last notification, and suppressed alerts do not extend it.
    """
    job = alerts.AlertNotices(create_scratch_dir(spark, "notices"))
    return job.replay(spark, stream_in_order(spark, data_dir, "flight_states"))


def stream_emergency_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize distress reports into incidents by aircraft and squawk code.

    An incident closes once its code has been absent for more than fifteen minutes. Open incidents are included in
    the result.
    """
    job = alerts.DistressIncidents(create_scratch_dir(spark, "incidents"))
    return job.replay(spark, stream_in_order(spark, data_dir, "flight_states"))


def stream_alert_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each alert to the landing that followed within twenty minutes, if any.

    Alerts with a null `landed_at` need investigation. Late reports are excluded.
    """
    job = tracking.AlertLandings(create_scratch_dir(spark, "alert-landings"))
    return job.replay(spark, stream_in_order(spark, data_dir, "flight_states"))


def stream_lost_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect airborne aircraft that stop reporting for more than ten minutes.

    One row for the last report before each gap. The notification is emitted without waiting for the aircraft to
    reappear and is not retracted if it does.
    """
    job = tracking.LostContact(create_scratch_dir(spark, "lost-contact"))
    return job.replay(spark, stream_in_order(spark, data_dir, "flight_states"))


def stream_airspace_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect entries into and exits from the monitored airspace in event-time order.

    A crossing is a report on the opposite side of the boundary from the aircraft's previous report. Reports may
    arrive up to ten minutes late and are sorted before comparison.
    """
    job = tracking.AirspaceCrossings(create_scratch_dir(spark, "crossings"))
    return job.replay(spark, stream_in_order(spark, data_dir, "flight_states"))
