"""Health checks for the feed, topic and serving table: availability, data gaps and latency."""

from collections.abc import Sequence
from datetime import datetime
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    sequence,
    when,
    zeroifnull,
)

from flightstate.cluster import checkpoint
from flightstate.functions import is_true
from flightstate.functions.clock import (
    hour_start,
    timestamp_literal,
    add_seconds,
    seconds_between,
    slot,
    slot_start,
    utc_date,
)
from flightstate.functions.geo import has_coordinates, inside
from flightstate.operators.messages import decode
from flightstate.operators.polls import extract_response_states
from flightstate.primitives.bursts import aggregate_bursts
from flightstate.primitives.percentiles import cumulative_counts, percentile
from flightstate.primitives.sequences import Sequences
from flightstate.settings import POLL_SECONDS, BoundingBox

CHECK_SECONDS = 300
GAP_SECONDS = 4 * POLL_SECONDS
LATENCY_SLO_SECONDS = 60


def _deduplicate_requests(polls: DataFrame) -> DataFrame:
    """Deduplicate logged requests, dropping the body and adding a `failed` flag."""
    requests = polls.select(
        "poll_id", "collector_id", "fetched_at", "http_status"
    ).distinct()
    return requests.withColumn(
        "failed", ~col("http_status").eqNullSafe(HTTPStatus.OK.value)
    )


def _check_slot(time_col: Column | str) -> Column:
    return slot_start(slot(time_col, CHECK_SECONDS), CHECK_SECONDS).alias("slot_start")


def _age_at_slot_end(time_col: str) -> Column:
    return seconds_between(time_col, add_seconds("slot_start", CHECK_SECONDS)).alias(
        "age_seconds"
    )


def _fill_missing_slots(
    tallies: DataFrame,
    as_of: datetime | None,
    count_cols: Sequence[str],
    max_cols: Sequence[str],
) -> DataFrame:
    """Return one row per slot, from the first in `tallies` through that of `as_of` (default: the last in `tallies`).

    `count_cols` are zero-filled in missing slots. `max_cols` are replaced with their running maximum.
    """
    if as_of is not None:
        end_slot = _check_slot(timestamp_literal(as_of))
        tallies = tallies.filter(col("slot_start") <= end_slot)
        trailing_gap = tallies.agg(F.max("slot_start").alias("latest")).filter(
            col("latest") < end_slot
        )
        tallies = tallies.unionByName(
            trailing_gap.select(end_slot), allowMissingColumns=True
        )
    indexed = checkpoint(tallies.withColumn("slot", slot("slot_start", CHECK_SECONDS)))
    timeline = Sequences.of(indexed, [], ["slot"]).with_previous("slot")
    for name in max_cols:
        timeline = timeline.with_max_before(f"earlier_{name}", col(name))

    # Explode each row into its own slot and any missing slots immediately before it.
    covered = explode(sequence(coalesce(col("previous.slot") + 1, "slot"), "slot"))
    exprs = {
        name: when(col("covered") == col("slot"), col(name)) for name in tallies.columns
    }
    exprs |= {name: zeroifnull(exprs[name]) for name in count_cols}
    exprs |= {name: greatest(exprs[name], f"earlier_{name}") for name in max_cols}
    exprs["slot_start"] = slot_start("covered", CHECK_SECONDS)
    return timeline.rows.withColumn("covered", covered).select(
        *(expr.alias(name) for name, expr in exprs.items())
    )


def feed_tallies(polls: DataFrame) -> DataFrame:
    """Aggregate request metrics for each non-empty five-minute slot."""
    return (
        _deduplicate_requests(polls)
        .groupBy(_check_slot("fetched_at"))
        .agg(
            count("*").alias("polls"),
            count_if("failed").alias("failed_polls"),
            F.max(when(~col("failed"), col("fetched_at"))).alias("last_good_at"),
        )
    )


def feed_status(tallies: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Gap-fill `feed_tallies` and label each slot 'silent' (no requests), 'unhealthy' (all failed) or 'healthy'."""
    total = col("polls")
    failed = col("failed_polls")
    status = (
        when(total == 0, "silent")
        .when(total > failed, "healthy")
        .otherwise("unhealthy")
    )
    slots = _fill_missing_slots(
        tallies, as_of, ["polls", "failed_polls"], ["last_good_at"]
    )
    age = _age_at_slot_end("last_good_at")
    return slots.select(
        "slot_start", total, failed, status.alias("status"), "last_good_at", age
    )


def topic_tallies(
    messages: DataFrame, goal_seconds: float = LATENCY_SLO_SECONDS
) -> DataFrame:
    """Aggregate deduplicated messages for each non-empty five-minute slot, counting duplicates as `redelivered`.

    A message is `late` if it used the entire latency SLO just to reach the broker.
    """
    lag = seconds_between("timestamp", "appended_at")
    return (
        decode(messages, "icao24")
        .groupBy("message_id", "appended_at", "timestamp")
        .count()
        .groupBy(_check_slot("appended_at"))
        .agg(
            count("*").alias("messages"),
            F.sum(col("count") - 1).alias("redelivered"),
            count_if(lag.isNull()).alias("undated"),
            count_if(lag >= goal_seconds).alias("late"),
            F.max(lag).alias("max_lag_seconds"),
            F.max("appended_at").alias("last_message_at"),
        )
    )


def topic_status(tallies: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Gap-fill `topic_tallies` and add each slot's status and the age of the last message at slot end.

    A slot is 'silent' if it has no messages. It is 'garbled', 'lagging' or 'repeating' if its undated, late or
    redelivered count, respectively, exceeds half its message count.
    """
    total = col("messages")
    status_by_metric = {
        "undated": "garbled",
        "late": "lagging",
        "redelivered": "repeating",
    }
    status = when(total == 0, "silent")
    for metric, label in status_by_metric.items():
        status = status.when(2 * col(metric) > total, label)
    slots = _fill_missing_slots(
        tallies, as_of, ["messages", *status_by_metric], ["last_message_at"]
    )
    return slots.select(
        "*",
        _age_at_slot_end("last_message_at"),
        status.otherwise("healthy").alias("status"),
    )


def serving_tallies(rows: DataFrame) -> DataFrame:
    """Aggregate serving table rows (`polled_at`, `received_at`) for each non-empty five-minute slot."""
    return rows.groupBy(_check_slot("received_at")).agg(
        count("*").alias("rows_stored"),
        F.max("received_at").alias("last_stored_at"),
        F.max("polled_at").alias("newest_polled_at"),
    )


def serving_status(
    tallies: DataFrame,
    as_of: datetime | None = None,
    goal_seconds: float = LATENCY_SLO_SECONDS,
) -> DataFrame:
    """Gap-fill `serving_tallies` and label slots 'silent' (no rows), 'stale' (SLO missed at slot end) or 'healthy'."""
    status = when(col("rows_stored") == 0, "silent").when(
        col("age_seconds") >= goal_seconds, "stale"
    )
    slots = _fill_missing_slots(
        tallies, as_of, ["rows_stored"], ["last_stored_at", "newest_polled_at"]
    )
    return slots.select("*", _age_at_slot_end("newest_polled_at")).withColumn(
        "status", status.otherwise("healthy")
    )


def detect_outages(polls: DataFrame) -> DataFrame:
    """Group each collector's consecutive failed requests into outages, with failure causes and recovery time."""
    requests = Sequences.of(
        checkpoint(_deduplicate_requests(polls)),
        ["collector_id"],
        ["fetched_at", "poll_id"],
    )
    failed = col("failed")
    previous_failed = is_true(col("previous.failed"))
    status = col("http_status")
    outages = requests.with_previous("failed").runs(
        failed & ~previous_failed,
        # Include the first successful request after an outage to capture the recovery time.
        among=failed | previous_failed,
        first_poll_id=(F.min, when(~previous_failed, col("poll_id"))),
        started_at=(F.min, "fetched_at"),
        last_failed_at=(F.max, when(failed, col("fetched_at"))),
        failed_polls=(F.sum, failed.cast("int")),
        rate_limited=(
            F.sum,
            status.eqNullSafe(HTTPStatus.TOO_MANY_REQUESTS.value).cast("int"),
        ),
        timeouts=(F.sum, status.isNull().cast("int")),
        recovered_at=(F.max, when(~failed, col("fetched_at"))),
    )
    return outages.select(
        "first_poll_id", *outages.drop("first_poll_id", "run").columns
    )


def detect_poll_gaps(
    reports: DataFrame, threshold_seconds: float = GAP_SECONDS
) -> DataFrame:
    """Find intervals longer than the threshold in which no reports were polled."""
    timeline = Sequences.of(
        checkpoint(aggregate_bursts(reports, [], threshold_seconds)), [], ["first_at"]
    )
    return (
        timeline.with_previous("last_at")
        .rows.select(
            col("previous.last_at").alias("gap_start"), col("first_at").alias("gap_end")
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_seconds") > threshold_seconds)
    )


def compute_hourly_latency(
    reports: DataFrame, goal_seconds: float = LATENCY_SLO_SECONDS
) -> DataFrame:
    """Compute exact hourly percentiles of poll-to-arrival latency, and the share of reports within the SLO."""
    hourly = reports.withColumn("hour_start", hour_start("polled_at"))
    on_time_count = F.sum(when(col("value") < goal_seconds, col("count")).otherwise(0))
    return (
        cumulative_counts(
            hourly, ["hour_start"], seconds_between("polled_at", "received_at")
        )
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("reports"),
            *(
                percentile(percent).alias(f"p{percent}_seconds")
                for percent in (50, 95, 99)
            ),
            F.max("value").alias("max_seconds"),
            (on_time_count / F.sum("count")).alias("on_time_share"),
        )
    )


def compute_request_yield(responses: DataFrame, region: BoundingBox) -> DataFrame:
    """Compute each collector's daily request yield. The feed is rate-limited, so wasted requests are costly.

    `fixes` counts the distinct position fixes among the `states`, and `useful_share` is the number of distinct
    fixes inside the region divided by the number of states. A low share calls for a longer poll interval or a
    smaller query bounding box.
    """
    fix_key = ("icao24", "time_position", "latitude", "longitude")
    is_fix = (
        col("icao24").isNotNull() & col("time_position").isNotNull() & has_coordinates()
    )
    return (
        extract_response_states(responses.dropDuplicates(["poll_id"]), *fix_key)
        .groupBy(
            "collector_id", utc_date("fetched_at").alias("analysis_date"), *fix_key
        )
        .count()
        .groupBy("collector_id", "analysis_date")
        .agg(
            F.sum("count").alias("states"),
            count_if(is_fix).alias("fixes"),
            count_if(is_fix & inside(region)).alias("fixes_in_region"),
        )
        .withColumn("useful_share", col("fixes_in_region") / col("states"))
    )
