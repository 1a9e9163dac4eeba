"""Detect holding patterns and go-arounds in arriving flights.

A *flight* is keyed by address and callsign, which distinguishes aircraft that share an address. A missing callsign
is treated as an empty string.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
)

from flightstate.cluster import prepare_skewed_lookup, checkpoint
from flightstate.functions import is_true, evaluate_once
from flightstate.functions.clock import add_seconds, seconds_between, slot
from flightstate.functions.descent import is_alert
from flightstate.functions.geo import has_valid_position
from flightstate.functions.text import callsign_key
from flightstate.operators.tracks import (
    is_reachable,
    metres_from,
    seconds_since_previous,
)
from flightstate.primitives.sequences import Sequences
from flightstate.settings import DEFAULT_RULE, AlertRule

FLIGHT_KEY = ("icao24", "callsign")
ORDER = ("polled_at", "state_id")

# Minimum turn rate in degrees per second, and the report interval beyond which the turn direction is ambiguous.
TURN_RATE = 0.5
TURN_STEP_SECONDS = 60
# A full circle, minus the change that can go undetected below TURN_RATE in the turn's first and last polls.
FULL_TURN_DEGREES = 345.0
# A gap may include a straight leg, so its minimum course change is only one poll interval at TURN_RATE.
GAP_TURN_DEGREES = 7.5
# Holds are flown at up to 3 degrees per second. The extra margin allows for polling jitter.
MAX_TURN_RATE = 4

# A go-around's low point must be below this altitude, and the minimum within this many seconds on either side.
LOW_POINT_CEILING_M = 1000
MANOEUVRE_SECONDS = 180
# The descent before and the climb after must exceed this rate (m/s) within this height range above the low point.
MANOEUVRE_RATE = 2
MANOEUVRE_HEIGHTS_M = (150, 3000)
# Lookback window for counting alerts, and lookahead window for finding the landing.
ALERTS_SECONDS = 600
LANDING_SECONDS = 1800


def detect_holding_patterns(
    reports: DataFrame, min_degrees: float = FULL_TURN_DEGREES, gap_seconds: int = 300
) -> DataFrame:
    """Return one row per segment in which a flight turns at least `min_degrees` in one direction.

    A segment continues across straight legs and gaps of up to `gap_seconds`, and ends when the turn direction
    reverses. Coverage is patchy, so a course change across a gap also counts if it matches the adjacent observed turns.

    `kind` is `circuit` if the flight climbed from low altitude within `gap_seconds` before the first turn, which
    indicates a return to the runway after a go-around. Otherwise it is `hold`.
    """
    turn = col("turn")
    elapsed = seconds_since_previous()
    airborne = reports.filter(
        has_valid_position() & ~col("on_ground") & col("true_track").between(0, 360)
    )
    is_climb_out = (col("vertical_rate") > MANOEUVRE_RATE) & (
        col("baro_altitude") < LOW_POINT_CEILING_M
    )
    kind = (
        when(seconds_between("climbed_at", "polled_at") <= gap_seconds, "circuit")
        .otherwise("hold")
        .alias("kind")
    )
    report = struct(
        "polled_at",
        "latitude",
        "longitude",
        col("baro_altitude").alias("altitude"),
        kind,
    )
    is_observed_turn = (elapsed <= TURN_STEP_SECONDS) & (
        F.abs(turn) >= TURN_RATE * elapsed
    )
    interval_start = col("previous.polled_at").alias("since")
    course_changes = (
        Sequences.of(
            airborne.withColumn("callsign", evaluate_once(callsign_key())),
            FLIGHT_KEY,
            ORDER,
        )
        .with_previous("polled_at", "true_track", "latitude", "longitude")
        .with_max_before("climbed_at", when(is_climb_out, col("polled_at")))
        .rows.withColumn(
            "turn",
            pmod(col("true_track") - col("previous.true_track") + 180, lit(360)) - 180,
        )
        .filter(
            (elapsed > 0)
            & (
                is_observed_turn
                | ((elapsed <= gap_seconds) & (F.abs(turn) >= GAP_TURN_DEGREES))
            )
        )
        .filter(is_reachable(metres_from("previous"), elapsed))
        .select(
            *FLIGHT_KEY,
            *ORDER,
            interval_start,
            turn,
            is_observed_turn.alias("is_seen"),
            report.alias("report"),
        )
    )
    valid_turns = _filter_turns(checkpoint(course_changes), gap_seconds)
    turns = Sequences.of(checkpoint(valid_turns), FLIGHT_KEY, ORDER).with_previous(
        "polled_at", "turn"
    )
    turn_gap = when(col("is_seen"), elapsed).otherwise(
        seconds_between("previous.polled_at", "since")
    )
    is_same_segment = is_true(
        (turn_gap <= gap_seconds) & (turn * col("previous.turn") > 0)
    )
    segments = turns.runs(
        ~is_same_segment,
        first=(F.min, "report"),
        ended_at=(F.max, "polled_at"),
        turn=(F.sum, turn),
    )
    # Round so that floating-point summation order cannot change the result at the threshold.
    total_degrees = F.round(F.abs(turn), 6)
    return segments.filter(total_degrees >= min_degrees).select(
        *FLIGHT_KEY,
        col("first.polled_at").alias("started_at"),
        "ended_at",
        "first.latitude",
        "first.longitude",
        "first.altitude",
        when(turn > 0, "right").otherwise("left").alias("direction"),
        total_degrees.alias("turned_degrees"),
        "first.kind",
    )


def _filter_turns(course_changes: DataFrame, gap_seconds: int) -> DataFrame:
    """Keep observed turns, and course changes across gaps that match the previous or next observed turn's direction.

    A course change may also be the reflex angle, flown in the opposite direction. That angle is used if the elapsed
    time allows it, and either the change is close to 180 degrees (so only adjacent turns can determine its
    direction) or the flight was turning in that direction at both ends of the gap.
    """
    turn, direction = col("turn"), signum("turn")
    observed = when(
        col("is_seen"), struct("polled_at", "since", direction.alias("side"))
    )
    with_neighbours = (
        Sequences.of(course_changes, FLIGHT_KEY, ORDER)
        .with_max_before("before", observed)
        .with_min_after("after", observed)
        .rows
    )
    prev_dir = when(
        seconds_between("before.polled_at", "since") <= gap_seconds, col("before.side")
    )
    next_dir = when(
        seconds_between("polled_at", "after.polled_at") <= gap_seconds,
        col("after.side"),
    )
    turns_at_both_ends = (col("before.polled_at") == col("since")) & (
        col("after.since") == col("polled_at")
    )
    is_half_turn = F.abs(turn) >= FULL_TURN_DEGREES - 180
    reflex_turn = turn - 360 * direction
    is_feasible = F.abs(reflex_turn) <= MAX_TURN_RATE * seconds_between(
        "since", "polled_at"
    )
    is_reflex = (
        (-direction).isin(prev_dir, next_dir)
        & is_feasible
        & (is_half_turn | (turns_at_both_ends & (prev_dir == next_dir)))
    )
    resolved_turn = when(
        col("is_seen") | direction.isin(prev_dir, next_dir), turn
    ).when(is_reflex, reflex_turn)
    return (
        with_neighbours.withColumn("turn", resolved_turn)
        .filter(turn.isNotNull())
        .drop("before", "after")
    )


def detect_go_arounds(reports: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Return the low point, alert count and landing time of each approach that ends in a climb without touchdown.

    A low point is also the flight's minimum within its time slot, so there is at most one candidate per slot.
    Each report therefore joins only to the few candidates from nearby slots, however many reports the flight has.
    """
    flight_reports = reports.filter(col("icao24").isNotNull()).withColumn(
        "callsign", evaluate_once(callsign_key())
    )
    slotted_reports = flight_reports.withColumn(
        "slot", slot("polled_at", MANOEUVRE_SECONDS)
    )
    altitude = col("baro_altitude")
    on_ground = col("on_ground")
    vertical_rate = col("vertical_rate")
    point = when(
        ~on_ground & altitude.isNotNull(),
        struct(altitude, *ORDER, "latitude", "longitude"),
    )
    window_bounds = [
        add_seconds("low.polled_at", offset)
        for offset in (-ALERTS_SECONDS, LANDING_SECONDS)
    ]
    window_slots = sequence(
        *(slot(bound, MANOEUVRE_SECONDS) for bound in window_bounds)
    )
    candidates = (
        slotted_reports.filter(on_ground | (altitude < LOW_POINT_CEILING_M))
        .groupBy(*FLIGHT_KEY, "slot")
        .agg(F.min(point).alias("low"), F.max(on_ground).alias("touched"))
        .filter(~col("touched"))
        .select(*FLIGHT_KEY, "low", explode(window_slots).alias("slot"))
    )

    time_offset = seconds_between("low.polled_at", "polled_at")
    in_window = F.abs(time_offset) <= MANOEUVRE_SECONDS
    is_above = (
        in_window
        & ~on_ground
        & (altitude - col("low.baro_altitude")).between(*MANOEUVRE_HEIGHTS_M)
    )
    candidate_stats = (
        slotted_reports.join(prepare_skewed_lookup(candidates), [*FLIGHT_KEY, "slot"])
        .groupBy(*FLIGHT_KEY, "low")
        .agg(
            count_if(in_window & (on_ground | (point < col("low")))).alias("lower"),
            count_if(
                is_above & (time_offset < 0) & (vertical_rate < -MANOEUVRE_RATE)
            ).alias("sinking"),
            count_if(
                is_above & (time_offset > 0) & (vertical_rate > MANOEUVRE_RATE)
            ).alias("climbing"),
            count_if(time_offset.between(-ALERTS_SECONDS, 0) & is_alert(rule)).alias(
                "alerts"
            ),
            F.min(
                when(
                    on_ground & time_offset.between(0, LANDING_SECONDS),
                    col("polled_at"),
                )
            ).alias("landed_at"),
        )
    )
    go_arounds = candidate_stats.filter(
        (col("lower") == 0) & (col("sinking") > 0) & (col("climbing") > 0)
    )
    low_point_cols = (
        "low.polled_at",
        "low.latitude",
        "low.longitude",
        "low.baro_altitude",
    )
    return go_arounds.select(
        "low.state_id", *FLIGHT_KEY, *low_point_cols, "alerts", "landed_at"
    )
