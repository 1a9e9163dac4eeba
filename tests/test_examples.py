"""Example-based tests that check each operator's rules on a few handwritten rows."""

import json

import pytest

from flightstate.operators import approaches, descents, health, market, tracks, traffic
from flightstate.settings import SOUTHEAST_ASIA
from tests.support import (
    DAY,
    at,
    frame,
    message,
    named,
    report,
    make_reports_df,
    collect_tuples,
    vector,
)


def test_episode_ends_at_non_alert_or_gap_but_not_at_midnight(spark):
    samples = [
        (DAY - 60, -9.0, 5000.0),
        (DAY + 60, -7.0, 4000.0),
        (DAY + 75, None, 3900.0),
        (DAY + 90, -6.0, 3800.0),
    ]
    samples.append((DAY + 211, -8.0, 3000.0))
    rows = [
        report(second, vertical_rate=rate, baro_altitude=altitude)
        for second, rate, altitude in samples
    ]
    episodes_df = descents.sessionize_alerts(make_reports_df(spark, rows))
    assert collect_tuples(
        episodes_df, "first_state_id", "alerts", "altitude_lost", "max_descent_rate"
    ) == [
        (1, 2, 1000.0, 9.0),
        (4, 1, 0.0, 6.0),
        (5, 1, 0.0, 8.0),
    ]


def test_altitude_changes_do_not_skip_nulls(spark):
    samples = [(0, 1000.0), (10, None), (20, 900.0), (20, 890.0), (30, 790.0)]
    rows = [report(second, baro_altitude=altitude) for second, altitude in samples]
    changes_df = descents.with_altitude_changes(make_reports_df(spark, rows)).filter(
        "delta_altitude IS NOT NULL"
    )
    assert collect_tuples(changes_df, "state_id", "delta_altitude", "derived_rate") == [
        (4, -10.0, None),
        (5, -100.0, -10.0),
    ]


def test_legs_split_on_gaps_over_30_minutes(spark):
    rows = [
        report(0, callsign=" "),
        report(1800, latitude=21.0),
        report(3601, latitude=22.0, callsign=None),
    ]
    assert collect_tuples(
        tracks.split_flight_legs(make_reports_df(spark, rows)),
        "leg_number",
        "callsign",
        "distance_m",
    ) == [
        (1, "TST100", pytest.approx(111_194.9, abs=0.1)),
        (2, None, 0.0),
    ]


def test_detects_hold_for_circle_but_not_zigzag(spark):
    circle = [
        report(15 * step, true_track=float((300 + 45 * step) % 360))
        for step in range(9)
    ]
    zigzag = [
        report(15 * step, true_track=45.0 * (step % 2), callsign="ZIG")
        for step in range(20)
    ]
    holds_df = approaches.detect_holding_patterns(
        make_reports_df(spark, circle + zigzag)
    )
    assert collect_tuples(
        holds_df, "callsign", "ended_at", "direction", "turned_degrees"
    ) == [("TST100", at(120), "right", 360.0)]


def test_ignores_u_turn_and_detects_two_opposite_holds_with_null_callsign(spark):
    u_turn = [report(15 * step, true_track=45.0 * step) for step in range(5)]
    opposite_circles = [
        report(15 * step, true_track=45.0 * (16 - abs(step - 16)) % 360, callsign=None)
        for step in range(33)
    ]
    holds_df = approaches.detect_holding_patterns(
        make_reports_df(spark, u_turn + opposite_circles)
    )
    assert collect_tuples(holds_df, "callsign", "direction", "turned_degrees") == [
        ("", "left", 720.0),
        ("", "right", 720.0),
    ]


def flown(callsign, segments, gap):
    """Build reports along (seconds, degrees/second) segments, sampled every 15 s outside `gap` and at its endpoints."""
    turn_rates = [rate for duration, rate in segments for _ in range(duration)]
    sample_times = sorted(
        {
            second
            for second in range(0, len(turn_rates) + 1, 15)
            if not gap[0] < second < gap[1]
        }
        | set(gap)
    )
    return [
        report(second, callsign=callsign, true_track=sum(turn_rates[:second]) % 360.0)
        for second in sample_times
    ]


@pytest.mark.parametrize("sliced", [False, True])
def test_detects_single_lap_hold_with_gap_during_turn(spark, slice_rows, sliced):
    if sliced:
        slice_rows(5)
    racetrack = [(30, 0), (90, 2), (60, 0), (90, 2), (300, 0)]
    gaps = {
        "GAP61": (45, 106),
        "GAP75": (90, 165),
        "ENTRY": (0, 75),
        "EXIT": (255, 555),
        "HALF": (165, 285),
    }
    rows = [
        row for callsign, gap in gaps.items() for row in flown(callsign, racetrack, gap)
    ]
    rows += flown("ROUND", [(120, 3)], (15, 105)) + flown(
        "LEFT", [(duration, -rate) for duration, rate in racetrack], (45, 106)
    )
    holds_df = approaches.detect_holding_patterns(make_reports_df(spark, rows))
    expected = [
        ("LEFT", "left", 360.0),
        *((callsign, "right", 360.0) for callsign in [*gaps, "ROUND"]),
    ]
    assert collect_tuples(
        holds_df, "callsign", "direction", "turned_degrees"
    ) == sorted(expected)


def test_gaps_do_not_cause_false_positive_holds(spark):
    rows = flown("WEAVE", [(60, 2), (30, 0), (45, -2), (30, 0), (60, 2)], (75, 150))
    rows += flown("QUICK", [(60, 2), (75, -0.4), (60, 2)], (60, 135))
    rows += flown("STRAIGHT", [(45, 2), (120, 0), (45, 2)], (45, 165))
    rows += flown("LOST", [(135, 2), (300, 0), (45, 2)], (135, 480))
    assert approaches.detect_holding_patterns(make_reports_df(spark, rows)).isEmpty()


def test_circle_soon_after_climb_out_is_classified_as_circuit(spark):
    climbs = {"BACK": (300, 200.0), "EARLY": (299, 200.0), "HIGH": (300, 2000.0)}
    rows = []
    for callsign, (second, altitude) in climbs.items():
        rows += [
            report(
                second,
                callsign=callsign,
                true_track=0.0,
                baro_altitude=altitude,
                vertical_rate=8.0,
            )
        ]
        rows += [
            report(
                585 + 15 * n,
                callsign=callsign,
                true_track=45.0 * n % 360,
                vertical_rate=0.0,
            )
            for n in range(9)
        ]
    holds_df = approaches.detect_holding_patterns(make_reports_df(spark, rows))
    assert collect_tuples(holds_df, "callsign", "kind") == [
        ("BACK", "circuit"),
        ("EARLY", "hold"),
        ("HIGH", "hold"),
    ]


def test_counts_distinct_aircraft_per_week_and_airline(spark):
    rows = [
        report(0),
        report(DAY),
        report(DAY, icao24="other"),
        report(DAY, callsign=" oth1"),
        report(0, icao24=None),
    ]
    weekly_df = market.compute_airline_shares(
        traffic.to_positions(make_reports_df(spark, rows))
    ).filter("grain = 'week'")
    assert collect_tuples(weekly_df, "airline", "aircraft", "position_share") == [
        ("OTH", 1, 0.25),
        ("TST", 2, 0.75),
    ]


def test_topic_status_reflects_majority_of_messages_in_slot(spark):
    on_time_message = message(named(0), 1, message_id=0)
    rows = [
        on_time_message,
        on_time_message,
        message(named(0), 60),
        message(named(0), 300),
        message(None, 1000),
    ]
    rows += [message(named(1200), 1200, message_id=-1)] * 2
    slots_df = health.topic_status(
        health.topic_tallies(frame(spark, "flight_messages", rows)), as_of=at(1500)
    )
    assert collect_tuples(
        slots_df, "slot_start", "messages", "redelivered", "age_seconds", "status"
    ) == [
        (at(0), 2, 1, 240.0, "healthy"),
        (at(300), 1, 0, 300.0, "lagging"),
        (at(600), 0, 0, 600.0, "silent"),
        (at(900), 1, 0, 200.0, "garbled"),
        (at(1200), 1, 1, 300.0, "repeating"),
        (at(1500), 0, 0, 600.0, "silent"),
    ]


def test_duplicate_and_out_of_region_fixes_lower_collector_yield(spark):
    body = json.dumps(
        {"states": [vector(time_position=1), vector(time_position=1, longitude=0.0)]}
    )
    polls = [
        {"collector_id": 1, "fetched_at": at(second), "http_status": 200, "body": body}
        for second in (0, 15)
    ]
    daily_df = health.compute_request_yield(
        frame(spark, "api_polls", polls), SOUTHEAST_ASIA
    )
    assert collect_tuples(daily_df, "states", "fixes", "useful_share") == [(4, 2, 0.25)]
