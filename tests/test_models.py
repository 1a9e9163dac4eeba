"""Evaluate the models on held-out data or labels."""

import math
import random
from collections import Counter
from datetime import timedelta
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from flightstate.models import landing
from flightstate.models.descent_anomalies import score_descents
from flightstate.models.forecast import forecast_traffic
from flightstate.models.phases import FEATURES, cluster_flight_phases
from flightstate.models.route_shapes import cluster_routes
from flightstate.models.shared_addresses import split_shared_addresses
from flightstate.operators.traffic import to_positions
from flightstate.queries import models
from flightstate.sources.tables import read_reports
from tests.brute_force import group_by
from tests.support import (
    DAY,
    collect_column,
    collect_records,
    report,
    make_reports_df,
    run_sql,
    collect_tuples,
)


def test_landing_predictor_beats_base_rate_on_holdout_days(spark, data_dir, tmp_path):
    examples = collect_records(run_sql("{{landing_examples}}", data_dir), "state_id")
    test_examples = [row for row in examples if row["is_test"]]
    reports_df = read_reports(spark, data_dir)
    model_path = str(tmp_path / "model")
    predictions = collect_records(
        landing.train_and_test(reports_df, model_path), "state_id"
    )
    get_id_and_label = itemgetter("state_id", "landed")
    assert list(map(get_id_and_label, predictions)) == list(
        map(get_id_and_label, test_examples)
    )

    labels, probabilities = (
        np.array([row[name] for row in predictions], float)
        for name in ("landed", "probability")
    )
    base_rate = np.mean([row["landed"] for row in examples if not row["is_test"]])
    assert 0 <= probabilities.min() <= probabilities.max() <= 1
    assert np.mean((probabilities - labels) ** 2) <= 0.7 * np.mean(
        (base_rate - labels) ** 2
    )

    saved_model_scores = dict(
        collect_tuples(
            landing.score_reports(reports_df, model_path), "state_id", "probability"
        )
    )
    assert [
        saved_model_scores[row["state_id"]] for row in predictions
    ] == probabilities.tolist()


def test_landing_probability_defaults_to_half_without_training_examples(
    spark, tmp_path
):
    rows = [report(0, vertical_rate=-4.0), report(600, on_ground=True)]
    predictions_df = landing.train_and_test(
        make_reports_df(spark, rows), str(tmp_path / "model")
    )
    assert collect_tuples(predictions_df, "state_id", "landed", "probability") == [
        (1, True, 0.5)
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_naive_baselines(spark, data_root, scale):
    positions = collect_records(
        run_sql(
            "WITH {{reports}} SELECT origin_country, polled_at FROM positions",
            data_root / scale,
        )
    )
    counts = Counter(
        (row["origin_country"], row["polled_at"].date(), row["polled_at"].hour)
        for row in positions
    )
    forecast_date = max(day for _, day, _ in counts) - timedelta(days=1)
    rows = collect_records(models.density_forecast(spark, str(data_root / scale)))
    assert len(rows) == 24 * len(
        {country for country, day, _ in counts if day < forecast_date}
    )
    for row in rows:
        assert row["forecast_date"] == forecast_date and 0 <= row["forecast"] < math.inf
        assert (
            row["actual"] == counts[row["origin_country"], forecast_date, row["hour"]]
        )
        assert (
            row["previous_day"]
            == counts[
                row["origin_country"], forecast_date - timedelta(days=1), row["hour"]
            ]
        )

    def sum_squared_errors(prediction_col):
        return sum((row.get(prediction_col, 0) - row["actual"]) ** 2 for row in rows)

    assert sum_squared_errors("forecast") < sum_squared_errors("previous_day")
    assert len(positions) < 100_000 or sum_squared_errors(
        "forecast"
    ) < sum_squared_errors("nothing")


def test_forecast_learns_daily_pattern_without_leaking_target_day(spark):
    rows = [
        report(day * DAY + 3600, origin_country=None)
        for day in range(8)
        for _ in range(3)
    ]
    rows += [report(day * DAY + 7200, origin_country="") for day in range(8)]
    rows += [
        report(0, icao24=None, origin_country="No address"),
        report(8 * DAY, origin_country="Too new"),
    ]
    rows += [report(8 * DAY + 7200, origin_country="")] * 50 + [report(9 * DAY)]
    forecast_df = forecast_traffic(to_positions(make_reports_df(spark, rows)))
    assert forecast_df.count() == 2 * 24
    assert collect_tuples(
        forecast_df.filter("forecast > 0"),
        "origin_country",
        "hour",
        "actual",
        "previous_day",
        "forecast",
    ) == [
        (None, 1, 0, 3, pytest.approx(3)),
        ("", 2, 50, 1, pytest.approx(1)),
    ]


def test_forecast_is_robust_to_burst_of_duplicates(spark):
    rows = [report(hour * 3600) for hour in range(10 * 24)] + [report(DAY)] * 2000
    assert (
        max(
            collect_column(
                forecast_traffic(to_positions(make_reports_df(spark, rows))), "forecast"
            )
        )
        < 1.2
    )


def test_forecast_preserves_recurring_peak(spark):
    hourly_counts = np.random.default_rng(1).poisson(
        [[[80 if hour == 8 else 10 for hour in range(24)]] * 11] * 4
    )
    rows = [
        report(3600 * hour, origin_country=country)
        for country in "ABCD"
        for hour in range(11 * 24)
    ]
    counts_df = make_reports_df(spark, rows).withColumn(
        "positions", lit(hourly_counts.ravel().tolist())[col("state_id") - 1]
    )
    forecast = collect_records(forecast_traffic(counts_df))

    def sum_squared_errors(prediction_col):
        return sum((row[prediction_col] - row["actual"]) ** 2 for row in forecast)

    assert sum_squared_errors("forecast") < sum_squared_errors("previous_day")
    assert all(70 < row["forecast"] < 90 for row in forecast if row["hour"] == 8)


def test_flight_phase_clusters_are_compact_and_stable(spark, data_dir):
    rows = collect_records(
        run_sql("FROM flight_states WHERE NOT on_ground", data_dir), "state_id"
    )
    rows = [row for row in rows if None not in (row[name] for name in FEATURES)]
    result = collect_records(models.flight_phase_clusters(spark, data_dir), "state_id")
    assert [row["state_id"] for row in result] == [row["state_id"] for row in rows]

    phases = np.array([row["phase"] for row in result])
    points = np.array([[row[name] for name in FEATURES] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(phases) == set(range(5))
    centroids = np.array([points[phases == phase].mean(axis=0) for phase in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == phases) >= 0.95
    assert (
        squared_distances[np.arange(len(points)), phases].sum()
        <= 0.4 * (points**2).sum()
    )


def test_reports_with_identical_features_get_same_flight_phase(spark):
    assert collect_column(
        cluster_flight_phases(make_reports_df(spark, [report(0), report(15)])), "phase"
    ) == [0, 0]
    reports_df = make_reports_df(
        spark, [report(0), report(15), report(30, velocity=80.0)]
    )
    phases = collect_column(cluster_flight_phases(reports_df), "phase", "state_id")
    assert phases[0] == phases[1] != phases[2]


def test_flags_sustained_dive_but_not_isolated_spike(spark):
    rng = random.Random(6)

    def make_descent(icao24, descent_rates):
        altitude = rng.uniform(1000, 9000)
        velocity = rng.uniform(120, 220)
        return [
            report(
                15 * n,
                icao24=icao24,
                vertical_rate=-rate,
                baro_altitude=altitude,
                velocity=velocity,
            )
            for n, rate in enumerate(descent_rates)
        ]

    normal_descents = (
        make_descent(f"normal{n}", [rng.gauss(4 + n % 3, 0.5) for _ in range(9)])
        for n in range(80)
    )
    rows = [row for descent in normal_descents for row in descent]
    rows += make_descent("dive", [33.0, 35.0, 34.0, 36.0]) + make_descent(
        "spike", [4.5, 5.5, 140.0, 5.0, 4.6]
    )
    rows += make_descent("glimpse", [5.0]) + [
        row | {"callsign": None} for row in make_descent("brief", [5.0, 140.0])
    ]
    scores_df = score_descents(make_reports_df(spark, rows))
    assert scores_df.filter("anomaly_score >= 0").count() == 84
    assert collect_column(scores_df.filter("is_unusual"), "icao24") == ["dive"]


def test_detects_emergency_dives_with_squawk_codes_masked(spark, data_root):
    reports_df = read_reports(spark, str(data_root / "sf0.1"))
    dives = collect_records(
        run_sql(
            "FROM flight_states WHERE squawk = '7700' AND vertical_rate < -20",
            data_root / "sf0.1",
        )
    )
    dives_by_aircraft = group_by(dives, itemgetter("icao24"))

    def is_emergency(descent):
        dive_times = (row["polled_at"] for row in dives_by_aircraft[descent["icao24"]])
        return (
            sum(
                descent["started_at"] <= time <= descent["ended_at"]
                for time in dive_times
            )
            >= 3
        )

    scores_by_label = group_by(
        collect_records(score_descents(reports_df.withColumn("squawk", lit("1000")))),
        is_emergency,
    )
    emergency_flags, other_flags = (
        [row["is_unusual"] for row in scores_by_label[label]] for label in (True, False)
    )
    assert len(emergency_flags) > 20
    assert np.mean(emergency_flags) > 0.8
    assert np.mean(other_flags) < 0.03


def flight(icao24, start, end, offset_seconds=0, detour=0.0, steps=100, **fields):
    """Build reports along a line from `start` to `end`, deviating up to `detour` degrees north in the first third."""
    rows = []
    for step in range(steps + 1):
        progress = step / steps
        latitude, longitude = (a + (b - a) * progress for a, b in zip(start, end))
        latitude += detour * math.sin(3 * math.pi * min(progress, 1 / 3))
        rows.append(
            report(
                offset_seconds + 15 * step,
                icao24=icao24,
                latitude=latitude,
                longitude=longitude,
                **fields,
            )
        )
    return rows


def test_route_clustering_separates_routes_and_flags_outliers(spark):
    west, east = (10.0, 104.0), (10.0, 107.0)
    rows = flight("stray", west, east, detour=0.5) + flight("lone", west, (13.0, 104.0))
    for n in range(6):
        rows += flight(
            f"out{n}", west, (10.0 + n / 100, 107.0), steps=100 + 10 * n
        ) + flight(f"back{n}", east, west)
    rows[260]["latitude"] = 0.0
    flights = collect_records(cluster_routes(make_reports_df(spark, rows)))
    flights_by_route = group_by(flights, itemgetter("route_id"))
    clusters = {
        frozenset(row["icao24"] for row in members)
        for members in flights_by_route.values()
    }
    assert clusters == {
        frozenset(["stray", *(f"out{n}" for n in range(6))]),
        frozenset(f"back{n}" for n in range(6)),
        frozenset(["lone"]),
    }
    assert {
        row["icao24"]: row["verdict"] for row in flights if row["verdict"] != "usual"
    } == {
        "stray": "off_route",
        "lone": "rare_route",
    }


def test_route_clustering_keeps_all_flights_and_detects_detour_between_waypoints(
    spark, slice_rows
):
    slice_rows(100)
    west, east = (10.0, 100.0), (10.0, 109.0)
    rows = [row for n in range(4) for row in flight(f"usual{n}", west, east, steps=400)]
    rows += flight("nameless", west, east, steps=400, callsign=None)
    for step, row in enumerate(rows[-380:-371]):
        row["latitude"] += 0.05 * (4 - abs(step - 4))
    rows += flight("hop", (0.0, 0.0), (0.0, 0.01), steps=3) + [
        report(0, icao24="glimpse")
    ]
    flights_df = cluster_routes(make_reports_df(spark, rows))
    assert collect_tuples(flights_df, "icao24", "verdict") == [
        ("glimpse", "rare_route"),
        ("hop", "rare_route"),
        ("nameless", "off_route"),
        *((f"usual{n}", "usual") for n in range(4)),
    ]


def test_crossing_aircraft_without_callsigns_get_separate_tracks(spark):
    common_fields = {"callsign": None, "velocity": 222.0}
    northbound = flight(
        "shared", (-1.5, 0.0), (1.5, 0.0), true_track=0.0, **common_fields
    )
    eastbound = flight(
        "shared", (0.0, -1.51), (0.0, 1.49), true_track=90.0, **common_fields
    )
    rows = northbound + eastbound + flight("own", (5.0, 5.0), (6.0, 6.0))
    assert (
        collect_column(
            split_shared_addresses(make_reports_df(spark, rows)), "track_id", "state_id"
        )
        == [1] * 101 + [102] * 101
    )


def test_links_positions_when_either_has_valid_velocity(spark):
    """Each pair flies north on a separate meridian. The missing speeds and incorrect track angles are synthetic."""
    northbound = {"velocity": 250.0, "true_track": 0.0}
    fast = {"velocity": 1500.0, "true_track": 0.0}
    no_speed = {"velocity": None}
    wrong_track = {"velocity": 250.0, "true_track": 180.0}
    cases = [
        (250, northbound, no_speed),
        (250, northbound, wrong_track),
        (250, no_speed, northbound),
        (1500, fast, no_speed),
    ]
    rows = []
    for index, (speed, earlier_fields, later_fields) in enumerate(cases):
        common_fields = {"callsign": None, "longitude": 10.0 * index}
        rows += [report(0, latitude=0.0, **common_fields, **earlier_fields)]
        rows += [
            report(90, latitude=90 * speed / 111_195, **common_fields, **later_fields)
        ]
    rows += [
        report(900, callsign=callsign, latitude=latitude)
        for callsign, latitude in (("ONE1", 20.0), ("TWO2", 30.0))
    ]
    track_ids = collect_column(
        split_shared_addresses(make_reports_df(spark, rows)), "track_id", "state_id"
    )
    assert track_ids == [1, 1, 3, 3, 5, 5, 7, 7, 9, 10]


def test_recovers_aircraft_tracks_from_merged_addresses(spark, data_dir):
    """Assign one address to all uniquely addressed aircraft and use the original addresses as ground truth."""
    labelled_df = read_reports(spark, data_dir).filter(
        col("icao24").rlike("^[0-9a-f]{6}$") & (col("icao24") != "000001")
    )
    tracks_df = split_shared_addresses(
        labelled_df.withColumn("icao24", lit("merged"))
    ).select("state_id", "track_id")
    rows = collect_records(
        tracks_df.join(labelled_df.select("state_id", "icao24"), "state_id")
    )
    tracks = group_by(rows, lambda row: row["track_id"]).values()
    assert len(rows) == labelled_df.count()
    assert sum(
        max(Counter(row["icao24"] for row in track).values()) for track in tracks
    ) > 0.99 * len(rows)
    assert sum(len(track) for track in tracks if len(track) >= 10) > 0.95 * len(rows)
