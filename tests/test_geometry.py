"""Tests that compare geospatial queries with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise, product
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import rand

from flightstate.operators import simplify
from flightstate.operators.airfields import cluster_ground_sites
from flightstate.operators.encounters import detect_separation_losses
from flightstate.operators.simplify import simplify_tracks
from flightstate.primitives.neighbours import (
    generate_candidate_pairs,
    find_nearby_pairs,
)
from flightstate.queries import tracks
from tests import brute_force
from tests.support import (
    assert_same_rows,
    great_circle_metres,
    collect_records,
    report,
    make_reports_df,
    run_sql,
    collect_tuples,
)

METRES_PER_DEGREE = 6_371_000 * math.pi / 180


def with_state_ids(rows):
    return [row | {"state_id": state_id} for state_id, row in enumerate(rows, 1)]


def cluster_ground_reports(ground_rows, min_reports):
    """Cluster ground reports by distance and return the reports of each site with at least `min_reports`."""
    latitude, longitude = (
        np.radians([row[name] for row in ground_rows])
        for name in ("latitude", "longitude")
    )

    def find_neighbours(index):
        sin_half_dlat = np.sin((latitude - latitude[index]) / 2)
        sin_half_dlon = np.sin((longitude - longitude[index]) / 2)
        half_chord = np.sqrt(
            sin_half_dlat**2
            + np.cos(latitude) * np.cos(latitude[index]) * sin_half_dlon**2
        )
        return np.flatnonzero(
            2 * 6_371_000 * np.arcsin(half_chord.clip(0, 1)) <= 2000
        ).tolist()

    sites = (
        [ground_rows[index] for index in members]
        for members in brute_force.connected_components(
            range(len(ground_rows)), find_neighbours
        )
    )
    return [rows for rows in sites if len(rows) >= min_reports]


def expected_sites(ground_rows, min_reports):
    return [
        {
            "site_id": min(row["state_id"] for row in rows),
            "reports": len(rows),
            "aircraft": len({row["icao24"] for row in rows} - {None}),
            **{
                f"{name[:3]}_{agg_fn.__name__}": agg_fn(row[name] for row in rows)
                for name in ("latitude", "longitude")
                for agg_fn in (min, max)
            },
        }
        for rows in cluster_ground_reports(ground_rows, min_reports)
    ]


def test_landing_sites_against_brute_force(spark, either_dir):
    ground_rows = collect_records(
        run_sql("FROM flight_states WHERE on_ground AND {{on_globe}}", either_dir)
    )
    assert_same_rows(
        tracks.landing_sites(spark, either_dir), expected_sites(ground_rows, 5)
    )


def test_airfield_traffic_against_brute_force(spark, either_dir):
    ground_rows = collect_records(
        run_sql("FROM flight_states WHERE on_ground AND {{on_globe}}", either_dir)
    )
    clusters = (
        [row["state_id"] for row in rows]
        for rows in cluster_ground_reports(ground_rows, 5)
    )
    site_by_state_id = {state_id: min(ids) for ids in clusters for state_id in ids}
    valid_reports = run_sql(
        "FROM flight_states WHERE icao24 IS NOT NULL AND on_ground IS NOT NULL",
        either_dir,
    )
    movements = defaultdict(list)
    for prev, row in pairwise(
        collect_records(valid_reports, "icao24", "polled_at", "state_id")
    ):
        is_consecutive = (
            row["icao24"] == prev["icao24"]
            and (row["polled_at"] - prev["polled_at"]).total_seconds() <= 120
        )
        site_id = site_by_state_id.get(
            row["state_id"], site_by_state_id.get(prev["state_id"])
        )
        if (
            is_consecutive
            and row["on_ground"] != prev["on_ground"]
            and site_id is not None
        ):
            movements[site_id, row["polled_at"].date()].append(row)
    expected = []
    for key, rows in movements.items():
        landings = sum(row["on_ground"] for row in rows)
        expected.append(
            (*key, len(rows) - landings, landings, len({row["icao24"] for row in rows}))
        )
    result_df = tracks.airfield_traffic(spark, either_dir)
    assert collect_tuples(result_df, *result_df.columns) == sorted(expected)


def test_site_clustering_near_distance_threshold(spark):
    rng = random.Random(4)
    coords = [
        (rng.uniform(-0.2, 0.2), (rng.uniform(179.8, 180.2) + 180) % 360 - 180)
        for _ in range(500)
    ]
    coords += [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(60)]
    # Add pairs of collinear taxiways separated by one metre less or more than the clustering distance threshold.
    for longitude, gap in ((10, 1999), (11, 2001)):
        offsets = [*range(-600, 1, 20), *range(gap + 600, gap - 1, -20)]
        coords += [
            (30 + metres / METRES_PER_DEGREE, float(longitude)) for metres in offsets
        ]
    base_rows = [
        report(0, on_ground=True, latitude=latitude, longitude=longitude)
        for latitude, longitude in coords
    ]
    ground_rows = with_state_ids(
        [row | {"icao24": rng.choice(["a", None])} for row in base_rows]
    )
    assert_same_rows(
        cluster_ground_sites(make_reports_df(spark, ground_rows), min_reports=1),
        expected_sites(ground_rows, 1),
    )


def test_corridors_against_brute_force(spark, either_dir):
    airborne_rows = collect_records(
        run_sql("FROM flight_states WHERE NOT on_ground AND {{on_globe}}", either_dir)
    )
    cell_counts = Counter(
        (math.floor(row["latitude"] * 8), math.floor(row["longitude"] * 8))
        for row in airborne_rows
    )
    dense_cells = [
        cell
        for cell, count in cell_counts.items()
        if count * len(cell_counts) >= len(airborne_rows)
    ]
    corridors = brute_force.connected_components(
        dense_cells,
        lambda cell: product(*(range(index - 1, index + 2) for index in cell)),
    )
    expected = sorted(
        (*cell, cell_counts[cell], *min(members), len(members))
        for members in corridors
        for cell in members
    )
    result_df = tracks.traffic_corridors(spark, either_dir)
    assert collect_tuples(result_df, *result_df.columns) == expected


def test_hubs_against_brute_force(spark, either_dir):
    trips = collect_records(run_sql("WITH {{trips}} FROM trips", either_dir))
    trip_counts = Counter(
        (tuple(trip["origin"]), tuple(trip["destination"])) for trip in trips
    )
    expected = [
        {
            "cell_lat": cell[0],
            "cell_lon": cell[1],
            "departures": sum(
                count for (origin, _), count in trip_counts.items() if origin == cell
            ),
            "arrivals": sum(
                count
                for (_, destination), count in trip_counts.items()
                if destination == cell
            ),
            "score": score,
        }
        for cell, score in brute_force.page_rank(trip_counts, 20).items()
    ]
    assert_same_rows(tracks.hub_rank(spark, either_dir), expected)


def expected_points(rows):
    rows = sorted(rows, key=lambda row: (row["polled_at"], row["state_id"]))
    retained_points = []
    rows_by_track = brute_force.group_by(
        rows, lambda row: (row["icao24"], row["callsign"], row["polled_at"].date())
    )
    for track in rows_by_track.values():
        indexes = brute_force.douglas_peucker(
            [(row["longitude"], row["latitude"]) for row in track], 1 / 128
        )
        retained_points += [
            (track[index]["state_id"], point_number)
            for point_number, index in enumerate(indexes, 1)
        ]
    return sorted(retained_points)


def test_simplified_tracks_against_brute_force(spark, either_dir, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    located_rows = collect_records(run_sql("WITH {{reports}} FROM located", either_dir))
    assert collect_tuples(
        tracks.track_simplify(spark, either_dir), "state_id", "point_number"
    ) == expected_points(located_rows)


def test_oversized_track_simplification_against_brute_force(spark):
    shapes = {
        "ring": [
            (math.cos(n * math.pi / 60), math.sin(n * math.pi / 60))
            for n in [*range(120), 0]
        ],
        "straight": [(n / 100, 0.001 * (n % 2)) for n in range(90)],
        "ties": [(n / 8, float(20 < n < 50)) for n in range(70)],
        "parked": [(1.0, 1.0)] * 60,
        None: [(2.0, 2.0)],
    }
    rows = with_state_ids(
        [
            report(index // 2, callsign=callsign, longitude=x, latitude=y)
            for callsign, points in shapes.items()
            for index, (x, y) in enumerate(points)
        ]
    )
    simplified_df = simplify_tracks(make_reports_df(spark, rows), points_per_piece=10)
    assert collect_tuples(simplified_df, "state_id", "point_number") == expected_points(
        rows
    )


def test_tracks_with_unbalanced_splits_simplify_in_few_passes(spark, monkeypatch):
    shapes = {
        "cycling": [(math.cos(n % 7 * 0.9), math.sin(n % 7 * 0.9)) for n in range(500)],
        "narrowing": [(n / 1000, (-1) ** n * (1 - n / 600)) for n in range(500)],
        "widening": [(n / 1000, (-1) ** n * n / 600) for n in range(500)],
    }
    points = [
        (n, name, x, y) for name in shapes for n, (x, y) in enumerate(shapes[name])
    ]
    rows = [
        report(n, callsign=name, longitude=x, latitude=y) for n, name, x, y in points
    ]
    monkeypatch.setattr(
        simplify, "_split_at_ends", split_spy := Mock(wraps=simplify._split_at_ends)
    )
    simplified_df = simplify_tracks(make_reports_df(spark, rows), points_per_piece=50)
    assert collect_tuples(simplified_df, "state_id", "point_number") == expected_points(
        with_state_ids(rows)
    )
    assert split_spy.call_count <= 5


def test_candidate_pair_overhead_is_bounded_in_dense_traffic(spark):
    points_df = spark.range(20_000).select(
        *((rand(seed) * 40).alias(axis) for seed, axis in enumerate("xy"))
    )
    search_args = points_df, points_df, None, {"x": 1.0, "y": 1.0}
    assert (
        generate_candidate_pairs(*search_args).count()
        < 4.5 * find_nearby_pairs(*search_args).count()
    )


@pytest.mark.parametrize("centre", [(0, 180), (89.9, 0)])
def test_detects_separation_losses_near_antimeridian_and_pole(spark, centre):
    rng = random.Random(5)
    max_lon_offset = 0.15 if centre[0] == 0 else 180
    rows = [
        report(
            rng.choice([0, 15]),
            icao24=rng.choice("abcdefghijklmnop"),
            latitude=centre[0] + rng.uniform(-0.1, 0.1),
            longitude=(centre[1] + rng.uniform(-max_lon_offset, max_lon_offset) + 180)
            % 360
            - 180,
            baro_altitude=float(rng.randrange(500, 1500, 100)),
        )
        for _ in range(120)
    ]
    colocated_rows = [
        row | {"icao24": address} for row in rows[10:30] for address in "ayz"
    ]
    rows = with_state_ids(colocated_rows + rows + rows[:20])
    airborne_rows = [row for row in rows if row["baro_altitude"] > 500]
    expected = []
    for current in airborne_rows:
        neighbours = [
            (great_circle_metres(current, other), other["state_id"], other["icao24"])
            for other in airborne_rows
            if other["polled_at"] == current["polled_at"]
            and other["icao24"] != current["icao24"]
            if abs(other["baro_altitude"] - current["baro_altitude"]) < 300
            and great_circle_metres(current, other) < 9260
        ]
        if neighbours:
            nearest = dict(
                zip(
                    ("distance_m", "nearest_state_id", "nearest_icao24"),
                    min(neighbours),
                )
            )
            counts = {"close_aircraft": len({icao24 for *_, icao24 in neighbours})}
            expected.append(
                {name: current[name] for name in ("state_id", "icao24", "polled_at")}
                | counts
                | nearest
            )
    assert len(expected) > 50
    assert_same_rows(detect_separation_losses(make_reports_df(spark, rows)), expected)
