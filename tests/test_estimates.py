"""Tests that approximate queries stay within their error bounds and return exact values where guaranteed."""

import math
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_seconds, when

from flightstate.operators import sketches
from flightstate.queries import descents, streams, traffic
from tests.brute_force import group_by
from tests.support import collect_records, run_sql, collect_tuples


@pytest.fixture(scope="module")
def reports(either_dir):
    return collect_records(run_sql("FROM flight_states", either_dir))


@pytest.fixture(scope="module")
def positions(reports):
    return [row for row in reports if row["icao24"] is not None]


def assert_estimates(result, groups, rtol):
    assert result.keys() == groups.keys()
    for key, rows in groups.items():
        assert result[key]["positions"] == len(rows)
        assert result[key]["aircraft_estimate"] == pytest.approx(
            len({row["icao24"] for row in rows}), rel=rtol, abs=2
        )


def test_aircraft_rollup_is_within_error_bounds(spark, either_dir, positions):
    truncators = {
        "day": lambda day: day,
        "week": lambda day: day - timedelta(day.weekday()),
        "all": lambda day: None,
    }
    groups = {}
    for grain, truncate in truncators.items():
        groups |= group_by(
            positions,
            lambda row: (
                grain,
                truncate(row["polled_at"].date()),
                row["origin_country"],
            ),
        )
    result = collect_records(traffic.approx_aircraft_rollup(spark, either_dir))
    assert_estimates(
        {
            (row["grain"], row["period_start"], row["origin_country"]): row
            for row in result
        },
        groups,
        0.05,
    )


def test_live_coverage_is_within_error_bounds(spark, either_dir):
    located_rows = collect_records(run_sql("WITH {{reports}} FROM located", either_dir))
    cells = group_by(
        located_rows,
        lambda row: (math.floor(row["latitude"]), math.floor(row["longitude"])),
    )
    result = {
        (row["cell_y"], row["cell_x"]): row
        for row in collect_records(streams.stream_approx_aircraft(spark, either_dir))
    }
    assert_estimates(result, cells, 0.1)
    assert all(
        result[cell]["last_polled_at"] == max(row["polled_at"] for row in rows)
        for cell, rows in cells.items()
    )


def test_descent_quantiles_are_within_error_bounds(spark, either_dir, reports):
    descending_rows = [
        row
        for row in reports
        if (row["vertical_rate"] or 0) < 0 and row["baro_altitude"] is not None
    ]
    bands = group_by(
        descending_rows, lambda row: math.floor(row["baro_altitude"] / 1000)
    )
    result = collect_records(
        descents.approx_descent_quantiles(spark, either_dir), "band_km"
    )
    assert [row["band_km"] for row in result] == sorted(bands)
    for row in result:
        rates = [-report["vertical_rate"] for report in bands[row["band_km"]]]
        assert (row["reports"], row["max_rate"]) == (len(rates), max(rates))
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_rate"]
            assert (
                sum(rate < estimate for rate in rates) / len(rates)
                <= percentile / 100 + 0.005
            )
            assert (
                sum(rate <= estimate for rate in rates) / len(rates)
                >= percentile / 100 - 0.005
            )


def test_heavy_hitter_addresses_are_within_error_bounds(spark, either_dir, positions):
    heavy_hitters = collect_records(traffic.approx_heavy_addresses(spark, either_dir))
    result = {(row["analysis_date"], row["icao24"]): row for row in heavy_hitters}
    for day, day_rows in group_by(
        positions, lambda row: row["polled_at"].date()
    ).items():
        for icao24, aircraft_rows in group_by(
            day_rows, lambda row: row["icao24"]
        ).items():
            if heavy_hitter := result.pop((day, icao24), None):
                assert len(aircraft_rows) >= 0.005 * len(day_rows)
                assert heavy_hitter["day_reports"] == len(day_rows)
                assert heavy_hitter["reports_estimate"] == pytest.approx(
                    len(aircraft_rows), abs=0.005 * len(day_rows)
                )
            else:
                assert len(aircraft_rows) < 0.01 * len(day_rows)
    assert not result


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    """Use two days of 100,000 reports each, nearly all from distinct aircraft that appear on both days."""
    index = col("id") % 100_000
    address = (
        when(index % 100 == 0, "")
        .when(index % 250 == 1, "light")
        .otherwise(index.cast("string"))
    )
    reports_df = spark.range(200_000).select(
        address.alias("icao24"),
        timestamp_seconds(floor(col("id") / 100_000) * 86_400).alias("polled_at"),
        lit("Testland").alias("origin_country"),
    )
    heavy_hitters = collect_tuples(
        sketches.find_heavy_hitter_addresses(reports_df), "icao24", "reports_estimate"
    )
    assert heavy_hitters == [("", pytest.approx(1000, abs=500))] * 2
    estimates = collect_tuples(
        sketches.roll_up_sketches(sketches.build_daily_sketches(reports_df)),
        "grain",
        "aircraft_estimate",
    )
    assert estimates == [
        (grain, pytest.approx(98_602, rel=0.05))
        for grain in ("all", "day", "day", "week")
    ]
