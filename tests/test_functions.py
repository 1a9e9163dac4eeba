from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import array, col, lit, posexplode

from flightstate.functions import clock, geo, lake_paths, text
from flightstate.operators.serving import flag_history
from flightstate.settings import AlertRule, BoundingBox
from tests.support import collect_column, collect_records, report, make_reports_df

UTC = timezone.utc


def apply(spark, column_fn, values, data_type="string", name="value"):
    df = spark.range(1).select(
        posexplode(array(*(lit(value).cast(data_type) for value in values))).alias(
            "n", name
        )
    )
    return collect_column(
        df.select("n", column_fn(col(name)).alias("result")), "result", "n"
    )


def test_parse_iso_defaults_to_utc(spark):
    noon = datetime(2026, 3, 8, 12, tzinfo=UTC)
    expected = {
        "2026-03-08T12:00:00": noon,
        "2026-03-08 12:00:00Z": noon,
        "2026-03-08T19:00:00+07:00": noon,
        "2026-03-08T08:30-0330": noon,
        "2026-03-08T12:00:00.000001+00:00": noon.replace(microsecond=1),
        "2026-03-08T02:30:00": noon.replace(hour=2, minute=30),
        "2026-03-08": noon.replace(hour=0),
    }
    expected |= dict.fromkeys(
        [
            "2026-02-30T12:00:00",
            "2026",
            "12:00:00",
            "now",
            "",
            None,
            "2026-03-08T12:00:00 CET",
        ]
    )
    assert apply(spark, clock.parse_iso, expected) == list(expected.values())


def test_datetime_functions_ignore_session_time_zone(spark):
    # The first timestamp falls in a DST gap in the session time zone, and the second predates the Unix epoch.
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 0, 120, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ]
    assert apply(spark, clock.format_iso, timestamps, "timestamp") == [
        ts.isoformat() for ts in timestamps
    ]
    assert apply(spark, clock.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert apply(spark, clock.utc_hour, timestamps, "timestamp") == [2, 23]


def test_callsign_normalization_and_airline_extraction(spark):
    raw = ["VNA12   ", "\t vna 1 ", "   ", "", None, "N123", "éab1"]
    assert apply(spark, text.clean_callsign, raw) == [
        "VNA12",
        "vna 1",
        "",
        None,
        None,
        "N123",
        "éab1",
    ]
    assert apply(spark, text.standard_callsign, raw) == [
        "VNA12",
        "VNA 1",
        None,
        None,
        None,
        "N123",
        "éAB1",
    ]
    assert apply(spark, text.airline, [*raw, "  vna1", "AB"]) == [
        "VNA",
        *[None] * 6,
        "VNA",
        None,
    ]


def test_distance_handles_antimeridian_and_antipode(spark):
    def distance_from_179_5(longitude):
        return geo.distance_m(lit(0.0), lit(179.5), lit(0.0), longitude)

    assert apply(
        spark, distance_from_179_5, [179.5, -179.5, -0.5], "double"
    ) == pytest.approx([0, 111_194.927, 20_015_086.8])


def test_folder_date_requires_valid_date_and_hour(spark):
    expected = {"b/2024/02/29/23/x.tmp": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        [
            "b/2026/02/29/00/x",
            "b/2026/01/01/24/x",
            "b/2026/01/01/00/c/x",
            "b/2026/1/1/0/x",
            "x",
        ]
    )
    assert apply(
        spark, lambda _: lake_paths.folder_date(), expected, name="object_path"
    ) == list(expected.values())


def test_file_paths_are_escaped_and_round_trip(spark):
    paths = ["../2026/01/05/00/_a:b%2E.json", "feed-1/2026/01/05/00/flights_0000.json"]
    assert apply(spark, lake_paths.to_file_path, paths) == [
        "%2E./2026/01/05/00/%5Fa%3Ab%252E.json",
        paths[1],
    ]
    assert (
        apply(
            spark,
            lambda path: lake_paths.to_object_path(lake_paths.to_file_path(path)),
            paths,
        )
        == paths
    )


def test_flags_use_three_valued_logic_and_exclusive_thresholds(spark):
    input_cols = ("latitude", "longitude", "vertical_rate", "baro_altitude")
    output_cols = ("in_vietnam", "is_descending", "descent_rate", "descent_alert")
    expected = {
        (None, None, -6.0, 1000.0): (None, True, 6.0, None),
        (20.0, 105.0, None, 1000.0): (True, None, 0.0, False),
        (20.0, 105.0, -5.0, 1000.0): (True, True, 5.0, False),
        (20.0, 105.0, -6.0, 500.0): (True, True, 6.0, False),
        (20.0, 105.0, -6.0, 501.0): (True, True, 6.0, True),
        (20.0, 105.0, -6.0, None): (True, True, 6.0, None),
        (None, 10.0, -6.0, 600.0): (False, True, 6.0, False),
        (None, None, -1.0, None): (None, True, 1.0, False),
        (8.5, 102.0, -6.0, 600.0): (True, True, 6.0, True),
        (23.5, 109.5, 3.0, 600.0): (True, False, 0.0, False),
    }
    flagged_df = flag_history(
        make_reports_df(
            spark, [report(0, **dict(zip(input_cols, case))) for case in expected]
        )
    )
    assert [
        tuple(row[name] for name in output_cols)
        for row in collect_records(flagged_df, "state_id")
    ] == list(expected.values())


def test_alert_thresholds_are_configurable(spark):
    df = make_reports_df(
        spark,
        [
            report(
                0, latitude=50.0, longitude=0.0, vertical_rate=-3.0, baro_altitude=200.0
            )
        ],
    )
    assert collect_column(
        flag_history(df, AlertRule(BoundingBox(49, 51, -1, 1), -2, 100)),
        "descent_alert",
    ) == [True]
    with pytest.raises(ValueError):
        AlertRule(rate_threshold=5)
