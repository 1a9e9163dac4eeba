"""Helpers for building small synthetic test inputs and comparing results."""

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightstate.queries import sql
from flightstate.schemas import FEED_FIELDS, TABLE_SCHEMAS

START = datetime(2026, 1, 5, tzinfo=timezone.utc)
DAY = 86_400

CRUISING_STATE = dict.fromkeys(FEED_FIELDS) | {
    "icao24": "abc123",
    "callsign": "TST100  ",
    "origin_country": "Testland",
    "longitude": 105.0,
    "latitude": 20.0,
    "baro_altitude": 9000.0,
    "on_ground": False,
    "velocity": 200.0,
    "vertical_rate": 0.0,
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START` (Monday 00:00 UTC)."""
    return START + timedelta(seconds=seconds)


def report(seconds: float, delay: float = 5, **fields) -> dict:
    """Build a report for a cruising aircraft in the monitored airspace, polled at `at(seconds)`."""
    return (
        CRUISING_STATE
        | {"polled_at": at(seconds), "received_at": at(seconds + delay)}
        | fields
    )


def vector(**fields) -> list:
    return list((CRUISING_STATE | fields).values())


def named(seconds: float = 0, **fields) -> dict:
    return {"timestamp": at(seconds).isoformat()} | CRUISING_STATE | fields


def message(payload: dict | str | None, appended: float = 5, **fields) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {"topic_partition": 0, "appended_at": at(appended), "payload": text} | fields


def make_lake_object(path: str, body: dict | str) -> dict:
    return {
        "object_path": path,
        "modified_at": START,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_arrow_table(table_name: str, rows: list[dict], first_id: int = 1) -> pa.Table:
    """Build an Arrow input table, assigning sequential IDs to rows that omit the first (ID) column."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [{schema.names[0]: row_id} | row for row_id, row in enumerate(rows, first_id)],
        schema,
    )


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_reports_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return frame(spark, "flight_states", rows)


def collect_records(data: DataFrame | pa.Table, *order_by: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by the `order_by` columns."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_type = pa.timestamp("us", "UTC")
    schema = pa.schema(
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    )
    return sorted(
        table.cast(schema).to_pylist(),
        key=lambda row: _sort_key(row[name] for name in order_by),
    )


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by the `order_by` columns or, by default, by the column itself."""
    return [row[name] for row in collect_records(df, *(order_by or [name]))]


def collect_tuples(df: DataFrame, *names: str) -> list[tuple]:
    """Collect the named columns as tuples, sorted by those columns."""
    return [tuple(row.values()) for row in collect_records(df.select(*names), *names)]


def _sort_key(values) -> list:
    return [
        (
            (0, 0)
            if value is None
            else (1, str(value) if isinstance(value, list) else value)
        )
        for value in values
    ]


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Expand shared SQL fragments and run the statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in (Path(data_dir, f"{name}.parquet") for name in TABLE_SCHEMAS):
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql.expand_sql_fragments(statement)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: pa.Table | list[dict]
) -> None:
    """Assert that rows match in any order, within floating-point tolerance. If both are tables, also compare column types."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert _get_column_types(actual) == _get_column_types(expected)
    actual, expected = (
        rows if isinstance(rows, list) else collect_records(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def row_sort_key(row: dict) -> list:
        exact_values = (row[name] for name in sorted(row.keys() - float_columns))
        return _sort_key(
            [
                *exact_values,
                *(
                    row[name] and float(f"{row[name]:.6g}")
                    for name in sorted(float_columns)
                ),
            ]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        within_tolerance = {
            name: expected_row[name]
            for name in float_columns
            if None not in (actual_row[name], expected_row[name])
            and math.isclose(actual_row[name], expected_row[name], abs_tol=1e-9)
        }
        assert actual_row | within_tolerance == expected_row


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def great_circle_metres(a: dict, b: dict) -> float:
    """Return the great-circle distance in metres between two rows, using the angle between their position vectors."""

    def to_unit_vector(row: dict) -> tuple[float, float, float]:
        latitude = math.radians(row["latitude"])
        longitude = math.radians(row["longitude"])
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * 6_371_000
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )
