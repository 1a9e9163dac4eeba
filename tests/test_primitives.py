import random
import statistics
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from flightstate.primitives import neighbours, percentiles
from flightstate.primitives.graphs import connected_components, page_rank
from flightstate.primitives.recurrences import solve_recurrences
from flightstate.primitives.sequences import SLICE_COLUMN, Sequences
from tests import brute_force
from tests.support import assert_same_rows, collect_records, collect_tuples


def make_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


@pytest.fixture
def skewed():
    """Return rows with one hot key, a few small keys and nullable values. About half the rows share a timestamp."""
    rng = random.Random(1)
    return [
        {
            "key": rng.choice(["hot"] * 20 + ["", "a", "b"]),
            "time": rng.choice([50, rng.randrange(100)]),
            "id": row_id,
            "value": rng.choice([None, rng.randrange(-99, 99)]),
        }
        for row_id in range(600)
    ]


def group_by_key_in_order(rows):
    return brute_force.group_by(
        sorted(rows, key=lambda row: (row["time"], row["id"])), lambda row: row["key"]
    )


@pytest.mark.parametrize("length", [1, 25, 10_000])
def test_sequences_match_sequential_scan_per_key(spark, slice_rows, skewed, length):
    slice_rows(length)
    value_col = col("value")
    sequences = Sequences.of(make_df(spark, skewed), ["key"], ["time", "id"])
    assert (sequences.is_sliced is None) == (length > len(skewed))
    expected = []
    for rows in group_by_key_in_order(skewed).values():
        for index, row in enumerate(rows):
            preceding_values = [
                other["value"] for other in rows[:index] if other["value"] is not None
            ]
            following_values = [
                other["value"]
                for other in rows[index + 1 :]
                if other["value"] is not None
            ]
            running_values = preceding_values + [row["value"]] * (
                row["value"] is not None
            )
            expected.append(
                {
                    "id": row["id"],
                    "previous": {"value": rows[index - 1]["value"]} if index else None,
                    "sum": sum(running_values) if running_values else None,
                    "total": sum(running_values + following_values),
                    "max": max(preceding_values, default=None),
                    "min": min(following_values, default=None),
                }
            )
    expected.sort(key=lambda row: row["id"])
    for result in (
        sequences.with_previous("value").with_running_sum("sum", value_col),
        sequences.with_total("total", value_col)
        .with_max_before("max", value_col)
        .with_min_after("min", value_col),
    ):
        actual_df = result.rows.drop("key", "time", "value")
        assert collect_records(actual_df, "id") == [
            {name: row[name] for name in actual_df.columns} for row in expected
        ]


@pytest.mark.parametrize("length", [1, 25, 10_000])
def test_runs_are_merged_and_numbered_across_slices(spark, slice_rows, skewed, length):
    slice_rows(length)
    is_run_start = col("id") % 60 == 0
    is_included = col("id") % 3 == 0
    sequences = Sequences.of(make_df(spark, skewed), ["key"], ["time", "id"])
    runs_df = sequences.runs(
        is_run_start, among=is_included, size=(F.sum, lit(1)), last_time=(F.max, "time")
    )
    expected = []
    for key, rows in group_by_key_in_order(skewed).items():
        numbered_rows = zip(accumulate(int(row["id"] % 60 == 0) for row in rows), rows)
        rows_by_run = brute_force.group_by(
            (pair for pair in numbered_rows if pair[1]["id"] % 3 == 0),
            lambda pair: pair[0],
        )
        expected += [
            (key, run, len(pairs), pairs[-1][1]["time"])
            for run, pairs in rows_by_run.items()
        ]
    assert collect_tuples(runs_df, "key", "run", "size", "last_time") == sorted(
        expected
    )


def test_hot_key_is_sliced_evenly_with_tied_timestamps(spark, slice_rows):
    slice_rows(1000)
    df = spark.range(90_000).select(
        "id", greatest("id", lit(30_000)).alias("key"), lit(0).alias("time")
    )
    slice_sizes_df = (
        Sequences.of(df, ["key"], ["time", "id"])
        .frame.groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2500


@pytest.mark.parametrize("length", [40, 10_000])
def test_recurrence_state_propagates_across_slices_and_batches(
    spark, slice_rows, configure, length
):
    slice_rows(length)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    # The trailing zeros verify that earlier terms are never truncated, however far their weights decay.
    terms = [
        {"id": n, "keep": 0.7 * (n != 150), "add": float(n % 7) * (n < 200)}
        for n in range(900)
    ]
    rows = [term | {"key": key} for key in "ab" for term in terms]
    sequences = Sequences.of(make_df(spark, rows), ["key"], ["id"])
    actual = collect_records(
        solve_recurrences(sequences, ["key", "id"], level=(col("keep"), col("add"))),
        "key",
        "id",
    )
    expected = list(
        accumulate(
            rows[:900], lambda level, row: row["keep"] * level + row["add"], initial=0
        )
    )[1:]
    assert [row["level"] for row in actual] == pytest.approx(
        expected * 2, rel=1e-12, abs=0
    )


def test_percentiles_are_exact(spark, slice_rows, skewed):
    slice_rows(5)
    counts_df = percentiles.cumulative_counts(
        make_df(spark, skewed), ["key"], col("id") % 90
    )
    actual_df = counts_df.groupBy("key").agg(
        percentiles.median().alias("median"), percentiles.percentile(95).alias("p95")
    )
    expected = []
    for key, rows in brute_force.group_by(skewed, lambda row: row["key"]).items():
        values = sorted(row["id"] % 90 for row in rows)
        p95 = next(
            value
            for rank, value in enumerate(values, 1)
            if rank * 100 >= 95 * len(values)
        )
        expected.append(
            {"key": key, "median": float(statistics.median(values)), "p95": p95}
        )
    assert_same_rows(actual_df, expected)


def test_connected_components_merge_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    rng = random.Random(2)
    chain_nodes = rng.sample(range(-5000, 5000), 400)
    star_edges = [(6000, leaf) for leaf in range(6001, 6100)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        (7000, 7000),
        (8000, 8001),
        (8001, 8000),
    ]
    labels = collect_records(
        connected_components(make_df(spark, [{"a": a, "b": b} for a, b in edges]))
    )
    rows_by_component = brute_force.group_by(labels, lambda row: row["component"])
    components = {
        frozenset(row["node"] for row in rows) for rows in rows_by_component.values()
    }
    assert components == set(
        map(frozenset, (chain_nodes, range(6000, 6100), [7000], [8000, 8001]))
    )
    assert len(labels) == 503


@pytest.mark.parametrize(
    "trips",
    [{(1, 2): 3, (1, 3): 1, (2, 1): 1, (4, 5): 2}, {(1, 2): 1, (2, 1): 1, (3, 1): 5}],
)
def test_page_rank_with_and_without_dangling_nodes(spark, trips):
    edges_df = make_df(
        spark,
        [
            {"source": a, "target": b, "weight": count}
            for (a, b), count in trips.items()
        ],
    )
    assert dict(
        collect_tuples(page_rank(edges_df, 3), "node", "score")
    ) == pytest.approx(brute_force.page_rank(Counter(trips), 3))


def test_nearby_pairs_are_complete_and_unique_in_dense_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_SHARD", 10)
    rng = random.Random(3)
    rows = [
        {"id": n, "poll": n % 2, "x": rng.gauss(0, 2), "y": float(rng.randrange(-6, 6))}
        for n in range(300)
    ]
    points_df = make_df(spark, rows)
    pairs_df = neighbours.find_nearby_pairs(
        points_df, points_df, "poll", {"x": 0.5, "y": 1.0}
    )
    assert collect_tuples(
        pairs_df.select(col("own.id").alias("a"), col("other.id").alias("b")), "a", "b"
    ) == [
        (a["id"], b["id"])
        for a in rows
        for b in rows
        if a["poll"] == b["poll"]
        and abs(a["x"] - b["x"]) <= 0.5
        and abs(a["y"] - b["y"]) <= 1
    ]
