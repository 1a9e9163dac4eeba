"""Linear recurrences over sequences, such as exponential smoothing, which window functions cannot express."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, struct, zeroifnull

from flightstate.cluster import checkpoint
from flightstate.primitives.sequences import Sequences
from flightstate.primitives.slices import SLICE_END_COLUMN, SLICE_COLUMN

GROUP_START_COLUMN = "_starts"


def solve_recurrences(
    sequences: Sequences, columns: Sequence[str], **terms: tuple[Column, Column]
) -> DataFrame:
    """Return `columns` and, for each `name=(coefficient, offset)`, `name[i] = coefficient * name[i - 1] + offset`.

    Each slice is solved from an initial value of zero while tracking the weight of its carry-in value. The last
    rows of a key's slices then form a recurrence of the same kind, whose solution gives the carry-in values.
    """
    names, df = list(terms), sequences.frame
    unused = set(df.columns) - {
        *columns,
        *sequences.slice_key,
        *sequences.order,
        SLICE_END_COLUMN,
    }
    for name, (coefficient, offset) in terms.items():
        df = df.withColumns(
            {_weight(name): coefficient.cast("double"), name: offset.cast("double")}
        )
    solved = _solve(df.drop(*unused), sequences.slice_key, sequences.order, names)
    if sequences.is_sliced is None:
        return solved.select(*columns, *names)

    solved = checkpoint(solved)
    carry_per_slice = _solve(
        solved.filter(SLICE_END_COLUMN), sequences.key, [SLICE_COLUMN], names
    ).select(
        *sequences.key,
        (col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN),
        struct(*names).alias("incoming"),
    )
    corrected = (
        col(name) + col(_weight(name)) * zeroifnull(f"incoming.{name}")
        for name in names
    )
    joined = solved.join(broadcast(carry_per_slice), sequences.slice_key, "left")
    return joined.select(*columns, *corrected).toDF(*columns, *names)


def _weight(name: str) -> str:
    return f"_{name}_weight"


def _solve(
    df: DataFrame,
    key_columns: Sequence[str],
    sort_columns: Sequence[str],
    names: list[str],
) -> DataFrame:
    is_group_start = (
        row_number().over(Window.partitionBy(*key_columns).orderBy(*sort_columns)) == 1
    )
    sorted_df = df.withColumn(GROUP_START_COLUMN, is_group_start).sortWithinPartitions(
        *key_columns, *sort_columns
    )
    return sorted_df.mapInArrow(
        partial(_solve_batches, names=names), sorted_df.schema
    ).drop(GROUP_START_COLUMN)


def _solve_batches(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Solve the recurrences over a sorted partition, carrying only each column's last value between batches."""
    carry: dict[str, float] = {}
    for batch in batches:
        columns = dict(zip(batch.schema.names, batch.columns))
        is_group_start = columns[GROUP_START_COLUMN].to_numpy(zero_copy_only=False)
        for name in names:
            coefficients = columns[_weight(name)].to_numpy()
            offsets = columns[name].to_numpy()
            for column, addends in (
                (name, offsets),
                (_weight(name), coefficients * is_group_start),
            ):
                values = _prefix_scan(
                    coefficients * ~is_group_start,
                    addends.copy(),
                    carry.get(column, 0.0),
                )
                columns[column], carry[column] = pa.array(values), values[-1]
        yield pa.record_batch(list(columns.values()), schema=batch.schema)


def _prefix_scan(
    coefficients: np.ndarray, values: np.ndarray, initial_value: float
) -> np.ndarray:
    """Solve the recurrence in place. Each step doubles the number of rows accumulated into each value."""
    values[0] += coefficients[0] * initial_value
    stride = 1
    while coefficients[stride:].any():
        values[stride:] += coefficients[stride:] * values[:-stride]
        coefficients[stride:] = coefficients[stride:] * coefficients[:-stride]
        stride *= 2
    return values
