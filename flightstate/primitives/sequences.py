"""Skew-tolerant window functions over ordered groups of any size.

A standard window sorts all rows of a key in one task, and some keys are heavily skewed: many aircraft send the
same factory-default address. `Sequences` splits such keys into slices, evaluates the window per slice, and carries
the required state across slice boundaries. The result matches that of the standard window, which is used
directly when no key is skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from flightstate.cluster import checkpoint
from flightstate.functions import ColumnOrName
from flightstate.primitives.slices import (
    SLICE_END_COLUMN,
    SLICE_COLUMN,
    find_skewed_keys,
    with_slices,
)

# An aggregate function that can merge its own partial results (`min`, `max` or `sum`), and its input column.
Measure = tuple[Callable[[ColumnOrName], Column], ColumnOrName]

_CARRY_COLUMN = "_carry"
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by `key` and sorted by `order`. Each `with_` method returns a copy with one more column."""

    frame: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: Column | None

    @classmethod
    def of(
        cls, df: DataFrame, key_columns: Sequence[str], sort_columns: Sequence[str]
    ) -> Sequences:
        """Detect skewed keys and split them into slices. Detection and slicing each trigger one Spark job.

        Key columns must not be null, and `sort_columns` must uniquely order the rows of a key. If `key_columns`
        is empty, all rows form one sequence.
        """
        is_skewed, slice_size = find_skewed_keys(df, key_columns)
        if is_skewed is not None:
            df = with_slices(df, is_skewed, [*key_columns, *sort_columns], slice_size)
        return cls(df, tuple(key_columns), tuple(sort_columns), is_skewed)

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far, excluding the internal slice columns."""
        return self.frame.drop(SLICE_COLUMN, SLICE_END_COLUMN)

    @property
    def slice_key(self) -> list[str]:
        """The columns used to partition the rows across tasks."""
        return [*self.key] if self.is_sliced is None else [*self.key, SLICE_COLUMN]

    def with_previous(self, *columns: str) -> Sequences:
        """Add `previous`, a struct of the previous row's `columns`, which is null in a sequence's first row.

        The last row of each slice is replicated to the next slice, and the copy is dropped after computing the lag.
        Call this first so that all later steps reuse its shuffle.
        """
        previous = lag(struct(*columns)).over(self._in_slice())
        if self.is_sliced is None:
            return replace(self, frame=self.frame.withColumn("previous", previous))
        source_slice = col("_home")
        slices = when(
            col(SLICE_END_COLUMN), array(source_slice, source_slice + 1)
        ).otherwise(array(source_slice))
        overlapping = self.frame.withColumnRenamed(SLICE_COLUMN, "_home").withColumn(
            SLICE_COLUMN, explode(slices)
        )
        original_rows = overlapping.withColumn("previous", previous).filter(
            col(SLICE_COLUMN) == source_slice
        )
        return replace(self, frame=original_rows.drop("_home"))

    def with_running_sum(self, name: str, value: Column) -> Sequences:
        """Add the running sum of `value`, including the current row."""
        return self._with_running(name, value, F.sum, _null_safe_add, _CUMULATIVE_FRAME)

    def with_row_number(self, name: str) -> Sequences:
        """Add the 1-based row number within each sequence."""
        return self.with_running_sum(name, lit(1))

    def with_max_before(self, name: str, value: Column) -> Sequences:
        """Add the maximum of `value` over all preceding rows."""
        return self._with_running(name, value, F.max, greatest, _PRECEDING_FRAME)

    def with_min_after(self, name: str, value: Column) -> Sequences:
        """Add the minimum of `value` over all following rows."""
        # Spark evaluates unbounded-following frames in quadratic time, so reverse the sort order instead.
        return self._with_running(name, value, F.min, least, _PRECEDING_FRAME, desc)

    def with_total(self, name: str, value: Column) -> Sequences:
        """Add the sum of `value` over the whole sequence."""
        df = self.frame.withColumn(
            name, F.sum(value).over(Window.partitionBy(*self.slice_key))
        )
        if self.is_sliced is not None:
            df = self._with_carry(df, (F.sum, value), Window.partitionBy(*self.key))
            df = df.withColumn(name, coalesce(_CARRY_COLUMN, name)).drop(_CARRY_COLUMN)
        return replace(self, frame=df)

    def runs(
        self, is_run_start: Column, among: Column | None = None, **measures: Measure
    ) -> DataFrame:
        """Aggregate each run of consecutive rows to its key, its `run` number within the sequence, and its measures.

        A new run begins at each row matching `is_run_start`. The optional `among` predicate filters the rows to
        aggregate, and must match every row that starts a run.
        """
        run_number = count_if(is_run_start).over(
            self._in_slice().rowsBetween(*_CUMULATIVE_FRAME)
        )
        numbered = self.frame.withColumn("run", run_number)
        filtered = numbered if among is None else numbered.filter(among)
        partial_runs = filtered.groupBy(*self.slice_key, "run").agg(
            *(
                aggregate(value).alias(name)
                for name, (aggregate, value) in measures.items()
            )
        )
        if self.is_sliced is None:
            return partial_runs

        # Run numbers restart at 1 in each slice; run 0 continues a run that began in an earlier slice.
        checkpointed = replace(self, frame=checkpoint(partial_runs))
        preceding_slices = self._over_slices().rowsBetween(*_PRECEDING_FRAME)
        merged_runs = (
            checkpointed._with_carry(
                checkpointed.frame.filter(self.is_sliced),
                (F.max, "run"),
                preceding_slices,
                F.sum,
            )
            .groupBy(
                *self.key, _null_safe_add(col("run"), col(_CARRY_COLUMN)).alias("run")
            )
            .agg(
                *(
                    aggregate(name).alias(name)
                    for name, (aggregate, _) in measures.items()
                )
            )
        )
        return checkpointed.rows.filter(~self.is_sliced).unionByName(merged_runs)

    def _in_slice(self, direction: Callable = asc) -> WindowSpec:
        return Window.partitionBy(*self.slice_key).orderBy(*map(direction, self.order))

    def _over_slices(self, direction: Callable = asc) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(direction(SLICE_COLUMN))

    def _with_running(
        self,
        name: str,
        value: Column,
        aggregate: Callable,
        merge: Callable,
        bounds: tuple[int, int],
        direction: Callable = asc,
    ) -> Sequences:
        """Compute a running aggregate within each slice, and `merge` it with the aggregate of all preceding slices."""
        df = self.frame.withColumn(
            name, aggregate(value).over(self._in_slice(direction).rowsBetween(*bounds))
        )
        if self.is_sliced is not None:
            df = self._with_carry(
                df,
                (aggregate, value),
                self._over_slices(direction).rowsBetween(*_PRECEDING_FRAME),
            )
            df = df.withColumn(name, merge(col(name), col(_CARRY_COLUMN))).drop(
                _CARRY_COLUMN
            )
        return replace(self, frame=df)

    def _with_carry(
        self,
        df: DataFrame,
        measure: Measure,
        window: WindowSpec,
        combine: Callable | None = None,
    ) -> DataFrame:
        """Aggregate each slice to one value, `combine` the values over a window of slices, and join the result to `df`."""
        aggregate, value = measure
        summaries = (
            self.frame.filter(self.is_sliced)
            .groupBy(*self.slice_key)
            .agg(aggregate(value).alias(_CARRY_COLUMN))
        )
        carry_per_slice = summaries.withColumn(
            _CARRY_COLUMN, (combine or aggregate)(_CARRY_COLUMN).over(window)
        )
        return df.join(broadcast(carry_per_slice), self.slice_key, "left")


def by_aircraft(reports: DataFrame) -> Sequences:
    """Group reports by aircraft in poll order, dropping those with a null `icao24`."""
    return Sequences.of(
        reports.filter(col("icao24").isNotNull()), ["icao24"], ["polled_at", "state_id"]
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls as `F.sum` does."""
    return coalesce(left + right, left, right)
