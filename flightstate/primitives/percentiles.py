"""Exact order statistics for groups of any size.

Spark's `percentile` collects a group's values in one task. This module instead counts rows per distinct value
and ranks them with a sliced running sum, which reduces a percentile to an ordinary aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from flightstate.cluster import checkpoint
from flightstate.primitives.sequences import Sequences


def cumulative_counts(
    df: DataFrame, key_columns: Sequence[str], value: Column
) -> DataFrame:
    """Return one row per key and distinct `value`, with the key's cumulative (`at_most`) and `total` row counts."""
    counts = checkpoint(df.groupBy(*key_columns, value.alias("value")).count())
    ranked = Sequences.of(counts, key_columns, ["value"]).with_running_sum(
        "at_most", col("count")
    )
    return ranked.with_total("total", col("count")).rows


def percentile(percent: int) -> Column:
    """Aggregate `cumulative_counts` to the smallest value with at least `percent`% of rows at or below it."""
    return F.min(when(col("at_most") * 100 >= col("total") * percent, col("value")))


def median() -> Column:
    """Aggregate `cumulative_counts` to the median, averaging the two middle values for an even row count."""
    upper_median = F.min(when(col("at_most") * 2 > col("total"), col("value")))
    return (percentile(50) + upper_median) / 2
