"""Split skewed keys into slices of consecutive rows, so that no task has to sort an entire skewed key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    lit,
    parse_json,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

SLICE_ROWS_SETTING = "spark.flightstate.sliceRows"
DEFAULT_SLICE_ROWS = 25_000

# Slices grow beyond the configured size to stay within this count, which bounds the data collected or broadcast.
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 16

# Columns added by `with_slices`.
SLICE_COLUMN = "_slice"
SLICE_END_COLUMN = "_ends_slice"

_SORT_KEY_COLUMN = "_place"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def find_skewed_keys(
    df: DataFrame, key_columns: Sequence[str]
) -> tuple[Column | None, int]:
    """Return a predicate for keys larger than two slices (None if there are none) and the slice size. Triggers a job."""
    min_slice_size = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
    )
    key_hash = xxhash64(lit(0), *key_columns)
    large_keys = df.groupBy(key_hash).count().filter(col("count") > 2 * min_slice_size)
    key_sizes = dict(large_keys.orderBy(desc("count")).take(MAX_SLICES))
    slice_size = max(min_slice_size, sum(key_sizes.values()) // MAX_SLICES)
    skewed_hashes = [
        hash_value for hash_value, size in key_sizes.items() if size > 2 * slice_size
    ]
    return (key_hash.isin(skewed_hashes) if skewed_hashes else None), slice_size


def with_slices(
    df: DataFrame, is_skewed: Column, sort_columns: Sequence[str], slice_size: int
) -> DataFrame:
    """Assign rows of skewed keys a `SLICE_COLUMN` index that increments after each row flagged by `SLICE_END_COLUMN`.

    Sampling triggers a job and is used only to choose the boundary rows. They are embedded in the plan as literals,
    so slice assignment is deterministic across task retries. All other keys remain unsplit, in slice 0.
    """
    keyed_df = df.withColumn(_SORT_KEY_COLUMN, when(is_skewed, struct(*sort_columns)))
    boundaries = _sample_slice_boundaries(keyed_df, slice_size)
    array_type = f"array<{keyed_df.schema[_SORT_KEY_COLUMN].dataType.simpleString()}>"

    def get_boundary(candidates: list[str]) -> Column:
        # The optimizer constant-folds this cast, whereas `from_json` would parse the text for every row.
        return get(
            parse_json(lit(f"[{','.join(candidates)}]")).cast(array_type),
            col(SLICE_COLUMN),
        )

    # Binary search that finds one bit of the slice index per step, unrolled so that it stays within codegen.
    sliced_df = keyed_df.withColumn(SLICE_COLUMN, lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        is_past_boundary = col(_SORT_KEY_COLUMN) > get_boundary(
            boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        sliced_df = sliced_df.withColumn(
            SLICE_COLUMN, 2 * col(SLICE_COLUMN) + when(is_past_boundary, 1).otherwise(0)
        )
    return sliced_df.withColumn(
        SLICE_END_COLUMN, col(_SORT_KEY_COLUMN) == get_boundary(boundaries)
    ).drop(_SORT_KEY_COLUMN)


def _sample_slice_boundaries(keyed_df: DataFrame, slice_size: int) -> list[str]:
    """Return the sort key of roughly every `slice_size`-th row of the skewed keys, in order, as JSON strings."""
    stride = min(SAMPLES_PER_SLICE, slice_size)
    sorted_keys = sort_array(collect_list(_SORT_KEY_COLUMN))
    boundaries = F.filter(sorted_keys, lambda _, index: index % stride == stride - 1)
    sample = keyed_df.sample(stride / slice_size, seed=0)
    return sample.agg(
        transform(
            boundaries, lambda boundary: to_json(boundary, _LOSSLESS_JSON_OPTIONS)
        )
    ).first()[0]
