"""Grid-based proximity join that finds nearby rows without a cross join."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from flightstate.cluster import prepare_skewed_lookup

# Cell width as a multiple of the maximum distance. Wide cells reduce replication; narrow cells reduce comparisons.
WIDE, NARROW = 6, 2
ROWS_PER_SHARD = 500

CELL_KEY = ("_same", "_cell")
SALTED_CELL_KEY = (*CELL_KEY, "_shard")


def find_nearby_pairs(
    left: DataFrame,
    right: DataFrame,
    join_key: str | None,
    max_distances: Mapping[str, float],
) -> DataFrame:
    """Pair left rows (`own`) with right rows (`other`) within `max_distances` on every axis, matching on `join_key` if given.

    Each left row is assigned to one grid cell, right rows are replicated to every cell in range, and skewed
    cells are salted. All pairs for a left row are therefore produced in one task: a caller that groups by
    `SALTED_CELL_KEY` plus the row's key aggregates them locally, without shuffling any pairs.
    """
    pairs = generate_candidate_pairs(left, right, join_key, max_distances)
    for axis, distance in max_distances.items():
        pairs = pairs.filter(F.abs(col("own")[axis] - col("other")[axis]) <= distance)
    return pairs


def generate_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    join_key: str | None,
    max_distances: Mapping[str, float],
) -> DataFrame:
    """Generate the candidate pairs that `find_nearby_pairs` filters by distance.

    Wide cells are used when the average row shares its cell with few others. Narrow cells are used when those
    comparisons would cost more than the replication that narrow cells need, which is a factor of two per axis.
    """
    for width_factor in (WIDE, NARROW):
        left_cells, right_cells = _assign_grid_cells(
            left, right, join_key, max_distances, width_factor
        )
        cell_sizes = left_cells.groupBy(*CELL_KEY).count()
        size = col("count").cast("double")
        weighted_mean_size, max_size = (
            cell_sizes.agg(F.sum(size * size) / F.sum(size), F.max(size))
            .fillna(0)
            .first()
        )
        if weighted_mean_size <= 2 ** len(max_distances):
            break
    if max_size > ROWS_PER_SHARD:
        left_cells, right_cells = _salt_skewed_cells(
            left_cells, right_cells, cell_sizes
        )
    else:
        left_cells, right_cells = (
            side.withColumn("_shard", lit(0)) for side in (left_cells, right_cells)
        )
    return left_cells.join(right_cells.hint("merge"), list(SALTED_CELL_KEY))


def _assign_grid_cells(
    left: DataFrame,
    right: DataFrame,
    join_key: str | None,
    max_distances: Mapping[str, float],
    width_factor: int,
) -> tuple[DataFrame, DataFrame]:
    """Assign each left row to its grid cell, and replicate each right row to all cells within `max_distances`."""
    join_column = (col(join_key) if join_key else lit(0)).alias("_same")
    widths = {axis: width_factor * distance for axis, distance in max_distances.items()}
    cell_id = xxhash64(*(floor(col(axis) / width) for axis, width in widths.items()))
    left_cells = left.select(
        join_column, cell_id.alias("_cell"), struct("*").alias("own")
    )

    right_cells = right.select(join_column, struct("*").alias("other"))
    for axis, width in widths.items():
        low, high = (
            floor((col("other")[axis] + sign * max_distances[axis]) / width)
            for sign in (-1, 1)
        )
        right_cells = right_cells.withColumn(axis, explode(sequence(low, high)))
    return left_cells, right_cells.select(
        "_same", xxhash64(*widths).alias("_cell"), "other"
    )


def _salt_skewed_cells(
    left_cells: DataFrame, right_cells: DataFrame, cell_sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the left rows of each skewed cell, and replicate its right rows for every salt value."""
    shard_counts = cell_sizes.select(
        *CELL_KEY, ceil(col("count") / ROWS_PER_SHARD).alias("shards")
    )
    skewed_cells = prepare_skewed_lookup(shard_counts.filter(col("shards") > 1))
    num_shards = coalesce("shards", lit(1))
    salt = pmod(xxhash64("own"), num_shards)
    all_salts = explode(sequence(lit(0), num_shards - 1))
    return (
        left_cells.join(skewed_cells, list(CELL_KEY), "left")
        .withColumn("_shard", salt)
        .drop("shards"),
        right_cells.join(skewed_cells, list(CELL_KEY), "left")
        .withColumn("_shard", all_salts)
        .drop("shards"),
    )
