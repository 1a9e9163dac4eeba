"""Stratified sharding that preserves the source distribution in each shard, using native DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from flightstate.cluster import checkpoint
from flightstate.llm.frames import materialize_lookup

# Sort keys are bucketed into independently ranked ranges. The range count grows with the row count from this minimum.
MIN_RANGES = 1024
ROWS_PER_RANGE = 250_000


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, stratum_col: str = "source"
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive `slot` within it. Shard row counts differ by at most one.

    Each source's rows are ordered by a seeded hash of their values, and row k of n gets the fraction (k + phase) / n.
    All rows are then sorted by fraction and split evenly, so sources are proportionally represented in every shard
    and every contiguous range of slots. The phase is randomized per source to spread small sources across shards.
    No source is funnelled through a single task, and the result is independent of the input partitioning.

    A null source is a separate stratum. Every row gets its own slot, including duplicate rows and texts; rows with
    duplicate or null IDs are distributed by their other values. With fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    num_rows = max(docs.count(), 1)
    num_ranges = max(MIN_RANGES, num_rows // ROWS_PER_RANGE)
    data_fields = [
        field for field in docs.schema if field.name.lower() not in ("shard", "slot")
    ]
    tiebreakers = [
        col("row")[field.name] for field in data_fields if _is_sortable(field.dataType)
    ]
    hashed = docs.select(
        struct(
            *(col(f"`{field.name.replace('`', '``')}`") for field in data_fields)
        ).alias("row"),
        to_json(array(stratum_col)).alias("stratum"),
    ).withColumn("draw", _uniform_hash(seed, *tiebreakers))
    stratum_ranked = _add_group_rank(
        hashed, ["stratum"], "draw", tiebreakers, num_ranges
    )
    fraction = (col("rank") + _uniform_hash(seed, col("stratum"))) / col("total")
    interleaved = checkpoint(
        stratum_ranked.select("row", "stratum", fraction.alias("fraction"))
    )
    globally_ranked = _add_group_rank(
        interleaved, [], "fraction", [col("stratum")], num_ranges
    )
    sharded = globally_ranked.withColumn(
        "shard", expr(f"rank * {num_shards} div {num_rows}")
    )
    slot = col("rank") - expr(
        f"(shard * {num_rows} + {num_shards - 1}) div {num_shards}"
    )
    return sharded.select("row.*", col("shard").cast("int"), slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _is_sortable(data_type: object) -> bool:
    return isinstance(data_type, AtomicType) and not isinstance(data_type, VariantType)


def _uniform_hash(seed: int, *cols: Column) -> Column:
    """Hash the seed and columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(2**53)


def _add_group_rank(
    df: DataFrame,
    group_cols: list[str],
    sort_col: str,
    tiebreakers: Sequence[Column],
    num_ranges: int,
) -> DataFrame:
    """Add each row's zero-based `rank` within its group and the group's row count as `total`.

    `sort_col` should be uniformly distributed between 0 and 1. Rows are ranked within narrow ranges of it, so the
    per-group window only has to sum the range counts.
    """
    bucketed = df.withColumn("range", floor(col(sort_col) * num_ranges))
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        bucketed.groupBy(*group_cols, "range")
        .count()
        .select(
            *group_cols,
            "range",
            (F.sum("count").over(group_window.orderBy("range")) - col("count")).alias(
                "before"
            ),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    local_rank = row_number().over(
        Window.partitionBy(*group_cols, "range").orderBy(sort_col, *tiebreakers)
    )
    return bucketed.join(
        materialize_lookup(offsets), [*group_cols, "range"]
    ).withColumn("rank", col("before") + local_rank - 1)
