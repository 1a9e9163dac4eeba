"""Sharding for similarity search within cells of similar rows, keeping task size bounded even for skewed cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flightstate.llm.frames import materialize_lookup


def shard_cells(
    df: DataFrame, cell_cols: Sequence[str], rows_per_shard: Column | int
) -> DataFrame:
    """Hash-partition each cell by `node` into `shards` of up to roughly `rows_per_shard` rows, indexed by `shard`."""
    shard_counts = df.groupBy(*cell_cols).agg(
        ceil(count("*") / rows_per_shard).alias("shards")
    )
    return (
        df.join(
            materialize_lookup(shard_counts.filter(col("shards") > 1)),
            list(cell_cols),
            "left",
        )
        .fillna({"shards": 1})
        .withColumn("shard", pmod(xxhash64("node"), col("shards")))
    )


def shard_cells_with_replicas(
    df: DataFrame, cell_cols: Sequence[str], rows_per_shard: Column | int
) -> DataFrame:
    """Shard like `shard_cells`, for cells whose replicas only need comparing with the cell's `home` rows.

    Home rows and replicas get separate shards, with home shards numbered first. A replica's `shards` counts only
    the home shards, so replica shards are never paired with each other. A cell of up to two shards fits in one
    task and is not split.
    """
    is_home = col("home")
    home_shards = col("homes")
    replica_shards = col("guests")
    node_hash = xxhash64("node")
    shard_counts = df.groupBy(*cell_cols).agg(
        ceil(count_if(is_home) / rows_per_shard).alias("homes"),
        ceil(count_if(~is_home) / rows_per_shard).alias("guests"),
    )
    shard = when(is_home, pmod(node_hash, home_shards)).otherwise(
        home_shards + pmod(node_hash, replica_shards)
    )
    num_shards = when(is_home, home_shards + replica_shards).otherwise(home_shards)
    return (
        df.join(
            materialize_lookup(shard_counts.filter(home_shards + replica_shards > 2)),
            list(cell_cols),
            "left",
        )
        .withColumns(
            {"shard": coalesce(shard, lit(0)), "shards": coalesce(num_shards, lit(1))}
        )
        .filter(col("shards") > 0)
        .drop("homes", "guests")
    )


def group_shard_pairs(df: DataFrame, cell_cols: Sequence[str]) -> GroupedData:
    """Group by cell and shard pair, pairing each row's `shard` with every index below `shards`, possibly its own."""
    paired = df.withColumn("partner", explode(sequence(lit(0), col("shards") - 1)))
    ordered = paired.withColumns(
        {"low": least("shard", "partner"), "high": greatest("shard", "partner")}
    )
    return ordered.drop("partner", "shards").groupBy(*cell_cols, "low", "high")
