"""Shared DataFrame helpers for the text operators: text UDFs, size-aware joins and Parquet checkpoints."""

from collections.abc import Callable, Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flightstate import files
from flightstate.cluster import checkpoint, create_scratch_dir

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20
# Approximate number of characters per batch passed to NumPy, sized so that the arrays fit in the CPU cache.
TEXT_BATCH_CHARS = 2**18
BROADCAST_BYTES = 16 * 2**20
# Number of 64-bit words in the key bitmap, sized so that the bitmap table fits within BROADCAST_BYTES.
BITMAP_WORDS = 2**19


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already configures a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def batch_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    """Batch texts in order without splitting them, flushing a batch once it reaches `TEXT_BATCH_CHARS` characters."""
    batch, batch_chars = [], 0
    for text in texts:
        batch.append(text)
        batch_chars += len(text)
        if batch_chars >= TEXT_BATCH_CHARS:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def apply_text_udf(
    df: DataFrame, column: str, func: Callable[[list[str]], Iterable], result_type: str
) -> Column:
    """Apply `func` to a text column as an Arrow UDF. `func` takes a batch of texts and returns one value per text."""
    limit_arrow_batches(df.sparkSession)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                value
                for batch in batch_texts(texts.to_pylist())
                for value in func(batch)
            ],
            arrow_type,
        )

    # Marking the UDF nondeterministic stops the optimizer from inlining it into a later filter and running it twice.
    return arrow_udf(map_texts, spark_type).asNondeterministic()(text_or_empty(column))


def make_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in existing_names
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    temp_col = make_temp_column_name(df)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table with a flat schema, adding a broadcast hint if it fits within `BROADCAST_BYTES`.

    Larger tables get a sort-merge join hint. The checkpoint lets Spark split skewed keys on the other side.
    """
    df = checkpoint(df)
    return broadcast(df) if _fits_broadcast(df) else df.hint("merge")


def _fits_broadcast(df: DataFrame) -> bool:
    lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return (
        df.agg(F.sum(sum(lengths, lit(8 + 8 * len(df.columns))))).first()[0] or 0
    ) <= BROADCAST_BYTES


def join_lookup(df: DataFrame, key: Column, table: DataFrame) -> DataFrame:
    """Left join `df` to a lookup table, matching `key` against the table's first column."""
    key_col = make_temp_column_name(df)
    value_cols = table.columns[1:]
    return (
        df.withColumn(key_col, key)
        .drop(*value_cols)
        .join(materialize_lookup(table.toDF(key_col, *value_cols)), key_col, "left")
        .drop(key_col)
    )


def join_sparse_lookup(
    df: DataFrame, key: Column, table: DataFrame, how: str
) -> DataFrame:
    """Join a wide DataFrame (`left` or `left_anti`) to a lookup table that matches few of its rows.

    The table's first column is the join key. A small table is broadcast. For a larger one, only a fixed-size key
    bitmap is broadcast, and the rows it rules out skip the shuffle at the cost of a second scan. A table that would
    saturate the bitmap falls back to a plain sort-merge join.
    """
    key_col = make_temp_column_name(df)
    table = checkpoint(table.toDF(key_col, *table.columns[1:]))
    keyed_df = df.withColumn(key_col, key.cast(table.schema[key_col].dataType))
    if _fits_broadcast(table):
        return keyed_df.join(broadcast(table), key_col, how).drop(key_col)
    if table.count() > 64 * BITMAP_WORDS:
        return keyed_df.join(table.hint("merge"), key_col, how).drop(key_col)
    candidates_df = _join_key_bitmap(keyed_df, table, key_col, "left_semi").join(
        table.hint("merge"), key_col, how
    )
    unmatched_df = _join_key_bitmap(keyed_df, table, key_col, "left_anti").join(
        table.limit(0), key_col, how
    )
    return unmatched_df.union(candidates_df).drop(key_col)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose `column` value appears in `keys_df`, without shuffling `df`. False positives are possible.

    The keys are hashed into a fixed-size bitmap, so the broadcast stays bounded however many keys there are.
    """
    return _join_key_bitmap(df, keys_df, column, "left_semi")


def _join_key_bitmap(
    df: DataFrame, keys_df: DataFrame, column: str, how: str
) -> DataFrame:
    word_index = pmod(xxhash64(column), lit(BITMAP_WORDS))
    bit_index = pmod(F.hash(column), lit(64))
    bits = bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))
    bitmap_df = keys_df.groupBy(word_index.alias("word")).agg(bits.alias("bits"))
    entries_df = bitmap_df.select(
        F.struct("word", "bits").alias(temp_col := make_temp_column_name(df))
    )
    is_set = (col(temp_col)["word"] == word_index) & (
        bit_get(col(temp_col)["bits"], bit_index) == 1
    )
    return df.join(broadcast(entries_df), is_set, how)


def checkpoint_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet to the shared scratch directory and read it back. Files last until the application ends."""
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, purpose)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(files.escape_glob(path))
