"""Corpus table readers and settings shared by the predefined queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from flightstate import files
from flightstate.sources.tables import MIN_SPLIT_BYTES, table_path

TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 1024


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages` or `embeddings`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_texts(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table for expensive text processing. Repartition only if it is too small to give each core a split."""
    df = read(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.total_bytes(spark, table_path(data_dir, table_name))
        < num_cores * MIN_SPLIT_BYTES
    )
    return df.repartition(num_cores) if is_small else df


def is_held_out() -> Column:
    """Return whether a row's `doc_id` is in the held-out test split (one third of the documents)."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out test split."""
    return read(spark, data_dir, "labels").filter(~is_held_out())


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the corpus tokenizer's path. `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
