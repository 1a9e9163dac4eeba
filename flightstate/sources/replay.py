"""Replay stored tables as streams, to run a streaming job on historical data or rebuild its output."""

import math
from collections.abc import Iterator

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightstate import files
from flightstate.cluster import create_scratch_dir
from flightstate.schemas import TABLE_SCHEMAS
from flightstate.sources.tables import read_table, table_path

# Parquet bytes read per replay micro-batch. The default scales with the number of cores.
BATCH_BYTES_SETTING = "spark.flightstate.replayBatchBytes"
BATCH_BYTES_PER_CORE = 128 * 2**20

# Arrival timestamp column for each table.
ARRIVAL_TIME_COLUMNS = {
    "flight_states": "received_at",
    "flight_messages": "appended_at",
}


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table's files without copying them. Ordering is not guaranteed."""
    if not files.exists(spark, table_path(data_dir, table)):
        raise FileNotFoundError(table_path(data_dir, table))
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxBytesPerTrigger", _get_batch_bytes(spark)
    )
    # The streaming file source rejects a single file path, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def stream_in_order(
    spark: SparkSession, data_dir: str, table: str
) -> Iterator[DataFrame]:
    """Replay a table in chunks ordered by arrival time, yielding the stream after each chunk is added.

    Drain the stream before requesting the next chunk. Files are unordered, so a table larger than one micro-batch
    is copied once, partitioned by arrival time quantile. Rows with the same arrival time stay in the same chunk.
    """
    num_chunks = math.ceil(
        files.total_bytes(spark, table_path(data_dir, table)) / _get_batch_bytes(spark)
    )
    if num_chunks <= 1:
        yield stream_table(spark, data_dir, table)
        return

    df = read_table(spark, data_dir, table).withColumn(
        "arrival", col(ARRIVAL_TIME_COLUMNS[table]).cast("double")
    )
    bucketizer = QuantileDiscretizer(
        numBuckets=num_chunks, inputCol="arrival", outputCol="wave"
    ).fit(df)
    chunked_df = (
        bucketizer.transform(df)
        .withColumn("wave", col("wave").cast("int"))
        .drop("arrival")
    )
    replay_dir = create_scratch_dir(spark, "replay")
    chunked_df.write.partitionBy("wave").parquet(f"{replay_dir}/waves")
    files.make_dirs(spark, f"{replay_dir}/released")
    for chunk_id in range(num_chunks):
        if files.exists(spark, f"{replay_dir}/waves/wave={chunk_id}"):
            files.move(
                spark,
                f"{replay_dir}/waves/wave={chunk_id}",
                f"{replay_dir}/released/{chunk_id}",
            )
            yield spark.readStream.schema(TABLE_SCHEMAS[table]).parquet(
                f"{replay_dir}/released/*"
            )


def _get_batch_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(
            BATCH_BYTES_SETTING,
            str(BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
        )
    )
