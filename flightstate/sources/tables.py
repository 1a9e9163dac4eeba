"""Read Parquet tables with explicit schemas."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from flightstate import files
from flightstate.schemas import TABLE_SCHEMAS

# Spark's minimum input split size.
MIN_SPLIT_BYTES = 4 * 2**20


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table defined in `schemas.TABLE_SCHEMAS`. `<table>.parquet` may be a file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_for_parsing(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with enough partitions to spread expensive text parsing across all cores.

    The table is repartitioned only if it is too small to provide one input split per core.
    """
    df = read_table(spark, data_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        files.total_bytes(spark, table_path(data_dir, table))
        < num_cores * MIN_SPLIT_BYTES
    )
    return df.repartition(num_cores) if is_small else df


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed report history from `flight_states`."""
    return read_table(spark, data_dir, "flight_states")


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in fields))
        .limit(0)
    )


def read_table_or_empty(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame with the given schema if it does not exist yet."""
    empty_df = empty_table(spark, schema)
    if not files.exists(spark, path):
        return empty_df
    return (
        spark.read.schema(schema)
        .format(file_format)
        .load(path)
        .select(*empty_df.columns)
    )


def list_partition_dates(spark: SparkSession, pattern: str, column: str) -> list[date]:
    """Return the distinct values of a date partition column in directories matching a glob, in ascending order."""
    partition_dirs = files.glob(spark, pattern)
    return sorted(
        {
            date.fromisoformat(directory.rpartition(f"/{column}=")[2][:10])
            for directory in partition_dirs
        }
    )


def read_partitions(
    spark: SparkSession, path: str, schema: str, column: str, values: Collection
) -> DataFrame:
    """Read the top-level partitions with the given values, such as dates, without listing other partitions."""
    partition_dirs = [
        directory
        for value in values
        if files.exists(spark, directory := f"{path}/{column}={value}")
    ]
    empty_df = empty_table(spark, schema)
    if not partition_dirs:
        return empty_df
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_dirs)
        .select(*empty_df.columns)
    )
