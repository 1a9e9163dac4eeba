"""Signal history that reconciles the two layers: all lake signals, plus those found only in the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from flightstate.cluster import checkpoint
from flightstate.functions import clamp
from flightstate.functions.clock import DAY, floor_div
from flightstate.operators.layers import SIGNAL_KEY, SIGNAL_VALUES, merge_signals
from flightstate.sinks.tables import replace_partitions
from flightstate.sources.tables import read_table_or_empty

SIGNAL_SCHEMA = (
    "icao24 string, last_contact bigint, found_in string, object_path string, place bigint, "
    "longitude double, latitude double, baro_altitude double, epoch_day bigint"
)

# Signals are partitioned by day of last contact, from 2000 to 2099. Corrupt timestamps outside this range are
# clamped to the first or last partition, since each could otherwise create a partition of its own.
FIRST_DAY, LAST_DAY = 10_957, 47_481


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read all signals merged so far, with the layers each was found in."""
    return read_table_or_empty(spark, path, SIGNAL_SCHEMA).select(
        *SIGNAL_KEY, "found_in", *SIGNAL_VALUES
    )


def merge_into_history(signals: DataFrame, path: str) -> None:
    """Upsert the output of `extract_lake_signals` or `extract_topic_signals`, rewriting only the affected partitions.

    Merges are idempotent and order-independent.
    """
    epoch_day = clamp(floor_div(col("last_contact"), DAY), FIRST_DAY, LAST_DAY)
    incoming = checkpoint(signals)
    affected_days = incoming.agg(collect_set(epoch_day)).first()[0]
    existing = read_table_or_empty(signals.sparkSession, path, SIGNAL_SCHEMA).filter(
        col("epoch_day").isin(affected_days)
    )
    merged = merge_signals(incoming.unionByName(existing.drop("epoch_day")))
    replace_partitions(merged.withColumn("epoch_day", epoch_day), path, ["epoch_day"])
