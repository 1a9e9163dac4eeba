"""Aircraft identity per ICAO address: latest known attributes and callsign history (SCD Type 2)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from flightstate.cluster import checkpoint
from flightstate.functions import is_true, evaluate_once
from flightstate.functions.text import standard_callsign
from flightstate.primitives.sequences import by_aircraft

IDENTITY_FIELDS = ("callsign", "origin_country", "squawk")


def build_registry_entries(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each position to a registry entry. Identity fields are timestamped, so entries merge in any order."""
    return reports.filter(col("icao24").isNotNull()).select(
        *extra_cols,
        "icao24",
        col("polled_at").alias("first_seen"),
        col("polled_at").alias("last_seen"),
        lit(1).alias("reports"),
        *(
            when(
                col(name).isNotNull(),
                struct("polled_at", "state_id", col(name).alias("value")),
            ).alias(name)
            for name in IDENTITY_FIELDS
        ),
    )


def merge_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Merge entries per aircraft and `group_cols`, keeping the latest non-null value of each identity field."""
    return entries.groupBy("icao24", *group_cols).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("reports").alias("reports"),
        *(F.max(name).alias(name) for name in IDENTITY_FIELDS),
    )


def extract_callsign_sightings(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Normalize callsigns and return the positions that have one."""
    sightings = reports.filter(col("icao24").isNotNull()).withColumn(
        "callsign", evaluate_once(standard_callsign())
    )
    return sightings.filter(col("callsign").isNotNull()).select(
        *extra_cols, "icao24", "polled_at", "state_id", "callsign"
    )


def build_callsign_versions(
    sightings: DataFrame, seed_rows: DataFrame | None = None
) -> DataFrame:
    """Build one version per run of consecutive sightings with the same callsign, valid until the next begins.

    Each row of `seed_rows` marks the start of an existing version: its first sighting, with the number of
    `reports` that the row represents.
    """
    rows = sightings.withColumn("reports", lit(1))
    if seed_rows is not None:
        rows = rows.unionByName(seed_rows)
    has_changed = ~col("callsign").eqNullSafe(col("previous.callsign"))
    runs = (
        by_aircraft(rows)
        .with_previous("callsign")
        .runs(
            has_changed,
            callsign=(F.min, "callsign"),
            valid_from=(F.min, "polled_at"),
            reports=(F.sum, "reports"),
        )
    )
    versions = checkpoint(runs.withColumnRenamed("run", "version"))
    ends = versions.select(
        "icao24",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    end_dated = versions.join(ends, ["icao24", "version"], "left")
    return end_dated.select(
        "icao24", "version", "callsign", "valid_from", "valid_to", "reports"
    )


def update_callsign_versions(
    history: DataFrame, existing: DataFrame, new: DataFrame, since: Column
) -> DataFrame:
    """Incrementally update a history built from the `existing` sightings with `new` ones.

    New sightings must not be older than `since`. Versions that ended before `since` are unchanged, and only
    existing sightings at or after it are read.
    """
    is_finalized = is_true(col("valid_to") < since)
    recent = existing.filter(col("polled_at") >= since)
    reopened = (
        history.filter(~is_finalized)
        .groupBy("icao24")
        .agg(
            F.min(struct("version", "callsign", "valid_from")).alias("first"),
            F.sum("reports").alias("reports"),
        )
        .filter(col("first.valid_from") < since)
    )
    seed_rows = reopened.join(
        recent.groupBy("icao24").count(), "icao24", "left"
    ).select(
        "icao24",
        col("first.valid_from").alias("polled_at"),
        lit(0).alias("state_id"),
        "first.callsign",
        (col("reports") - zeroifnull("count")).alias("reports"),
    )
    recomputed = (
        build_callsign_versions(recent.unionByName(new), checkpoint(seed_rows))
        .join(
            reopened.select("icao24", (col("first.version") - 1).alias("settled")),
            "icao24",
            "left",
        )
        .withColumn("version", col("version") + zeroifnull("settled"))
    )
    return history.filter(is_finalized).unionByName(recomputed.drop("settled"))
