"""Data quality of the stored history: null and invalid values, duplicates, callsign variants and receiver coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    size,
    struct,
    trim,
)

from flightstate.functions.clock import utc_date
from flightstate.functions.text import clean_callsign
from flightstate.schemas import FEED_FIELDS

FIX_KEY = ("icao24", "time_position", "latitude", "longitude")


def _validity_rules() -> dict[str, Column]:
    return {
        "icao24": col("icao24").rlike(r"^[0-9a-f]{6}\z"),
        "callsign": trim("callsign") != "",
        "origin_country": trim("origin_country") != "",
        "longitude": col("longitude").between(-180, 180),
        "latitude": col("latitude").between(-90, 90),
        "velocity": col("velocity") >= 0,
        "true_track": col("true_track").between(0, 360),
        "squawk": col("squawk").rlike(r"^[0-7]{4}\z"),
        "position_source": col("position_source").between(0, 3),
    }


def profile_fields(reports: DataFrame) -> DataFrame:
    """Count null and invalid values per feed field and day in a single pass."""
    rules = _validity_rules()
    field_metrics = [
        struct(
            lit(field).alias("field"),
            count("*").alias("reports"),
            count_if(isnull(field)).alias("null_count"),
            (count_if(~rules[field]) if field in rules else lit(0)).alias(
                "invalid_count"
            ),
        )
        for field in FEED_FIELDS
    ]
    valid_count = col("reports") - col("null_count") - col("invalid_count")
    return (
        reports.groupBy(utc_date("polled_at").alias("analysis_date"))
        .agg(array(*field_metrics).alias("fields"))
        .select("analysis_date", inline("fields"))
        .withColumn("good_share", valid_count / col("reports"))
    )


def count_callsign_variants(reports: DataFrame) -> DataFrame:
    """Count reports per raw callsign and include its cleaned value under both ingestion rules."""
    return (
        reports.groupBy("callsign")
        .count()
        .select(
            col("callsign").alias("raw_callsign"),
            clean_callsign("callsign").alias("cleaned"),
            clean_callsign("callsign", blank_to_null=True).alias("cleaned_or_null"),
            col("count").alias("reports"),
        )
    )


def deduplicate_position_fixes(reports: DataFrame) -> DataFrame:
    """Return one row per position fix, based on its earliest report. The feed repeats a fix until it has a new one."""
    for column in FIX_KEY:
        reports = reports.filter(col(column).isNotNull())
    fixes = reports.groupBy(*FIX_KEY).agg(
        F.min(struct("polled_at", "state_id", "baro_altitude")).alias("first"),
        F.max("polled_at").alias("last_polled_at"),
        count("*").alias("reports"),
    )
    first_polled_at = col("first.polled_at").alias("first_polled_at")
    return fixes.select(
        "first.state_id",
        *FIX_KEY,
        "first.baro_altitude",
        first_polled_at,
        "last_polled_at",
        "reports"
    )


def compute_receiver_coverage(reports: DataFrame) -> DataFrame:
    """Compute coverage metrics per receiver, including the number of reports no other receiver picked up."""
    receivers = array_except("sensors", array(lit(None)))
    daily_coverage = (
        reports.select("icao24", "polled_at", receivers.alias("receivers"))
        .select(
            "icao24",
            "polled_at",
            size("receivers").alias("heard_by"),
            explode("receivers").alias("sensor_id"),
        )
        .groupBy("sensor_id", "icao24", utc_date("polled_at").alias("day"))
        .agg(
            count("*").alias("heard"),
            count_if(col("heard_by") == 1).alias("heard_alone"),
            F.min("polled_at").alias("first_at"),
            F.max("polled_at").alias("last_at"),
        )
    )
    return daily_coverage.groupBy("sensor_id").agg(
        F.sum("heard").alias("reports"),
        F.sum("heard_alone").alias("sole_reports"),
        count_distinct("icao24").alias("aircraft"),
        F.min("first_at").alias("first_heard"),
        F.max("last_at").alias("last_heard"),
        count_distinct("day").alias("active_days"),
    )
