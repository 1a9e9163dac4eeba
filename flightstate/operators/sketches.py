"""Approximate aggregations using fixed-size, mergeable sketches, for queries that do not need exact results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from flightstate.functions.clock import utc_date, week_start

# 2**14 registers give a standard error of 0.8 percent in 16 KB.
HLL_PRECISION_BITS = 14

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def aircraft_sketch(precision_bits: int = HLL_PRECISION_BITS) -> Column:
    """Build a HyperLogLog sketch of ICAO addresses. They are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64("icao24"), precision_bits)


def build_daily_sketches(positions: DataFrame) -> DataFrame:
    """Compute the position count and a sketch of distinct aircraft per day and country."""
    return positions.groupBy("origin_country", utc_date("polled_at").alias("day")).agg(
        count("*").alias("positions"), aircraft_sketch().alias("sketch")
    )


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up position counts and distinct aircraft estimates per country at daily, weekly and all-time grain."""
    return (
        daily_sketches.withColumns(
            {"week": week_start("day"), "all": lit(None).cast("date")}
        )
        .unpivot(
            ["origin_country", "positions", "sketch"],
            ["day", "week", "all"],
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "origin_country")
        .agg(
            F.sum("positions").alias("positions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("aircraft_estimate"),
        )
    )


def estimate_descent_quantiles(reports: DataFrame) -> DataFrame:
    """Compute the maximum and approximate p50, p90 and p99 descent rates per 1 km altitude band."""
    rate = -col("vertical_rate")
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        rate, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        reports.filter((col("vertical_rate") < 0) & col("baro_altitude").isNotNull())
        .groupBy(floor(col("baro_altitude") / 1000).alias("band_km"))
        .agg(
            count("*").alias("reports"),
            F.max(rate).alias("max_rate"),
            *(
                quantiles[index].alias(f"p{percentile}_rate")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_addresses(
    positions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every ICAO address with at least `min_share` of a day's reports, and none below half that share.

    A frequent-items sketch that tracks 20 / min_share addresses has an error below a quarter of `min_share`,
    so the threshold is set at three quarters of it. Only sketches are shuffled, never the raw addresses.
    """
    top_k = call_function(
        "approx_top_k", col("icao24"), lit(int(2 / min_share)), lit(int(20 / min_share))
    )
    return (
        positions.groupBy(utc_date("polled_at").alias("analysis_date"))
        .agg(count("*").alias("day_reports"), top_k.alias("top"))
        .select("*", inline("top").alias("icao24", "reports_estimate"))
        .filter(col("reports_estimate") >= 0.75 * min_share * col("day_reports"))
        .select("analysis_date", "icao24", "day_reports", "reports_estimate")
    )
