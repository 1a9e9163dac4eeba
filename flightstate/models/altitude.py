"""Impute missing GNSS altitudes from barometric altitude. The relationship varies with the weather, so it is fit daily."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    regr_intercept,
    regr_slope,
    when,
    zeroifnull,
)

from flightstate.cluster import prepare_skewed_lookup
from flightstate.functions.clock import utc_date


def fill_geo_altitudes(reports: DataFrame) -> DataFrame:
    """Return the daily least-squares coefficients and `geo_estimate` for each report with only a barometric altitude."""
    baro_reports = reports.filter(col("baro_altitude").isNotNull()).withColumn(
        "analysis_date", utc_date("polled_at")
    )
    has_variance = F.min("baro_altitude") < F.max("baro_altitude")
    daily_fits = prepare_skewed_lookup(
        baro_reports.filter(col("geo_altitude").isNotNull())
        .groupBy("analysis_date")
        .agg(
            count("*").alias("training_rows"),
            when(has_variance, regr_slope("geo_altitude", "baro_altitude")).alias(
                "slope"
            ),
            when(has_variance, regr_intercept("geo_altitude", "baro_altitude")).alias(
                "intercept"
            ),
        )
    )
    return (
        baro_reports.filter(col("geo_altitude").isNull())
        .join(daily_fits, "analysis_date", "left")
        .select(
            "state_id",
            "analysis_date",
            zeroifnull("training_rows").alias("training_rows"),
            "slope",
            "intercept",
            (col("intercept") + col("slope") * col("baro_altitude")).alias(
                "geo_estimate"
            ),
        )
    )
