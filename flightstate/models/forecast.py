"""Forecast a day's hourly traffic for each origin country."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lead,
    lit,
    row_number,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from flightstate.cluster import checkpoint
from flightstate.functions import clamp
from flightstate.functions.clock import EPOCH, utc_date, utc_hour

# Weight, in days, of the prior that shrinks a weekday's traffic level toward the overall mean.
WEEKDAY_PRIOR_DAYS = 2

# Minimum number of days needed to distinguish an outlier day from a typical one.
MIN_COMPARISON_DAYS = 3


def forecast_traffic(
    positions: DataFrame, forecast_date: date | None = None
) -> DataFrame:
    """Forecast a date's hourly traffic from earlier days, alongside the actual and previous-day counts.

    Defaults to the last complete date. Each country's hourly means are shrunk toward the pooled profile, scaled to
    its volume. The more its own profile differs relative to day-to-day noise, the more weight that profile gets.
    """
    counts = checkpoint(
        positions.groupBy(
            "origin_country",
            utc_date("polled_at").alias("day"),
            utc_hour("polled_at").alias("hour"),
        ).agg(F.sum("positions").alias("load"))
    )
    day = col("day")
    load = col("load")
    winsorized_load = col("usual_load")
    if forecast_date is None:
        forecast_date = (counts.agg(F.max(day)).first()[0] or EPOCH.date()) - timedelta(
            days=1
        )
    is_training = day < forecast_date
    counts = _with_winsorized_load(counts, is_training)
    num_days, daily_mean, weekday_factor = _traffic_level(
        counts.filter(is_training), forecast_date
    )

    def sum_if(condition: Column, value: Column) -> Column:
        return zeroifnull(F.sum(when(condition, value)))

    country_hour_grid = (
        counts.select("origin_country")
        .distinct()
        .withColumn("hour", explode(lit(list(range(24)))))
    )
    hourly_stats = (
        counts.unionByName(country_hour_grid, allowMissingColumns=True)
        .groupBy("origin_country", "hour")
        .agg(
            sum_if(day == forecast_date, load).alias("actual"),
            sum_if(day == forecast_date - timedelta(days=1), load).alias(
                "previous_day"
            ),
            sum_if(is_training, load).alias("trained_on"),
            (sum_if(is_training, winsorized_load) / num_days).alias("own"),
            (sum_if(is_training, winsorized_load * winsorized_load) / num_days).alias(
                "mean_square"
            ),
        )
    )
    country_window = Window.partitionBy("origin_country")
    country_mean = col("own")
    pooled_mean = col("pooled")
    sampling_variance = try_divide(
        F.sum(col("mean_square") - country_mean * country_mean).over(country_window),
        lit(num_days - 1),
    )
    country_weight = clamp(
        1
        - try_divide(
            sampling_variance,
            F.sum(F.pow(country_mean - pooled_mean, 2)).over(country_window),
        ),
        0.0,
        1.0,
    )
    return (
        hourly_stats.withColumn(
            "hour_share",
            F.sum(country_mean).over(Window.partitionBy("hour")) / daily_mean,
        )
        .withColumns(
            {
                "level": F.sum(country_mean).over(country_window),
                "trained_on": F.sum("trained_on").over(country_window),
            }
        )
        .filter(col("trained_on") > 0)
        .withColumn("pooled", col("level") * col("hour_share"))
        .select(
            "origin_country",
            "hour",
            lit(forecast_date).alias("forecast_date"),
            "actual",
            "previous_day",
            (
                (country_weight * country_mean + (1 - country_weight) * pooled_mean)
                * weekday_factor
            ).alias("forecast"),
        )
    )


def _with_winsorized_load(counts: DataFrame, is_training: Column) -> DataFrame:
    """Add `usual_load`, winsorized across days: for each hour, the busiest day is scaled down to the second busiest.

    This preserves recurring peaks of any size while preventing a single-day spike from distorting the forecast.
    """
    training_counts = counts.filter(is_training)
    if training_counts.select("day").distinct().count() < MIN_COMPARISON_DAYS:
        return counts.withColumn("usual_load", col("load").cast("double"))
    rank_window = Window.partitionBy("hour").orderBy(desc("total"), "day")
    next_highest_total = lead("total", default=0).over(rank_window)
    weight = when(
        row_number().over(rank_window) == 1, next_highest_total / col("total")
    ).otherwise(1.0)
    weights = (
        training_counts.groupBy("day", "hour")
        .agg(F.sum("load").alias("total"))
        .withColumn("weight", weight)
    )
    return counts.join(weights, ["day", "hour"], "left").withColumn(
        "usual_load", col("load") * col("weight")
    )


def _traffic_level(counts: DataFrame, forecast_date: date) -> tuple[int, float, float]:
    """Return the number of days with traffic, their mean traffic, and the forecast date's weekday seasonality factor."""
    is_same_weekday = weekday("day") == forecast_date.weekday()
    daily_totals = counts.groupBy("day").agg(F.sum("usual_load").alias("load"))
    num_days, daily_mean, weekday_count, weekday_load = daily_totals.agg(
        count("*"),
        avg("load"),
        count_if(is_same_weekday),
        F.sum(when(is_same_weekday, col("load")).otherwise(0)),
    ).first()
    if not daily_mean:
        return 1, 1.0, 1.0
    return (
        num_days,
        daily_mean,
        (weekday_load / daily_mean + WEEKDAY_PRIOR_DAYS)
        / (weekday_count + WEEKDAY_PRIOR_DAYS),
    )
