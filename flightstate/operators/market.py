"""Market shares and rankings of airlines and countries. Window functions only run on per-operator aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    desc,
    lag,
    rank,
    row_number,
    when,
)

from flightstate.functions.clock import DAY, utc_date, week_start
from flightstate.functions.geo import inside
from flightstate.functions.text import airline
from flightstate.operators.traffic import tally, traffic_totals
from flightstate.settings import VIETNAM, BoundingBox

PERIOD_KEY = ("grain", "period_start")


def _compute_shares(
    daily_counts: DataFrame, operator_col: str, *partition_cols: str
) -> DataFrame:
    """Compute daily and weekly shares. Aircraft are recounted per week because distinct counts are not additive."""
    period_window = Window.partitionBy(*PERIOD_KEY, *partition_cols)
    return (
        daily_counts.withColumn("week", week_start("day"))
        .unpivot(
            [*partition_cols, operator_col, "icao24", "positions"],
            ["day", "week"],
            *PERIOD_KEY
        )
        .groupBy(*PERIOD_KEY, *partition_cols, operator_col)
        .agg(*traffic_totals())
        .withColumns(
            {
                "position_share": col("positions")
                / F.sum("positions").over(period_window),
                "aircraft_share": col("aircraft")
                / F.sum("aircraft").over(period_window),
            }
        )
    )


def compute_airline_shares(positions: DataFrame) -> DataFrame:
    """Compute each airline's daily and weekly share of positions and aircraft."""
    daily_counts = tally(positions, utc_date("polled_at").alias("day"), "callsign")
    return _compute_shares(daily_counts.withColumn("airline", airline()), "airline")


def compute_country_shares(positions: DataFrame) -> DataFrame:
    """Compute each country's daily and weekly shares and its rank by position count."""
    daily_counts = tally(
        positions, utc_date("polled_at").alias("day"), "origin_country"
    )
    rank_window = Window.partitionBy(*PERIOD_KEY).orderBy(desc("positions"))
    return _compute_shares(daily_counts, "origin_country").withColumn(
        "share_rank", rank().over(rank_window)
    )


def compute_operator_shares(daily_counts: DataFrame) -> DataFrame:
    """Compute daily and weekly shares and positions per second for each `country` and `airline` from daily counts."""
    by_operator = daily_counts.unpivot(
        ["day", "icao24", "positions"], ["country", "airline"], "dimension", "operator"
    )
    seconds = when(col("grain") == "day", DAY).otherwise(7 * DAY)
    return _compute_shares(by_operator, "operator", "dimension").withColumn(
        "avg_density", col("positions") / seconds
    )


def rank_top_airlines(
    positions: DataFrame, airspace: BoundingBox = VIETNAM, top_n: int = 10
) -> DataFrame:
    """Return each week's top airlines by distinct aircraft in an airspace, with the previous week's rank and count."""
    weekly = tally(
        positions.filter(inside(airspace)),
        week_start(utc_date("polled_at")).alias("week_start"),
        "callsign",
    )
    rank_window = Window.partitionBy("week_start").orderBy(desc("aircraft"), "airline")
    airline_window = Window.partitionBy("airline").orderBy("week_start")
    has_previous_week = (
        datediff("week_start", lag("week_start").over(airline_window)) == 7
    )
    return (
        weekly.groupBy("week_start", airline().alias("airline"))
        .agg(count_distinct("icao24").alias("aircraft"))
        .filter(col("airline").isNotNull())
        .withColumn("week_rank", row_number().over(rank_window))
        .withColumns(
            {
                "previous_rank": when(
                    has_previous_week, lag("week_rank").over(airline_window)
                ),
                "previous_aircraft": when(
                    has_previous_week, lag("aircraft").over(airline_window)
                ),
            }
        )
        .withColumn("rank_gain", col("previous_rank") - col("week_rank"))
        .filter(col("week_rank") <= top_n)
    )
