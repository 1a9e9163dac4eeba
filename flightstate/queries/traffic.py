"""Queries on traffic volume and market share."""

from pyspark.sql import DataFrame, SparkSession

from flightstate.cluster import create_scratch_dir
from flightstate.operators import areas, market, sketches, traffic
from flightstate.plans import archives, summaries
from flightstate.settings import SOUTHEAST_ASIA
from flightstate.sources.tables import read_reports, read_table


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.to_positions(read_reports(spark, data_dir))


def country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aircraft and positions per origin country and day.

    Country names are not normalized, and reports with no country are grouped separately. Late-arriving reports
    are attributed to their poll date.
    """
    return traffic.summarize_by_country(_positions(spark, data_dir))


def hourly_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the position count, aircraft count and positions per second for each hour.

    Hours with no positions are omitted. The rate always uses 3,600 seconds, even for partially covered hours.
    """
    return traffic.compute_hourly_density(_positions(spark, data_dir))


def density_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by week and identify each week's peak hour.

    Averages exclude hours with no traffic. Distinct aircraft are counted per week, not summed from hourly counts.
    """
    return traffic.compute_weekly_density(_positions(spark, data_dir))


def density_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly average traffic density for each country and each airline.

    Averages include only the hours in which the country or airline was active, so small operators are comparable.
    """
    return traffic.compute_operator_density(_positions(spark, data_dir))


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build traffic heat maps at three zoom levels.

    Returns one row per non-empty cell at 1, 4 and 16 cells per degree, with its position count, aircraft count,
    maximum altitude and mean speed.
    """
    return traffic.build_heat_maps(read_reports(spark, data_dir))


def density_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose traffic is far above or below the trailing seven-day baseline.

    The baseline is the mean for the same hour over the previous seven days. Traffic above twice the baseline is
    'high' and below half is 'low'. Hours with no traffic count as zero, so outages are detected.
    """
    return traffic.detect_hourly_anomalies(_positions(spark, data_dir))


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over day, country and airline for drill-down with exact aircraft counts.

    Distinct counts are not additive, so all subtotals are precomputed. `rolled_up` is a bitmask of the rolled-up
    dimensions: 4 for day, 2 for country and 1 for airline.
    """
    return traffic.build_traffic_cube(_positions(spark, data_dir))


def airline_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's daily and weekly market share.

    Position shares and aircraft shares each sum to 1 per period. Reports whose callsign does not identify an
    airline are grouped separately.
    """
    return market.compute_airline_shares(_positions(spark, data_dir))


def country_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin country's daily and weekly market share and rank.

    Shares are computed for both positions and aircraft. Ranking is by position count, and ties get the same rank.
    """
    return market.compute_country_shares(_positions(spark, data_dir))


def airline_rank_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten airlines in the monitored airspace, with their week-over-week rank change.

    Airlines are ranked by distinct aircraft count, then by name. The previous week's rank is included even if it
    was outside the top ten.
    """
    return market.rank_top_airlines(_positions(spark, data_dir))


def box_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic and peak load for each monitored bounding box.

    A position counts toward every box that contains it. The peak is the day's earliest poll with the most aircraft.
    """
    return areas.aggregate_box_traffic(
        _positions(spark, data_dir), read_table(spark, data_dir, "airspace_boxes")
    )


def region_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports in the batch layer's region, partitioned by day, and return them.

    The region is Southeast Asia, and `in_vietnam` flags reports inside the monitored airspace.
    """
    return archives.store_region(
        read_reports(spark, data_dir),
        SOUTHEAST_ASIA,
        create_scratch_dir(spark, "region"),
    )


def late_rows_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all daily loads, backfilling late-arriving reports, and return the daily country summary.

    Each load covers one arrival date and overwrites only the dates it has reports for. Each row also records how
    many of its positions arrived on a later day, and across how many loads.
    """
    output_dir = create_scratch_dir(spark, "countries")
    summaries.run_country_refresh(read_reports(spark, data_dir), output_dir)
    return summaries.country_history(spark, output_dir).read()


def approx_aircraft_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct aircraft per country using only stored daily sketches.

    Sketches merge without double-counting aircraft, with a standard error below 1%. Position counts are exact.
    """
    daily_sketches = archives.store_sketches(
        read_reports(spark, data_dir), create_scratch_dir(spark, "sketches")
    )
    return sketches.roll_up_sketches(daily_sketches)


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter addresses, such as factory defaults, that send at least 1% of a day's reports.

    Counts come from a fixed-size sketch. There are no false negatives, but addresses just below 1% may be included.
    """
    return sketches.find_heavy_hitter_addresses(_positions(spark, data_dir))
