"""Traffic counts by country, hour, week and grid cell.

Exact distinct aircraft counts always start with a map-side partial aggregation per aircraft,
so neither a busy country nor a high-volume ICAO address skews the load onto a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    inline,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from flightstate.functions import ColumnOrName
from flightstate.functions.clock import (
    HOUR,
    floor_div,
    hour_start,
    slot,
    slot_start,
    utc_date,
    utc_hour,
    week_start,
)
from flightstate.functions.geo import grid_index, has_valid_position
from flightstate.functions.text import airline

# Heat map resolutions in cells per degree. Each divides the last, so coarse cells roll up from the finest.
ZOOM_LEVELS = (1, 4, 16)
BASELINE_DAYS = 7


def to_positions(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null `icao24` and add the weight `positions` = 1. Duplicates are retained."""
    return reports.filter(col("icao24").isNotNull()).withColumn("positions", lit(1))


def tally(positions: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Pre-aggregate position counts by aircraft and the given columns. The result can replace `positions` downstream."""
    return positions.groupBy(*by, "icao24").agg(F.sum("positions").alias("positions"))


def count_hourly_positions(positions: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Count positions by aircraft, hour and the given columns, with `polled_at` truncated to the hour."""
    return tally(positions, hour_start("polled_at").alias("polled_at"), *by)


def traffic_totals(
    positions_alias: str = "positions", aircraft_alias: str = "aircraft"
) -> tuple[Column, Column]:
    """Return aggregate expressions for total positions and distinct aircraft, with the given aliases."""
    return F.sum("positions").alias(positions_alias), count_distinct("icao24").alias(
        aircraft_alias
    )


def summarize_by_country(
    positions: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count aircraft and positions per day and country of registration, with optional extra aggregates."""
    total_positions, unique_flights = traffic_totals(
        "total_positions", "unique_flights"
    )
    grouped = positions.groupBy(
        *by, utc_date("polled_at").alias("analysis_date"), "origin_country"
    )
    return grouped.agg(unique_flights, total_positions, *extra_aggs)


def density_columns(hour: ColumnOrName) -> list[ColumnOrName]:
    """Return the output columns of the density table. `avg_density` is positions per second over the hour."""
    return [
        utc_date(hour).alias("analysis_date"),
        utc_hour(hour).alias("hour"),
        "flight_count",
        "unique_aircraft",
        (col("flight_count") / HOUR).alias("avg_density"),
    ]


def compute_hourly_density(
    positions: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute position count, distinct aircraft and density per UTC hour, with optional extra aggregates."""
    hourly_totals = positions.groupBy(
        *by, hour_start("polled_at").alias("hour_start")
    ).agg(
        *traffic_totals("flight_count", "unique_aircraft"),
        *(expr.alias(name) for name, expr in extra_aggs.items()),
    )
    return hourly_totals.select(*by, *density_columns("hour_start"), *extra_aggs)


def compute_weekly_density(positions: DataFrame) -> DataFrame:
    """Compute each week's totals, averages over hours with traffic, and peak hour."""
    aircraft_week_window = Window.partitionBy("week_start", "icao24").orderBy(
        "polled_at"
    )
    hourly_totals = (
        count_hourly_positions(positions)
        .withColumn("week_start", week_start(utc_date("polled_at")))
        .withColumn("is_new", row_number().over(aircraft_week_window) == 1)
        .groupBy("week_start", "polled_at")
        .agg(
            F.sum("positions").alias("load"),
            count("*").alias("aircraft"),
            count_if("is_new").alias("new"),
        )
    )
    return hourly_totals.groupBy("week_start").agg(
        F.sum("load").alias("positions"),
        F.sum("new").alias("unique_aircraft"),
        count("*").alias("active_hours"),
        avg("load").alias("avg_hourly_positions"),
        avg("aircraft").alias("avg_hourly_aircraft"),
        min_by("polled_at", struct(-col("load"), "polled_at")).alias("peak_hour"),
        F.max("load").alias("peak_positions"),
    )


def compute_operator_density(positions: DataFrame) -> DataFrame:
    """Compute weekly density for each country and each airline over its active hours."""
    position_counts = count_hourly_positions(
        positions, col("origin_country").alias("country"), "callsign"
    )
    hourly_totals = (
        position_counts.withColumn("airline", airline())
        .unpivot(
            ["polled_at", "icao24", "positions"],
            ["country", "airline"],
            "dimension",
            "operator",
        )
        .groupBy("dimension", "operator", "polled_at")
        .agg(*traffic_totals("load"))
    )
    return hourly_totals.groupBy(
        "dimension", "operator", week_start(utc_date("polled_at")).alias("week_start")
    ).agg(
        F.sum("load").alias("positions"),
        count("*").alias("active_hours"),
        (F.sum("load") / (count("*") * HOUR)).alias("avg_density"),
        avg("aircraft").alias("avg_hourly_aircraft"),
    )


def build_traffic_cube(positions: DataFrame) -> DataFrame:
    """Build a cube of totals by day, country and airline. `rolled_up` is a bitmask of the omitted dimensions."""
    position_counts = tally(
        positions,
        utc_date("polled_at").alias("analysis_date"),
        "origin_country",
        "callsign",
    )
    dimensions = ["analysis_date", "origin_country", "airline"]
    cube = position_counts.withColumn("airline", airline()).cube(*dimensions)
    totals = cube.agg(grouping_id().cast("int").alias("rolled_up"), *traffic_totals())
    return totals.filter(col("positions") > 0).select(
        "rolled_up", *dimensions, "positions", "aircraft"
    )


def build_heat_maps(reports: DataFrame) -> DataFrame:
    """Aggregate traffic per grid cell at each of the `ZOOM_LEVELS`. Only the finest level scans the reports."""
    finest_level = ZOOM_LEVELS[-1]
    partial_aggregates = (
        reports.filter(has_valid_position())
        .groupBy(
            grid_index("latitude", finest_level).alias("y"),
            grid_index("longitude", finest_level).alias("x"),
            "icao24",
        )
        .agg(
            count("*").alias("positions"),
            F.max("baro_altitude").alias("top"),
            F.sum("velocity").alias("velocity_sum"),
            count("velocity").alias("velocities"),
        )
    )
    cells = [
        struct(
            lit(level).alias("cells_per_degree"),
            *(
                floor_div(col(axis), finest_level // level)
                .cast("int")
                .alias(f"cell_{axis}")
                for axis in "yx"
            ),
        )
        for level in ZOOM_LEVELS
    ]
    return (
        partial_aggregates.select("*", inline(array(*cells)))
        .groupBy("cells_per_degree", "cell_y", "cell_x")
        .agg(
            *traffic_totals(),
            F.max("top").alias("max_altitude"),
            try_divide(F.sum("velocity_sum"), F.sum("velocities")).alias(
                "avg_velocity"
            ),
        )
    )


def detect_hourly_anomalies(positions: DataFrame) -> DataFrame:
    """Compare each hour, including hours without traffic, with the same hour's average over the previous seven days."""
    hourly_counts = positions.groupBy(slot("polled_at", HOUR).alias("hour")).agg(
        F.sum("positions").alias("load")
    )
    # Filtering on `load` keeps the subplan identical for both uses of `hourly_counts`, so Spark computes it once.
    hour_range = hourly_counts.filter(col("load") > 0).agg(
        sequence(F.min("hour"), F.max("hour")).alias("hours")
    )
    baseline_window = (
        Window.partitionBy(pmod("hour", lit(24)))
        .orderBy("hour")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    flight_count = col("flight_count")
    baseline = col("baseline")
    return (
        hourly_counts.union(hour_range.select(explode("hours"), lit(0)))
        .groupBy("hour")
        .agg(F.sum("load").alias("flight_count"))
        .withColumns(
            {
                "baseline": avg(flight_count).over(baseline_window),
                "days": count(flight_count).over(baseline_window),
            }
        )
        .filter(col("days") == BASELINE_DAYS)
        .select(
            slot_start("hour", HOUR).alias("hour_start"),
            flight_count,
            baseline,
            try_divide(flight_count, baseline).alias("ratio"),
            when(flight_count > 2 * baseline, "high")
            .when(flight_count < baseline / 2, "low")
            .otherwise("normal")
            .alias("verdict"),
        )
    )
