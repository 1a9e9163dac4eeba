"""Detect losses of separation between airborne aircraft."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, row_number, struct, when

from flightstate.cluster import checkpoint
from flightstate.functions.geo import AXES, to_cartesian, distance_m, has_valid_position
from flightstate.primitives.neighbours import SALTED_CELL_KEY, find_nearby_pairs

FIVE_NAUTICAL_MILES_M = 9260.0

# Identifies a 3D position at a single poll time.
LOCATION_KEY = ("polled_at", "latitude", "longitude", "baro_altitude")


def detect_separation_losses(
    reports: DataFrame,
    horizontal_m: float = FIVE_NAUTICAL_MILES_M,
    vertical_m: float = 300.0,
    min_altitude: float = 500.0,
) -> DataFrame:
    """Return airborne reports too close to other aircraft in the same poll, with their count and the nearest one.

    The spatial search runs once per distinct location, however many reports share it, and only covers nearby cells.
    A report's own aircraft always matches its location, so it is excluded after the join.
    """
    airborne = reports.filter(
        has_valid_position() & ~col("on_ground") & (col("baro_altitude") > min_altitude)
    )
    nearest = when(col("first.icao24") == col("icao24"), col("second")).otherwise(
        col("first")
    )
    return airborne.join(
        _find_conflict_locations(airborne, horizontal_m, vertical_m), list(LOCATION_KEY)
    ).select(
        "state_id",
        "icao24",
        "polled_at",
        (col("aircraft") - 1).alias("close_aircraft"),
        nearest["state_id"].alias("nearest_state_id"),
        nearest["icao24"].alias("nearest_icao24"),
        nearest["distance_m"].alias("distance_m"),
    )


def _find_conflict_locations(
    airborne: DataFrame, horizontal_m: float, vertical_m: float
) -> DataFrame:
    """Find locations with two or more nearby `aircraft`, with reports of the nearest two as `first` and `second`."""
    points = checkpoint(
        airborne.groupBy(*LOCATION_KEY, "icao24").agg(
            F.min("state_id").alias("state_id")
        )
    )
    locations = checkpoint(points.select(*LOCATION_KEY).distinct())
    radii = dict.fromkeys(AXES, horizontal_m) | {"baro_altitude": vertical_m}
    location, point = col("own"), col("other")
    distance = distance_m(
        location["latitude"],
        location["longitude"],
        point["latitude"],
        point["longitude"],
    )
    report = struct(distance.alias("distance_m"), "other.state_id", "other.icao24")
    close_aircraft = (
        find_nearby_pairs(
            locations.withColumns(to_cartesian()),
            points.withColumns(to_cartesian()),
            "polled_at",
            radii,
        )
        .filter(
            (F.abs(location["baro_altitude"] - point["baro_altitude"]) < vertical_m)
            & (distance < horizontal_m)
        )
        .groupBy(
            *SALTED_CELL_KEY,
            *(location[name].alias(name) for name in LOCATION_KEY),
            point["icao24"],
        )
        .agg(F.min(report).alias("report"))
    )
    location_window = Window.partitionBy(*SALTED_CELL_KEY, *LOCATION_KEY)
    distance_window = location_window.orderBy("report")
    ranked = close_aircraft.select(
        *LOCATION_KEY,
        row_number().over(distance_window).alias("rank"),
        col("report").alias("first"),
        lead("report").over(distance_window).alias("second"),
        count("*").over(location_window).alias("aircraft"),
    )
    return ranked.filter((col("rank") == 1) & (col("aircraft") > 1)).drop("rank")
