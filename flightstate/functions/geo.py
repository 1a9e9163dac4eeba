"""Geospatial expressions for bounding boxes and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, col, cos, floor, lit, nanvl, radians, sin, sqrt

from flightstate.functions import ColumnOrName, as_column
from flightstate.settings import GLOBE, BoundingBox

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def inside(bbox: BoundingBox) -> Column:
    """Check whether a row is in the bounding box. A null coordinate yields null unless the other is out of bounds."""
    return col("latitude").between(bbox.lat_min, bbox.lat_max) & col(
        "longitude"
    ).between(bbox.lon_min, bbox.lon_max)


def has_coordinates() -> Column:
    """Check whether both coordinates are non-null, without validating their range."""
    return col("latitude").isNotNull() & col("longitude").isNotNull()


def has_valid_position() -> Column:
    """Check whether a row has a non-null aircraft ID and valid coordinates."""
    return col("icao24").isNotNull() & inside(GLOBE)


def distance_m(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = sin(radians(as_column(lat_b) - as_column(lat_a)) / 2)
    sin_half_dlon = sin(radians(as_column(lon_b) - as_column(lon_a)) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat_a)) * cos(
        radians(lat_b)
    ) * F.pow(sin_half_dlon, 2)
    # For antipodal points, floating-point error can push the sum slightly above 1, where asin is undefined.
    return 2 * EARTH_RADIUS_M * nanvl(asin(sqrt(haversine)), lit(math.pi / 2))


def to_cartesian() -> dict[str, Column]:
    """Convert a row's position to Earth-centred Cartesian coordinates (x, y, z) in metres.

    A grid over these coordinates has no discontinuity at the antimeridian, and its cells do not shrink at the poles.
    """
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": EARTH_RADIUS_M * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_M * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_M * sin(latitude),
    }


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def grid_index(degrees: ColumnOrName, cells_per_degree: int | Column = 1) -> Column:
    """Return the grid row or column index for a valid coordinate."""
    return floor(as_column(degrees) * cells_per_degree).cast("int")
