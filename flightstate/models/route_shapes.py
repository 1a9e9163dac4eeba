"""Cluster flights by path shape, compute each cluster's median path, and detect flights that deviate from it.

The number of routes is not known in advance, so clustering is mode-seeking: the start, middle and end of each path
are snapped to a coarse grid, and each resulting `outline` is linked to the nearest more frequent one within range.
Only distinct outlines are compared, and their number is bounded by geography rather than by the number of flights.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    percentile_approx,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from flightstate.cluster import prepare_skewed_lookup, checkpoint
from flightstate.functions import clamp, is_true
from flightstate.functions.clock import seconds_between, slot
from flightstate.functions.geo import AXES, to_cartesian, has_valid_position
from flightstate.functions.text import callsign_key
from flightstate.operators.tracks import is_reachable
from flightstate.primitives.graphs import connected_components
from flightstate.primitives.neighbours import SALTED_CELL_KEY, find_nearby_pairs
from flightstate.primitives.sequences import Sequences
from flightstate.settings import LEG_GAP_SECONDS

FLIGHT_KEY = ("icao24", "callsign")
ORDER = ("polled_at", "state_id")

# Number of waypoints each path is resampled to.
NUM_WAYPOINTS = 9

# Grid cell size for outlines, and the maximum distance between two linked outlines.
OUTLINE_GRID_M = 10_000
SAME_ROUTE_M = 40_000

# A flight is off route if its deviation exceeds both this distance and this multiple of the route's median deviation.
OFF_ROUTE_M = 10_000
OFF_ROUTE_FACTOR = 3
MIN_ROUTE_FLIGHTS = 3

# Accuracy of the approximate median. The relative rank error is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000


def _make_point(coordinate_fn: Callable[[str], Column]) -> Column:
    return struct(*(coordinate_fn(axis).alias(axis) for axis in AXES))


def _euclidean_distance(a: Column, b: Column) -> Column:
    return sqrt(sum(F.pow(a[axis] - b[axis], 2) for axis in AXES))


def _interpolate_point(a: Column, b: Column, fraction: Column) -> Column:
    return _make_point(lambda axis: a[axis] + (b[axis] - a[axis]) * fraction)


def build_flight_points(reports: DataFrame) -> DataFrame:
    """Return each position fix as a Cartesian `point` with its `flight_id` and an `is_plausible` flag.

    Reports are sessionized into flights by address and callsign (including the empty one), splitting on long gaps.
    A fix is plausible if it is reachable from an adjacent fix in its flight. Fixes are deduplicated first, so
    duplicates cannot validate each other.
    """
    fix_key = (
        coalesce("time_position", slot("polled_at", 1)),
        "latitude",
        "longitude",
        slot("polled_at", LEG_GAP_SECONDS),
    )
    fixes = (
        reports.filter(has_valid_position())
        .groupBy("icao24", callsign_key().alias("callsign"), *fix_key)
        .agg(F.min(struct(*ORDER)).alias("first"))
        .select(*FLIGHT_KEY, "first.*", _make_point(to_cartesian().get).alias("point"))
    )

    def is_within_gap(neighbour: str) -> Column:
        return is_true(
            F.abs(seconds_between(f"{neighbour}.polled_at", "polled_at"))
            <= LEG_GAP_SECONDS
        )

    def is_reachable_from(neighbour: str) -> Column:
        seconds = F.abs(seconds_between(f"{neighbour}.polled_at", "polled_at"))
        return is_within_gap(neighbour) & is_reachable(
            _euclidean_distance(col(f"{neighbour}.point"), col("point")), seconds
        )

    with_neighbours = (
        Sequences.of(checkpoint(fixes), FLIGHT_KEY, ORDER)
        .with_previous("polled_at", "point")
        .with_max_before("opening", when(~is_within_gap("previous"), struct(*ORDER)))
        .with_min_after("next", struct(*ORDER, "point"))
    )
    flight_id = when(is_within_gap("previous"), col("opening.state_id")).otherwise(
        col("state_id")
    )
    is_plausible = is_reachable_from("previous") | is_reachable_from("next")
    points = with_neighbours.rows.withColumns(
        {"flight_id": flight_id, "is_plausible": is_plausible}
    )
    return points.select("flight_id", *FLIGHT_KEY, *ORDER, "point", "is_plausible")


def build_flight_paths(points: DataFrame) -> DataFrame:
    """Return one row per flight, with its `path` resampled to equidistant waypoints so speed and gaps do not affect it.

    Waypoints lie on the polyline through all plausible points. If a flight has no plausible points or never moves,
    its path repeats a single point.
    """
    point = col("point")
    previous = col("previous.point")
    cumulative_m = col("flown")
    # Round to whole metres so that sums are exact and each waypoint falls in exactly one step.
    step_m = zeroifnull(F.round(_euclidean_distance(previous, point)).cast("bigint"))
    polyline = Sequences.of(
        points.filter("is_plausible"), ["flight_id"], ORDER
    ).with_previous("point")
    steps = (
        polyline.with_running_sum("flown", step_m)
        .with_total("length_m", step_m)
        .rows.withColumn("step", step_m)
    )
    # Assign each waypoint to the step that reaches it. The first step also includes the starting waypoint.
    start_pos, end_pos = (
        try_divide(metres * (NUM_WAYPOINTS - 1), "length_m")
        for metres in (cumulative_m - col("step"), cumulative_m)
    )
    first_index = when(start_pos == 0, 0).otherwise(floor(start_pos) + 1)
    last_index = floor(end_pos)
    waypoint = _interpolate_point(
        previous, point, (col("index") - start_pos) / (end_pos - start_pos)
    )
    paths = (
        steps.filter((col("step") > 0) & (first_index <= last_index))
        .withColumn("index", explode(sequence(first_index, last_index)))
        .groupBy("flight_id", "length_m")
        .agg(
            sort_array(collect_list(struct("index", waypoint.alias("at"))))["at"].alias(
                "path"
            )
        )
    )
    flights = points.groupBy("flight_id", *FLIGHT_KEY).agg(
        F.min("polled_at").alias("started_at"),
        F.max("polled_at").alias("ended_at"),
        min_by(point, struct(~col("is_plausible"), *ORDER)).alias("spot"),
    )
    path = coalesce("path", array_repeat("spot", NUM_WAYPOINTS))
    filled_cols = {"length_m": zeroifnull("length_m").cast("double"), "path": path}
    return (
        flights.join(paths, "flight_id", "left").withColumns(filled_cols).drop("spot")
    )


def cluster_routes(reports: DataFrame) -> DataFrame:
    """Assign each flight a `route_id`, its `deviation_m` from the route's median path, and a `verdict`.

    The verdict is 'rare_route' if the route has too few flights for a baseline, otherwise 'off_route' or 'usual'.
    """
    key_waypoints = (
        col("path")[index] for index in (0, NUM_WAYPOINTS // 2, NUM_WAYPOINTS - 1)
    )
    points = checkpoint(build_flight_points(reports))
    flights = checkpoint(build_flight_paths(points)).withColumn(
        "outline", array(*map(_snap_to_grid, key_waypoints))
    )
    agg_exprs = (F.min("flight_id").alias("node"), count("*").alias("flights"))
    outlines = checkpoint(flights.groupBy("outline").agg(*agg_exprs))
    routes = outlines.join(
        connected_components(_link_to_denser_neighbours(outlines)), "node"
    ).select("outline", "component")
    deviations = checkpoint(
        _with_deviations(
            checkpoint(flights.join(routes, "outline").drop("outline")), points
        )
    )

    deviation = col("deviation_m")
    route_medians = deviations.groupBy("route_id").agg(
        _median(deviation).alias("usual_deviation")
    )
    verdict = (
        when(col("route_flights") < MIN_ROUTE_FLIGHTS, "rare_route")
        .when(
            deviation
            > greatest(lit(OFF_ROUTE_M), OFF_ROUTE_FACTOR * col("usual_deviation")),
            "off_route",
        )
        .otherwise("usual")
    )
    return deviations.join(prepare_skewed_lookup(route_medians), "route_id").select(
        *deviations.columns, verdict.alias("verdict")
    )


def _snap_to_grid(at: Column) -> Column:
    return _make_point(lambda axis: floor(at[axis] / OUTLINE_GRID_M) * OUTLINE_GRID_M)


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5, MEDIAN_ACCURACY)


def _with_deviations(flights: DataFrame, points: DataFrame) -> DataFrame:
    """Replace each flight's `component` and `path` with its route columns and `deviation_m`.

    The deviation is the maximum distance from any of the flight's plausible points to the route's median path.
    """

    def median_waypoint(index: int) -> Column:
        return _make_point(lambda axis: _median(col("path")[index][axis]))

    routes = flights.groupBy("component").agg(
        F.min("flight_id").alias("route_id"),
        count("*").alias("route_flights"),
        array(*map(median_waypoint, range(NUM_WAYPOINTS))).alias("usual"),
    )
    with_routes = flights.join(prepare_skewed_lookup(routes), "component")
    start = col("usual")[col("segment")]
    end = col("usual")[col("segment") + 1]
    deviations = (
        points.filter("is_plausible")
        .join(with_routes.select("flight_id", "usual"), "flight_id")
        .withColumn("segment", explode(lit(list(range(NUM_WAYPOINTS - 1)))))
        .withColumns({"start": start, "end": end})
        .groupBy("flight_id", "state_id")
        .agg(
            F.min(_distance_to_segment(col("point"), col("start"), col("end"))).alias(
                "off_path"
            )
        )
        .groupBy("flight_id")
        .agg(F.max("off_path").alias("deviation_m"))
    )
    return (
        with_routes.drop("component", "path", "usual")
        .join(deviations, "flight_id", "left")
        .fillna({"deviation_m": 0})
    )


def _distance_to_segment(at: Column, start: Column, end: Column) -> Column:
    """Return the shortest distance from a point to a line segment."""
    dot_product = sum(
        (at[axis] - start[axis]) * (end[axis] - start[axis]) for axis in AXES
    )
    fraction = clamp(
        try_divide(dot_product, F.pow(_euclidean_distance(start, end), 2)), 0.0, 1.0
    )
    return _euclidean_distance(at, _interpolate_point(start, end, fraction))


def _link_to_denser_neighbours(outlines: DataFrame) -> DataFrame:
    """Link each outline to the nearest more frequent one within range at all three points, or to itself if none is."""
    endpoint_cols = {
        f"{axis}{index}": col("outline")[index][axis]
        for index in (0, 2)
        for axis in AXES
    }
    with_endpoints = outlines.withColumns(endpoint_cols)
    own, other = col("own"), col("other")
    distance = greatest(
        *(
            _euclidean_distance(own["outline"][index], other["outline"][index])
            for index in range(3)
        )
    )
    # Break frequency ties in favour of the lower node ID.
    wins_tie = (other["flights"] == own["flights"]) & (other["node"] <= own["node"])
    # Keep this condition out of the filter: with so many nested fields, the optimizer would take exponential time.
    sort_key = when(
        (other["node"] != own["node"]) & (distance <= SAME_ROUTE_M),
        struct(distance, other["node"]),
    )
    return (
        find_nearby_pairs(
            with_endpoints,
            with_endpoints,
            None,
            dict.fromkeys(endpoint_cols, SAME_ROUTE_M),
        )
        .filter((other["flights"] > own["flights"]) | wins_tie)
        .groupBy(*SALTED_CELL_KEY, own["node"].alias("a"))
        .agg(min_by(other["node"], sort_key).alias("b"))
        .select("a", coalesce("b", "a").alias("b"))
    )
