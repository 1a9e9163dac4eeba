"""Detect airfields by exact single-linkage clustering of ground reports, without comparing reports pairwise.

Space is divided into voxels small enough that all reports in a voxel are linked. Summary statistics nearly always
determine whether two nearby voxels are linked: they are if their first reports are within the link distance, and
they are not if their bounding boxes are too far apart. Only ambiguous pairs that are not already in the same
connected component are subdivided, until the same two checks resolve them.
"""

import math
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    sqrt,
    struct,
    when,
)

from flightstate.cluster import broadcast_if_small, checkpoint
from flightstate.functions.clock import utc_date
from flightstate.functions.geo import (
    AXES,
    EARTH_RADIUS_M,
    to_cartesian,
    arc_to_chord_m,
    inside,
)
from flightstate.operators.tracks import detect_ground_transitions
from flightstate.primitives.graphs import connected_components
from flightstate.settings import GLOBE

# Maximum distance between linked ground reports, and the minimum number of reports per site.
LINK_DISTANCE_M = 2000.0
MIN_REPORTS = 5

# Bits per axis in a voxel ID, which packs the three grid indices (offset to be positive) into one integer.
AXIS_BITS = 21
SUBDIVISION = 4

# Coordinate precision in metres. Using it as a tolerance guarantees that subdivision terminates.
PRECISION_M = 1e-8


def cluster_ground_sites(
    reports: DataFrame, link_m: float = LINK_DISTANCE_M, min_reports: int = MIN_REPORTS
) -> DataFrame:
    """Return one row per single-linkage cluster of ground reports at threshold `link_m`, with its bounding box."""
    _, sites = _find_sites(reports, arc_to_chord_m(link_m), min_reports)
    return sites.drop("component")


def count_site_movements(
    reports: DataFrame, link_m: float = LINK_DISTANCE_M, min_reports: int = MIN_REPORTS
) -> DataFrame:
    """Count daily take-offs, landings and distinct aircraft for each site found by `cluster_ground_sites`.

    A movement is attributed to the site of its ground report. A spurious `on_ground` flag in mid-air matches no site.
    """
    chord_m = arc_to_chord_m(link_m)
    is_landing = col("on_ground")
    voxels, sites = _find_sites(reports, chord_m, min_reports)
    ground_coords = {
        name: when(is_landing, col(name)).otherwise(col("previous")[name])
        for name in ("latitude", "longitude")
    }
    return (
        _with_voxels(
            detect_ground_transitions(reports, *ground_coords).withColumns(
                ground_coords
            ),
            chord_m,
        )
        .groupBy("node", utc_date("polled_at").alias("analysis_date"), "icao24")
        .agg(
            count_if(~is_landing).alias("takeoffs"),
            count_if(is_landing).alias("landings"),
        )
        .join(voxels.join(sites.select("component", "site_id"), "component"), "node")
        .groupBy("site_id", "analysis_date")
        .agg(
            F.sum("takeoffs").alias("takeoffs"),
            F.sum("landings").alias("landings"),
            count_distinct("icao24").alias("aircraft"),
        )
    )


def _voxel_size(chord_m: float) -> float:
    """Return the side length of a voxel whose diagonal is `chord_m`."""
    return chord_m / math.sqrt(3)


def _with_voxels(df: DataFrame, chord_m: float) -> DataFrame:
    """Filter to rows with valid coordinates, and add their Cartesian position and voxel ID (`node`)."""
    index_offset = 1 << (AXIS_BITS - 1)
    if EARTH_RADIUS_M / _voxel_size(chord_m) > index_offset - 3:
        raise ValueError(f"a link of {chord_m:.1f} m is too short for the grid")
    indices = (floor(col(axis) / _voxel_size(chord_m)) + index_offset for axis in AXES)
    return (
        df.filter(inside(GLOBE))
        .withColumns(to_cartesian())
        .withColumn("node", _encode_voxel_id(*indices))
    )


def _find_sites(
    reports: DataFrame, chord_m: float, min_reports: int
) -> tuple[DataFrame, DataFrame]:
    """Return the occupied voxels and the sites, each labelled with its `component`."""
    points = _with_voxels(
        reports.filter("on_ground").select(
            "state_id", "icao24", "latitude", "longitude"
        ),
        chord_m,
    )
    voxels = _connect_voxels(points, chord_m)
    bbox_aggs = {
        "lat_min": (F.min, "latitude"),
        "lat_max": (F.max, "latitude"),
        "lon_min": (F.min, "longitude"),
        "lon_max": (F.max, "longitude"),
    }
    partial_aggs = points.groupBy("node", "icao24").agg(
        F.min("state_id").alias("state_id"),
        F.count("*").alias("count"),
        *(
            agg_fn(coordinate).alias(name)
            for name, (agg_fn, coordinate) in bbox_aggs.items()
        ),
    )
    components = (
        partial_aggs.join(voxels, "node")
        .groupBy("component")
        .agg(
            F.min("state_id").alias("site_id"),
            F.sum("count").alias("reports"),
            count_distinct("icao24").alias("aircraft"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in bbox_aggs.items()),
        )
    )
    return voxels, components.filter(col("reports") >= min_reports)


def _encode_voxel_id(x: Column | int, y: Column | int, z: Column | int) -> Column | int:
    return (x * (1 << AXIS_BITS) + y) * (1 << AXIS_BITS) + z


def _coordinate_summary() -> Column:
    """Aggregate the minimum, maximum and first (by `state_id`) coordinate on each axis."""
    return struct(
        *(
            struct(
                F.min(axis).alias("low"),
                F.max(axis).alias("high"),
                min_by(axis, "state_id").alias("first"),
            ).alias(axis)
            for axis in AXES
        )
    )


def _prune_pairs_by_bounds(pairs: DataFrame, chord_m: float) -> DataFrame:
    """Drop pairs whose bounding boxes are too far apart, and flag those whose first reports are in range as `linked`."""
    bbox_gaps, sample_deltas = [], []
    for axis in AXES:
        a = col("summary_a")[axis]
        b = col("summary_b")[axis]
        bbox_gaps.append(greatest(a["low"] - b["high"], b["low"] - a["high"], lit(0.0)))
        sample_deltas.append(a["first"] - b["first"])
    lower_bound, upper_bound = (
        sqrt(sum(delta * delta for delta in deltas))
        for deltas in (bbox_gaps, sample_deltas)
    )
    return (
        pairs.filter(lower_bound <= chord_m)
        .withColumn("linked", upper_bound <= chord_m + PRECISION_M)
        .drop("summary_a", "summary_b")
    )


def _connect_voxels(points: DataFrame, chord_m: float) -> DataFrame:
    """Assign each occupied voxel (`node`) to a connected `component`."""
    voxels = checkpoint(points.groupBy("node").agg(_coordinate_summary()))
    # The link distance is under two voxel widths. Non-negative offsets generate each pair once, including self-pairs.
    offsets = [
        offset
        for deltas in product(range(-2, 3), repeat=3)
        if (offset := _encode_voxel_id(*deltas)) >= 0
    ]
    candidates = (
        voxels.toDF("a", "summary_a")
        .withColumn("offset", explode(lit(offsets)))
        .select("a", "summary_a", (col("a") + col("offset")).alias("b"))
        .join(voxels.toDF("b", "summary_b"), "b")
    )
    pairs = checkpoint(_prune_pairs_by_bounds(candidates, chord_m))
    edges = pairs.filter("linked").select("a", "b")
    components = connected_components(edges)
    ambiguous_pairs = (
        pairs.filter(~col("linked"))
        .join(components.toDF("a", "component_a"), "a")
        .join(components.toDF("b", "component_b"), "b")
        .filter(col("component_a") != col("component_b"))
    )
    extra_edges = _resolve_ambiguous_pairs(
        ambiguous_pairs.select("a", "b"), points, chord_m
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def _resolve_ambiguous_pairs(
    pairs: DataFrame, points: DataFrame, chord_m: float
) -> DataFrame:
    """Iteratively subdivide ambiguous voxel pairs and return the pairs that are linked."""

    def cell_key(node_col: str, depth: int) -> Column:
        return array(
            node_col,
            *(
                floor(col(axis) / _voxel_size(chord_m) * SUBDIVISION**depth)
                for axis in AXES
                if depth
            ),
        )

    edges = pairs.limit(0)
    pending = checkpoint(
        pairs.select(
            "a",
            "b",
            cell_key("a", 0).alias("whole_a"),
            cell_key("b", 0).alias("whole_b"),
        )
    )
    for depth in count(1):
        pending_count = pending.count()
        if not pending_count:
            return edges
        parent_cells = pending.select(
            explode(array("whole_a", "whole_b")).alias("whole")
        )
        child_cells = (
            points.withColumn("whole", cell_key("node", depth - 1))
            .join(
                broadcast_if_small(parent_cells, 2 * pending_count),
                "whole",
                "left_semi",
            )
            .groupBy("whole", cell_key("node", depth))
            .agg(_coordinate_summary())
        )
        candidates = pending
        for side in "ab":
            candidates = candidates.join(
                child_cells.toDF(f"whole_{side}", f"part_{side}", f"summary_{side}"),
                f"whole_{side}",
            )
        pruned_pairs = checkpoint(
            _prune_pairs_by_bounds(candidates, chord_m).select(
                "a", "b", "part_a", "part_b", "linked"
            )
        )
        new_edges = pruned_pairs.filter("linked").select("a", "b").distinct()
        edges = edges.union(new_edges)
        pending = checkpoint(
            pruned_pairs.join(new_edges, ["a", "b"], "left_anti")
            .drop("linked")
            .toDF(*pending.columns)
        )
