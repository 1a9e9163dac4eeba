"""Simplify tracks for rendering with the Douglas-Peucker algorithm.

The algorithm splits a track at the point farthest from its chord and recurses on both pieces. Each task processes many
tracks at once. A track too long for one task is processed iteratively, with the same result. In each iteration, a task
loads a piece's head, tail and the convex hull of its middle, and applies all splits that provably lie in the head or tail.
The next split, which lies in the middle, is then found with distributed aggregations.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    hypot,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from flightstate.cluster import prepare_skewed_lookup, checkpoint, has_rows
from flightstate.functions import clamp
from flightstate.functions.clock import utc_date
from flightstate.functions.geo import has_valid_position
from flightstate.primitives.sequences import Sequences

POINTS_PER_PIECE = 200_000
# A long piece's head and tail are shuffled as narrow coordinate rows, so a task can hold this many times as many points of each.
END_FACTOR = 2

# Distances within this tolerance of the maximum count as ties, which resolve to the earliest point.
TIE_TOLERANCE_DEGREES = 1e-12

HEAD, MIDDLE, TAIL = range(3)
ORDER = ("polled_at", "state_id")
POINT_COLUMNS = ("place", "state_id", "longitude", "latitude")


def simplify_tracks(
    reports: DataFrame,
    tolerance: float = 1 / 128,
    points_per_piece: int = POINTS_PER_PIECE,
) -> DataFrame:
    """Return the points needed to approximate each track within `tolerance` degrees, numbered in track order.

    A track consists of the reports for one ICAO address and callsign on one UTC day.
    """
    points = reports.filter(has_valid_position()).select(
        "icao24", "callsign", *ORDER, "longitude", "latitude"
    )
    tracks = points.withColumn(
        "track", struct("icao24", "callsign", utc_date("polled_at").alias("day"))
    )
    long_track_keys = prepare_skewed_lookup(
        tracks.groupBy("track").count().filter(col("count") > points_per_piece)
    )
    if has_rows(long_track_keys):
        short_tracks, long_tracks = (
            tracks.join(long_track_keys, "track", how)
            for how in ("left_anti", "left_semi")
        )
        simplified_long = _simplify_long(
            long_tracks, tolerance, END_FACTOR * points_per_piece
        )
        simplified = _simplify_short(short_tracks, tolerance).unionByName(
            simplified_long
        )
    else:
        simplified = _simplify_short(tracks, tolerance)
    point_number = col("point_number").cast("int")
    return simplified.select(
        "state_id",
        "icao24",
        "callsign",
        "polled_at",
        point_number,
        "longitude",
        "latitude",
    )


def _simplify_short(tracks: DataFrame, tolerance: float) -> DataFrame:
    ordered = (
        tracks.withColumn(
            "point_number",
            row_number().over(Window.partitionBy("track").orderBy(*ORDER)),
        )
        .sortWithinPartitions("track", *ORDER)
        .drop("track")
    )
    return ordered.mapInArrow(
        partial(_simplify_batches, tolerance=tolerance), ordered.schema
    )


def _simplify_long(tracks: DataFrame, tolerance: float, end_points: int) -> DataFrame:
    """Simplify long tracks iteratively. `piece` is a piece's first `state_id`; `place` is the row number within a track."""
    numbered = checkpoint(
        Sequences.of(tracks, ["track"], ORDER).with_row_number("place").rows
    )
    piece_ids = numbered.filter(col("place") == 1).select(
        "track", col("state_id").alias("piece")
    )
    pieces = checkpoint(
        numbered.join(prepare_skewed_lookup(piece_ids), "track").select(
            "piece", *POINT_COLUMNS
        )
    )
    retained_dfs = []
    while has_rows(pieces):
        retained_dfs.append(checkpoint(_split_at_ends(pieces, tolerance, end_points)))
        pieces = checkpoint(
            _split_at_farthest_point(
                pieces, retained_dfs[-1].filter("borders_middle"), tolerance
            )
        )
    simplified = checkpoint(
        numbered.join(reduce(DataFrame.union, retained_dfs), "state_id", "left_semi")
    )
    return (
        Sequences.of(simplified, ["track"], ORDER)
        .with_row_number("point_number")
        .rows.drop("track", "place")
    )


def _split_at_ends(pieces: DataFrame, tolerance: float, end_points: int) -> DataFrame:
    """Return each piece's retained head and tail points. The two flagged `borders_middle` bound the unresolved range."""
    position = col("place")
    bounds = pieces.groupBy("piece").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    part = when(position < col("first") + end_points, HEAD).when(
        position > col("last") - end_points, TAIL
    )
    labelled = pieces.join(prepare_skewed_lookup(bounds), "piece").select(
        *pieces.columns, part.otherwise(MIDDLE).alias("part")
    )
    hulls = checkpoint(
        labelled.filter(col("part") == MIDDLE).mapInArrow(
            _compute_partition_hulls, labelled.schema
        )
    )
    # Replace a hull that is too large for one task with a single NaN placeholder, which prevents any local split.
    oversized_hulls = prepare_skewed_lookup(
        hulls.groupBy("piece").count().filter(col("count") > END_FACTOR * end_points)
    )
    placeholders = oversized_hulls.select(
        "piece", lit(0), lit(0), lit(np.nan), lit(np.nan), lit(MIDDLE)
    )
    ends_and_hulls = (
        labelled.filter(col("part") != MIDDLE)
        .union(hulls.join(oversized_hulls, "piece", "left_anti"))
        .union(placeholders)
    )

    def split_piece(piece: pa.Table) -> pa.Table:
        return _simplify_piece_ends(piece.sort_by("place"), tolerance)

    return ends_and_hulls.groupBy("piece").applyInArrow(
        split_piece, f"{ends_and_hulls.schema.toDDL()}, borders_middle boolean"
    )


def _split_at_farthest_point(
    pieces: DataFrame, boundary_points: DataFrame, tolerance: float
) -> DataFrame:
    """Split the range between each piece's boundary points at its farthest point, if the distance exceeds `tolerance`."""
    point = struct(*POINT_COLUMNS)
    position = col("place")
    chords = boundary_points.groupBy("piece").agg(
        F.min(point).alias("start"), F.max(point).alias("end")
    )
    point_distances = (
        pieces.join(prepare_skewed_lookup(chords), "piece")
        .filter(position.between(col("start.place"), col("end.place")))
        .withColumn("distance", _distance_from_chord())
    )
    max_distances = point_distances.groupBy("piece").agg(
        F.max("distance").alias("greatest")
    )
    pivots = (
        point_distances.join(prepare_skewed_lookup(max_distances), "piece")
        .filter(col("distance") >= col("greatest") - TIE_TOLERANCE_DEGREES)
        .groupBy("piece")
        .agg(F.min(struct(position, "state_id", "distance")).alias("pivot"))
        .filter(col("pivot.distance") > tolerance)
    )
    left_piece_id = when(position <= col("pivot.place"), col("start.state_id"))
    right_piece_id = when(position >= col("pivot.place"), col("pivot.state_id"))
    piece_ids = explode(array_compact(array(left_piece_id, right_piece_id)))
    return point_distances.join(prepare_skewed_lookup(pivots), "piece").select(
        piece_ids.alias("piece"), *POINT_COLUMNS
    )


def _distance_from_chord() -> Column:
    x, y = (col(name) - col(f"start.{name}") for name in ("longitude", "latitude"))
    dx, dy = (
        col(f"end.{name}") - col(f"start.{name}") for name in ("longitude", "latitude")
    )
    projection = clamp(try_divide(x * dx + y * dy, dx * dx + dy * dy), 0.0, 1.0)
    return hypot(x - projection * dx, y - projection * dy)


def _point_segment_distances(
    x: np.ndarray, y: np.ndarray, dx: np.ndarray, dy: np.ndarray
) -> np.ndarray:
    """Return the distance from each point (x, y) to the segment between the origin and (dx, dy)."""
    squared_length = dx * dx + dy * dy
    projection = np.divide(
        x * dx + y * dy, squared_length, out=np.zeros_like(x), where=squared_length > 0
    ).clip(0, 1)
    return np.hypot(x - projection * dx, y - projection * dy)


def _compute_partition_hulls(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each piece's convex hull vertices within a partition. The maximum distance from any segment occurs at a vertex."""
    hulls: dict[int, pa.RecordBatch] = {}
    for batch in batches:
        piece_ids = batch["piece"].to_numpy()
        for piece_id in np.unique(piece_ids):
            points = pa.concat_batches(
                [hulls.get(piece_id, batch[:0]), batch.filter(piece_ids == piece_id)]
            )
            hulls[piece_id] = points.take(
                _convex_hull(
                    points["longitude"].to_pylist(), points["latitude"].to_pylist()
                )
            )
    yield from hulls.values()


def _convex_hull(xs: list[float], ys: list[float]) -> list[int]:
    """Return the indices of the convex hull vertices, using the monotone chain algorithm."""
    order = np.lexsort((ys, xs)).tolist()
    vertices = set()
    for sweep in (order, reversed(order)):
        chain = []
        for c in sweep:
            while len(chain) > 1:
                a, b = chain[-2:]
                if (xs[b] - xs[a]) * (ys[c] - ys[a]) > (ys[b] - ys[a]) * (
                    xs[c] - xs[a]
                ):
                    break
                chain.pop()
            chain.append(c)
        vertices.update(chain)
    return sorted(vertices)


def _simplify_piece_ends(piece: pa.Table, tolerance: float) -> pa.Table:
    """Split a piece while its farthest point is provably in the head or tail, then simplify the ranges split off."""
    in_middle = piece["part"].to_numpy() == MIDDLE
    ends = piece.filter(~in_middle)
    ends_count = len(ends)
    head_count = np.count_nonzero(piece["part"].to_numpy() == HEAD)
    ends_then_hull = pa.concat_tables([ends, piece.filter(in_middle)])
    xs = ends_then_hull["longitude"].to_numpy()
    ys = ends_then_hull["latitude"].to_numpy()
    keep_mask = np.zeros(ends_count, bool)
    boundary_mask = np.zeros(ends_count, bool)
    start, end = 0, ends_count - 1
    keep_mask[[start, end]] = True
    while in_middle.any():
        candidates = np.r_[start:end, ends_count : len(xs)]
        distances = _point_segment_distances(
            xs[candidates] - xs[start],
            ys[candidates] - ys[start],
            xs[end] - xs[start],
            ys[end] - ys[start],
        )
        is_farthest = distances >= distances.max() - TIE_TOLERANCE_DEGREES
        pivot = candidates[is_farthest.argmax()]
        farthest_in_middle = pivot >= head_count and is_farthest[end - start :].any()
        if (
            not is_farthest.any()
            or farthest_in_middle
            or distances[is_farthest.argmax()] <= tolerance
        ):
            boundary_mask[[start, end]] = True
            break
        keep_mask[pivot] = True
        start, end = (pivot, end) if pivot < head_count else (start, pivot)
    outer_indices = (
        np.r_[: start + 1, end:ends_count]
        if boundary_mask.any()
        else np.arange(ends_count)
    )
    retained_indices = outer_indices[
        _douglas_peucker_mask(
            xs[outer_indices], ys[outer_indices], keep_mask[outer_indices], tolerance
        )
    ]
    return ends.append_column("borders_middle", pa.array(boundary_mask)).take(
        retained_indices
    )


def _rebatch_by_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no piece spans more than one table."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_piece_start = len(batch) - batch["point_number"][-1].as_py()
        if last_piece_start > 0 or (last_piece_start == 0 and buffered):
            yield pa.Table.from_batches([*buffered, batch[:last_piece_start]])
            buffered, batch = [], batch[last_piece_start:]
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_piece(batches):
        is_start = table["point_number"].to_numpy() == 1
        is_endpoint = is_start | np.roll(is_start, -1)
        keep_mask = _douglas_peucker_mask(
            table["longitude"].to_numpy(),
            table["latitude"].to_numpy(),
            is_endpoint,
            tolerance,
        )
        indices = np.arange(keep_mask.sum(), dtype=np.int32)
        point_numbers = pa.array(
            indices - np.maximum.accumulate(indices * is_start[keep_mask]) + 1
        )
        field_index = table.schema.get_field_index("point_number")
        yield from table.filter(keep_mask).set_column(
            field_index, table.field(field_index), point_numbers
        ).to_batches()


def _douglas_peucker_mask(
    xs: np.ndarray, ys: np.ndarray, keep_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Update `keep_mask` in place with the additional points to retain. Each iteration splits all unresolved ranges at once."""
    pending = np.flatnonzero(~keep_mask)
    while pending.size:
        run_starts = np.flatnonzero(np.diff(pending, prepend=-1) > 1)
        run_lengths = np.diff(run_starts, append=pending.size)
        start = np.repeat(pending[run_starts] - 1, run_lengths)
        end = np.repeat(pending[run_starts] + run_lengths, run_lengths)
        x = xs[pending] - xs[start]
        y = ys[pending] - ys[start]
        distances = _point_segment_distances(
            x, y, xs[end] - xs[start], ys[end] - ys[start]
        )
        ties = np.flatnonzero(
            distances
            >= np.repeat(np.maximum.reduceat(distances, run_starts), run_lengths)
            - TIE_TOLERANCE_DEGREES
        )
        pivots = ties[np.searchsorted(ties, run_starts)]
        should_split = distances[pivots] > tolerance
        keep_mask[pending[pivots[should_split]]] = True
        pending = pending[np.repeat(should_split, run_lengths) & ~keep_mask[pending]]
    return keep_mask
