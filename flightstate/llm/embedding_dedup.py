"""Near-duplicate detection for embeddings using an exact subspace pigeonhole join."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    inline,
    lit,
    mode,
    size,
    struct,
    when,
    xxhash64,
)

from flightstate.cluster import checkpoint
from flightstate.llm import subspaces
from flightstate.llm.cells import group_shard_pairs, shard_cells_with_replicas
from flightstate.llm.components import find_connected_components, union_groups
from flightstate.llm.frames import limit_arrow_batches

MAX_VALUES_PER_SHARD = 2**21
LEAF_ROWS = 256
PROBE_ROWS = 1024
# Above this candidate density, one matrix multiplication is cheaper than a dot product per pair.
DENSITY_THRESHOLD = 1 / 32
CELL_KEY = ("dims", "block", "cell")
GRID_ASSIGNMENT_SCHEMA = (
    "node bigint, copies bigint, dims int, vector binary, point binary, "
    "places array<struct<block: bigint, cell: bigint, home: boolean>>"
)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_dims: int | None = None,
    values_per_shard: int = MAX_VALUES_PER_SHARD,
) -> DataFrame:
    """Match all vectors (`vec_id`, `embedding`) whose double-precision cosine similarity is at least `threshold`.

    Returns one row per id: `vec_id`, `n_links` (the number of other vectors it matches directly), `component_id`
    (the smallest id in its connected component) and `kept` (whether `vec_id` equals `component_id`).

    Vectors are rotated and split into blocks of `block_dims` dimensions. Each block is range-joined on a grid using
    its share of the squared distance budget, which yields no false negatives, and candidates are verified exactly.
    Identical vectors are deduplicated before the join. Skewed cells are split into shards of about
    `values_per_shard` values, and each task returns counts and a spanning forest instead of pairs. Lower thresholds
    produce more candidate pairs. The block size never affects the result; the default minimizes vector replication.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are invalid and match nothing.
    Vectors of different lengths never match. Rows with the same id are deduplicated to their smallest valid vector.
    Rows with a null id are dropped. Other columns are ignored.
    """
    if not -1 <= threshold <= 1 or (block_dims is not None and block_dims < 1):
        raise ValueError("threshold must be from -1 to 1, and block_dims at least 1")
    limit_arrow_batches(embeddings.sparkSession)
    vectors_by_id = checkpoint(
        embeddings.filter(col("vec_id").isNotNull())
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(_null_if_invalid(col("embedding"))).alias("vector"))
        .withColumn("digest", _vector_digest(col("vector"), col("vec_id")))
    )
    distinct_vectors = checkpoint(
        vectors_by_id.filter(col("vector").isNotNull())
        .groupBy("digest")
        .agg(
            any_value("vector").alias("vector"),
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
        )
    )
    matches = checkpoint(
        _join_blocks(distinct_vectors, threshold, block_dims, values_per_shard)
    )
    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = find_connected_components(
        matches.filter(col("node") != col("leader")).select("node", "leader")
    )
    node_stats = distinct_vectors.join(match_counts.hint("merge"), "node", "left").join(
        components.hint("merge"), "node", "left"
    )
    component = coalesce("component", "node", "vec_id")
    return vectors_by_id.join(
        node_stats.fillna({"partners": 0}).hint("merge"), "digest", "left"
    ).select(
        "vec_id",
        coalesce(col("partners") + col("copies") - 1, lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def _null_if_invalid(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return when(is_finite & exists(vector, lambda value: value != 0), vector)


def _vector_digest(vector: Column, vec_id: Column) -> Column:
    """Hash a vector to a 128-bit join key. Null vectors are salted with their id to avoid skew."""
    return struct(
        *(xxhash64(lit(seed), vector, when(vector.isNull(), vec_id)) for seed in (0, 1))
    )


def _unpack_matrix(column: pa.ChunkedArray, dtype_kind: str, dims: int) -> np.ndarray:
    """Decode a binary column of packed vectors into a matrix, inferring the item size from the row length."""
    _, _, packed = pa.concat_arrays(column.chunks).buffers()
    return np.frombuffer(
        packed, f"{dtype_kind}{len(column[0].as_py()) // dims}", len(column) * dims
    ).reshape(-1, dims)


def _join_blocks(
    distinct_vectors: DataFrame,
    threshold: float,
    block_dims: int | None,
    values_per_shard: int,
) -> DataFrame:
    """Self-join each block, returning per task a `node`'s match count (`partners`) and union-find root (`leader`)."""
    total_values, mode_dims = (
        distinct_vectors.agg(F.sum(size("vector")), mode(size("vector")))
        .fillna(1)
        .first()
    )
    num_splits = max(2, math.ceil(math.log2(2 * total_values / values_per_shard)))
    block_dims = block_dims or subspaces.choose_block_dims(
        mode_dims, threshold, num_splits
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = np.empty(0)
        for batch in batches:
            for dims in pc.unique(batch["dims"]).to_pylist():
                rotation = (
                    rotation
                    if len(rotation) == dims
                    else subspaces.build_rotation_matrix(dims)
                )
                sub_batch = batch.filter(pc.equal(batch["dims"], dims))
                yield _assign_grid_cells(
                    sub_batch,
                    rotation,
                    subspaces.split_into_blocks(dims, block_dims, threshold),
                    num_splits,
                )

    def join_shard_pair(table: pa.Table) -> pa.Table:
        blocks = subspaces.split_into_blocks(
            table["dims"][0].as_py(), block_dims, threshold
        )
        return _join_cell(table, blocks[: table["block"][0].as_py() + 1], threshold)

    with_dims = distinct_vectors.select(
        "node", "copies", size("vector").alias("dims"), "vector"
    )
    assignments = checkpoint(with_dims.mapInArrow(assign_cells, GRID_ASSIGNMENT_SCHEMA))
    exploded = assignments.select("*", inline("places")).drop("places")
    shards = shard_cells_with_replicas(
        exploded, CELL_KEY, ceil(values_per_shard / col("dims"))
    )
    return group_shard_pairs(shards, CELL_KEY).applyInArrow(
        join_shard_pair, "node bigint, partners bigint, leader bigint"
    )


def _assign_grid_cells(
    batch: pa.RecordBatch,
    rotation: np.ndarray,
    blocks: list[subspaces.Block],
    num_splits: int,
) -> pa.RecordBatch:
    """Assign vectors to grid cells in every block, returning rows of `GRID_ASSIGNMENT_SCHEMA`.

    Each row holds the packed `vector`, its packed rotated `point`, and its cell assignments in `places`.
    """
    vectors = (
        batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    )
    vectors = vectors if vectors.dtype == np.float32 else vectors.astype(np.float64)
    points = subspaces.rotate_and_quantize(vectors, rotation)
    block_assignments = [
        subspaces.assign_to_grid(points, block, num_splits) for block in blocks
    ]
    row, cell, is_home = map(np.concatenate, zip(*block_assignments))
    block = np.repeat(
        np.arange(len(blocks)),
        [len(assignments[0]) for assignments in block_assignments],
    )
    order = np.argsort(row, kind="stable")
    assignments = pa.StructArray.from_arrays(
        [block[order], cell[order], is_home[order]], ["block", "cell", "home"]
    )
    offsets = np.searchsorted(row[order], np.arange(len(points) + 1))
    batch = batch.drop_columns("vector").append_column(
        "vector", pa.array(map(bytes, vectors))
    )
    batch = batch.append_column("point", pa.array(map(bytes, points)))
    return batch.append_column("places", pa.ListArray.from_arrays(offsets, assignments))


def _join_cell(
    table: pa.Table, blocks: list[subspaces.Block], threshold: float
) -> pa.Table:
    """Join one or two shards of a cell on the last block, excluding pairs found by an earlier block."""
    nodes, copies, is_home, shard = (
        table[name].to_numpy() for name in ("node", "copies", "home", "shard")
    )
    dims = table["dims"][0].as_py()
    points = _unpack_matrix(table["point"], "i", dims).astype(np.float32)
    verifier = _CosineCheck.of(_unpack_matrix(table["vector"], "f", dims), threshold)
    match_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    shard_ids = {table["low"][0].as_py(), table["high"][0].as_py()}
    for probes, leaf, candidates in _range_join(
        points, is_home, shard, shard_ids, blocks[-1]
    ):
        left, right = _find_new_pairs(
            probes,
            leaf,
            verifier.confirm(probes, leaf, candidates),
            points,
            blocks[:-1],
        )
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        union_groups(roots, left, right)
    return pa.table(
        {"node": nodes, "partners": match_counts, "leader": nodes[roots]}
    ).filter(match_counts > 0)


def _find_new_pairs(
    left: np.ndarray,
    right: np.ndarray,
    matches: np.ndarray,
    points: np.ndarray,
    earlier_blocks: list[subspaces.Block],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs in a `left` by `right` match matrix, excluding those found by an earlier block."""
    for block in earlier_blocks:
        if matches.any():
            left, matches = left[has_match := matches.any(axis=1)], matches[has_match]
            matches &= ~block.close(points[left, block.axes], points[right, block.axes])
    row, column = _sparse_nonzero(matches)
    return left[row], right[column]


def _sparse_nonzero(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute `np.nonzero` several times faster for a sparse matrix by skipping eight zero entries at a time."""
    packed = np.packbits(matrix)
    byte_idx = np.flatnonzero(packed != 0)
    bit_idx = np.flatnonzero(np.unpackbits(packed[byte_idx]).view(bool))
    return np.divmod(byte_idx[bit_idx >> 3] * 8 + (bit_idx & 7), matrix.shape[1])


def _range_join(
    points: np.ndarray,
    is_home: np.ndarray,
    shard: np.ndarray,
    shard_ids: set[int],
    block: subspaces.Block,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (left indices, right indices, candidate mask) for pairs within the block's distance budget.

    Each pair is emitted once, and only if at least one of its rows is in its home cell. With two `shard_ids`, only
    cross-shard pairs are emitted. Each leaf is compared only with rows within range of its bounding box.
    """
    points = np.ascontiguousarray(points[:, block.axes])
    points_by_axis = points.T.copy()
    pending = np.ones(len(points), bool)
    for shard_id in shard_ids:
        is_probe_side = (shard != shard_id) | (len(shard_ids) == 1)
        for leaf in subspaces.split_into_leaves(
            points, np.flatnonzero(is_home & (shard == shard_id)), LEAF_ROWS
        ):
            leaf_points = points[leaf]
            pending[leaf] = False
            if len(shard_ids) == 1:
                yield leaf, leaf, np.triu(block.close(leaf_points, leaf_points), 1)
            nearby_idx = np.flatnonzero(
                pending & is_probe_side & block.reaches(points_by_axis, leaf_points)
            )
            for start in range(0, len(nearby_idx), PROBE_ROWS):
                probes = nearby_idx[start : start + PROBE_ROWS]
                yield probes, leaf, block.close(points[probes], leaf_points)


@dataclass(frozen=True)
class _CosineCheck:
    """Exact cosine similarity verification of candidate pairs, using the original unquantized vectors."""

    vectors: np.ndarray
    squares: np.ndarray
    threshold: float

    @classmethod
    def of(cls, vectors: np.ndarray, threshold: float) -> "_CosineCheck":
        vectors = subspaces.rescale_vectors(vectors)
        return cls(vectors, np.einsum("ij,ij->i", vectors, vectors), threshold)

    def confirm(
        self, left: np.ndarray, right: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Filter out pairs below the similarity threshold from a `left` by `right` candidate mask."""
        if np.count_nonzero(candidates) > DENSITY_THRESHOLD * candidates.size:
            dot_products = self.vectors[left] @ self.vectors[right].T
            return candidates & self._passes(dot_products, left[:, None], right)
        row, column = _sparse_nonzero(candidates)
        dot_products = np.einsum(
            "ij,ij->i",
            self.vectors.take(left[row], 0),
            self.vectors.take(right[column], 0),
        )
        candidates[row, column] = self._passes(dot_products, left[row], right[column])
        return candidates

    def _passes(
        self, dot_products: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        return (
            dot_products / np.sqrt(self.squares[left] * self.squares[right])
            >= self.threshold
        )
