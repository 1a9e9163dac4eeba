"""Geometry helpers for the subspace pigeonhole join: rotation, coordinate blocks and per-block grid partitioning.

Unit vectors with cosine similarity of at least `t` have a squared distance of at most `2 - 2t`. If this distance
budget is split across coordinate blocks in proportion to their sizes, at least one block is within its budget.

Coordinates are quantized to integers, and the budgets account for the rounding error. Distances within blocks are
therefore exact, so all tasks agree on the first block that matches a pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# Norm of a unit vector after quantization. Squared distances stay below 2**24, so they are exact in float32.
QUANTIZATION_SCALE = 1024
ROTATION_SEED = 20_240_101
BLOCK_SIZES = (4, 8, 16)
NUM_SAMPLE_VECTORS = 64


@dataclass(frozen=True)
class Block:
    """A contiguous range of coordinates and the maximum squared distance over them for a candidate pair."""

    axes: slice
    budget: int

    def close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix of row pairs within the budget. Both inputs hold only this block's coordinates."""
        # Append two columns for the squared norms so that one matrix product gives squared distance minus budget.
        left = np.column_stack(
            [
                left,
                np.einsum("ij,ij->i", left, left) - self.budget,
                np.ones_like(left[:, 0]),
            ]
        )
        right = np.column_stack(
            [-2 * right, np.ones_like(right[:, 0]), np.einsum("ij,ij->i", right, right)]
        )
        return left @ right.T <= 0

    def reaches(self, coords_by_axis: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return a mask of the points (one row per axis) that are within the budget of the targets' bounding box."""
        deltas = (
            values - values.clip(low, high)
            for values, low, high in zip(coords_by_axis, targets.min(0), targets.max(0))
        )
        return sum(delta * delta for delta in deltas) <= self.budget


def split_into_blocks(dims: int, block_dims: int, threshold: float) -> list[Block]:
    """Split `dims` coordinates into blocks. Budgets allow for rounding to change a difference by up to one per axis."""
    spans = [
        (start, min(start + block_dims, dims)) for start in range(0, dims, block_dims)
    ]
    radius_per_axis = QUANTIZATION_SCALE * math.sqrt((2 - 2 * threshold) / dims) + 1
    return [
        Block(slice(start, stop), math.ceil((stop - start) * radius_per_axis**2))
        for start, stop in spans
    ]


def build_rotation_matrix(dims: int) -> np.ndarray:
    """Build a fixed-seed random rotation matrix, which spreads a vector's norm evenly across blocks."""
    orthogonal, triangular = np.linalg.qr(
        np.random.default_rng(ROTATION_SEED).standard_normal((dims, dims))
    )
    return orthogonal * np.sign(np.diag(triangular))


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1], out=vectors
    )


def rotate_and_quantize(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Rotate and normalize the vectors, then quantize them to integer coordinates."""
    vectors = rescale_vectors(vectors)
    return np.rint(
        vectors
        @ rotation
        * (QUANTIZATION_SCALE / np.linalg.norm(vectors, axis=1, keepdims=True))
    ).astype(np.int16)


def assign_to_grid(
    points: np.ndarray, block: Block, grid_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign points to grid cells for a block's range join. Return row indices, cell IDs and home-cell flags.

    The grid has `2**grid_depth` cells, equally likely for a random direction. Each point has one home cell and is
    replicated to cells within its distance budget. Between any two cells, replication goes in only one direction.
    """
    distribution = NormalDist(sigma=QUANTIZATION_SCALE / math.sqrt(points.shape[1]))
    coords_by_axis = points[:, block.axes].T.astype(np.float64)
    row_idx = np.arange(len(points))
    home_cell = np.zeros_like(row_idx)
    cell = np.zeros_like(row_idx)
    sq_dist = np.zeros(len(row_idx))
    for axis, values in enumerate(coords_by_axis[:grid_depth]):
        num_bins = 2 ** len(range(axis, grid_depth, len(coords_by_axis)))
        bin_edges = np.array(
            [
                -np.inf,
                *(
                    round(distribution.inv_cdf(i / num_bins))
                    for i in range(1, num_bins)
                ),
                np.inf,
            ]
        )
        home_cell = (
            home_cell * num_bins + np.searchsorted(bin_edges, values, side="right") - 1
        )
        deltas = values[:, None] - np.clip(
            values[:, None], bin_edges[:-1], bin_edges[1:]
        )
        bin_sq_dist = sq_dist[:, None] + deltas[row_idx] ** 2
        replica_idx, bin_idx = np.nonzero(bin_sq_dist <= block.budget)
        row_idx = row_idx[replica_idx]
        cell = cell[replica_idx] * num_bins + bin_idx
        sq_dist = bin_sq_dist[replica_idx, bin_idx]
    home_cell = home_cell[row_idx]
    should_emit = (cell == home_cell) | (
        (cell > home_cell) == ((cell + home_cell) % 2 == 0)
    )
    return row_idx[should_emit], cell[should_emit], (cell == home_cell)[should_emit]


def choose_block_dims(dims: int, threshold: float, grid_depth: int) -> int:
    """Choose the block size that minimizes replication for random directions. All sizes find the same pairs.

    Larger blocks mean fewer blocks, which suits a coarse grid. Smaller ones have a smaller search radius, which
    suits a fine grid.
    """
    directions = np.random.default_rng(ROTATION_SEED).standard_normal(
        (NUM_SAMPLE_VECTORS, dims)
    )
    points = directions * (
        QUANTIZATION_SCALE / np.linalg.norm(directions, axis=1, keepdims=True)
    )

    def count_replicas(block_dims: int) -> int:
        return sum(
            len(assign_to_grid(points, block, grid_depth)[0])
            for block in split_into_blocks(dims, block_dims, threshold)
        )

    return min(BLOCK_SIZES, key=count_replicas)


def split_into_leaves(
    points: np.ndarray, row_indices: np.ndarray, leaf_size: int
) -> Iterator[np.ndarray]:
    """Recursively bisect rows along the widest axis into leaves of at most `leaf_size`, for tight bounding boxes."""
    if len(row_indices) > leaf_size:
        widest_axis = np.ptp(points[row_indices], axis=0).argmax()
        for half in np.array_split(
            row_indices[np.argsort(points[row_indices, widest_axis])], 2
        ):
            yield from split_into_leaves(points, half, leaf_size)
    elif len(row_indices):
        yield row_indices
