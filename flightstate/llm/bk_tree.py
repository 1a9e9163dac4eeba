"""Array-backed BK-trees over 64-bit fingerprints, with vectorized insertion and search.

A forest has one tree per distinct masked fingerprint value. It is stored as one integer per fingerprint, its
*edge*: `parent * NUM_DISTANCES + distance to the parent`, or `ROOT`. Siblings have distinct distances to their
parent, so sorting the edges groups the children by parent and orders them by distance.
"""

from collections.abc import Iterator

import numpy as np

NUM_DISTANCES = 65
ROOT = -1
VISITS_PER_STEP = 2**16


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the element-wise Hamming distance between arrays of 64-bit integers."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_forest(fingerprints: np.ndarray, mask: int) -> np.ndarray:
    """Build the forest's edges level by level. On an edge collision, the first node is inserted and the rest descend."""
    _, roots, tree_idx = np.unique(
        fingerprints & mask, return_index=True, return_inverse=True
    )
    edges = np.full(len(fingerprints), ROOT)
    pending = np.delete(np.arange(len(fingerprints)), roots)
    parents = np.delete(roots[tree_idx], roots)
    while pending.size:
        candidate_edges = parents * NUM_DISTANCES + hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        unique_edges, first_idx, inverse_idx = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = unique_edges
        pending, parents = np.delete(pending, first_idx), np.delete(
            pending[first_idx][inverse_idx], first_idx
        )
    return edges


def search(
    fingerprints: np.ndarray,
    edges: np.ndarray,
    mask: int,
    probes: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe indices, node indices) for the nodes within `radius` in each probe's tree.

    At a node with Hamming distance `d` from the probe, the triangle inequality prunes all edges outside
    `[d - radius, d + radius]`.
    """
    children = np.argsort(edges)
    sorted_edges = edges[children]
    roots = np.flatnonzero(edges == ROOT)
    roots = roots[np.argsort(fingerprints[roots] & mask)]
    probe_idx, root_idx = _find_in_ranges(
        fingerprints[roots] & mask, probes & mask, probes & mask
    )
    stack = [(probe_idx, roots[root_idx])]
    while stack:
        probe_idx, node_idx = stack.pop()
        distance = hamming_distance(probes[probe_idx], fingerprints[node_idx])
        yield probe_idx[distance <= radius], node_idx[distance <= radius]
        min_dist = np.maximum(distance - radius, 0)
        max_dist = np.minimum(distance + radius, NUM_DISTANCES - 1)
        visit_idx, edge_idx = _find_in_ranges(
            sorted_edges,
            node_idx * NUM_DISTANCES + min_dist,
            node_idx * NUM_DISTANCES + max_dist,
        )
        for start in range(0, len(visit_idx), VISITS_PER_STEP):
            batch = slice(start, start + VISITS_PER_STEP)
            stack.append((probe_idx[visit_idx[batch]], children[edge_idx[batch]]))


def _find_in_ranges(
    sorted_values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs `(i, j)` with `low[i] <= sorted_values[j] <= high[i]`."""
    starts = np.searchsorted(sorted_values, low)
    counts = np.searchsorted(sorted_values, high, side="right") - starts
    range_idx = np.repeat(np.arange(len(low)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - counts.cumsum() + counts)[range_idx],
    )
