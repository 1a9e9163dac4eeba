"""Brute-force reference implementations of the library's distributed algorithms."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable


def group_by(rows: Iterable, key: Callable) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def connected_components(nodes: Iterable, get_neighbours: Callable) -> set[frozenset]:
    """Find the connected components using breadth-first search."""
    unvisited, components = set(nodes), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= new_neighbours
            component += new_neighbours
        components.add(frozenset(component))
    return components


def page_rank(edge_weights: Counter, iterations: int) -> dict:
    nodes = {node for edge in edge_weights for node in edge}
    out_weights = {
        node: sum(
            weight for (source, _), weight in edge_weights.items() if source == node
        )
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in edge_weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def douglas_peucker(points: list[tuple[float, float]], tolerance: float) -> list[int]:
    """Return the indices of the points retained by Douglas-Peucker simplification."""

    def distance_to_segment(point, start, end):
        point = complex(*point)
        start = complex(*start)
        end = complex(*end)
        fraction = (
            min(1, max(0, ((point - start) / (end - start)).real))
            if start != end
            else 0
        )
        return abs(point - start - fraction * (end - start))

    retained_indices = {0, len(points) - 1}
    segments = [(0, len(points) - 1)]
    for first, last in segments:
        distances = {
            index: distance_to_segment(points[index], points[first], points[last])
            for index in range(first + 1, last)
        }
        max_distance = max(distances.values(), default=-math.inf)
        split_index = next(
            (
                index
                for index, distance in distances.items()
                if distance >= max_distance - 1e-12
            ),
            None,
        )
        if split_index is not None and distances[split_index] > tolerance:
            retained_indices.add(split_index)
            segments += [(first, split_index), (split_index, last)]
    return sorted(retained_indices)
