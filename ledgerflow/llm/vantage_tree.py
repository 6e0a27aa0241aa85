"""Vantage-point trees (Yianilos, 1993) for Hamming distance search over 64-bit fingerprints."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_NUM_VANTAGE_CANDIDATES = 8
_VANTAGE_SAMPLE_SIZE = 256
_QUERY_BATCH_SIZE = 4096


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).view(np.int8)


@dataclass(frozen=True)
class _Split:
    """Internal node. Points within ``radius`` of ``vantage`` go ``inside``. Each child is a split or a leaf index."""

    vantage: np.uint64
    radius: int
    inside: "_Split | int"
    outside: "_Split | int"


class VantageTree:
    """Partitions distinct unsigned fingerprints by distance to vantage points into leaves of at most ``leaf_size``."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        self._root = self._grow(np.sort(points), leaf_size, np.random.default_rng(0))

    def reach(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each candidate leaf's index with the indices of the queries that may have a neighbour in its region.

        By the triangle inequality, a neighbour's distance to a vantage point differs from the query's by at most
        ``max_distance``, so other branches can be pruned. At distance 0, each query reaches exactly one leaf.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, int):
                yield node, query_indices
                continue
            distances = hamming_distances(queries[query_indices], node.vantage)
            stack.append(
                (node.outside, query_indices[distances > node.radius - max_distance])
            )
            stack.append(
                (node.inside, query_indices[distances <= node.radius + max_distance])
            )

    def neighbours(
        self, queries: np.ndarray, max_distance: int
    ) -> Iterator[np.ndarray]:
        """Yield all (query, point) pairs at most ``max_distance`` apart, as two-column arrays."""
        for leaf_index, query_indices in self.reach(queries, max_distance):
            points = self.leaves[leaf_index]
            for start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
                query_batch = queries[query_indices[start : start + _QUERY_BATCH_SIZE]]
                matches = np.flatnonzero(
                    hamming_distances(query_batch[:, None], points) <= max_distance
                )
                if len(matches):
                    yield np.column_stack(
                        [
                            query_batch[matches // len(points)],
                            points[matches % len(points)],
                        ]
                    )

    def _grow(
        self, points: np.ndarray, leaf_size: int, rng: np.random.Generator
    ) -> _Split | int:
        if len(points) <= leaf_size:
            self.leaves.append(points)
            return len(self.leaves) - 1
        # Maximize distance variance, so fewer queries fall near the boundary and have to search both branches.
        candidates = rng.choice(points, _NUM_VANTAGE_CANDIDATES)
        vantage = candidates[
            hamming_distances(
                candidates[:, None], rng.choice(points, _VANTAGE_SAMPLE_SIZE)
            )
            .var(axis=1)
            .argmax()
        ]
        distances = hamming_distances(points, vantage)
        cumulative_counts = np.cumsum(np.bincount(distances))[:-1]
        radius = int(np.abs(cumulative_counts - len(points) / 2).argmin())
        children = [
            self._grow(points[mask], leaf_size, rng)
            for mask in (distances <= radius, distances > radius)
        ]
        return _Split(vantage, radius, *children)
