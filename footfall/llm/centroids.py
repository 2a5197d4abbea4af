"""The in-memory part of the vector index: balanced centroids and a graph to search them.

All points are unit vectors, so the nearest neighbour also has the largest inner product.
"""

from __future__ import annotations

import numpy as np

_SPLIT_PASSES = 6
_GRAPH_DEGREE = 24
_EXPANSIONS_PER_STEP = 8
_POINTS_PER_BATCH = 256


def inner_product_to_distance(inner_product: np.ndarray) -> np.ndarray:
    """Convert the inner product of unit vectors to their Euclidean distance."""
    return np.sqrt(np.maximum(2 - 2 * inner_product, 0))


def _mean_direction(points: np.ndarray) -> np.ndarray:
    total = points.sum(axis=0)
    norm = np.linalg.norm(total)
    return total / norm if norm else points[0]


def fit_balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Fit the centroids of ``k`` equal-sized clusters using size-constrained bisecting k-means.

    Clusters that are adjacent in the result tend to be close in the vector space.
    """
    if k == 1:
        return _mean_direction(points)[None]
    split_index = len(points) * (k // 2) // k
    axis = points[0] - points[np.argmin(points @ points[0])]
    for _ in range(_SPLIT_PASSES):
        order = np.argsort(points @ axis, kind="stable")
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        axis = _mean_direction(right) - _mean_direction(left)
    child_centroids = fit_balanced_centroids(left, k // 2), fit_balanced_centroids(
        right, k - k // 2
    )
    return np.vstack(child_centroids)


class CentroidGraph:
    """A k-NN graph of centroids, with exponentially spaced skip links to keep it connected."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids.astype(np.float32)
        count = len(centroids)
        neighbours = [
            np.argsort(-(batch @ self.centroids.T), axis=1, kind="stable")[
                :, 1 : _GRAPH_DEGREE + 1
            ]
            for batch in np.array_split(self.centroids, -(-count // _POINTS_PER_BATCH))
        ]
        strides = 1 << np.arange(0, count.bit_length(), 2)
        self._links = np.hstack(
            [np.vstack(neighbours), (np.arange(count)[:, None] + strides) % count]
        )

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and distances of the ``beam_width`` nearest centroids found by beam search."""
        batches = np.array_split(points, -(-len(points) // _POINTS_PER_BATCH))
        results = [
            self._walk(batch.astype(np.float32), min(beam_width, len(self._links)))
            for batch in batches
        ]
        return np.vstack([ids for ids, _ in results]), np.vstack(
            [distances for _, distances in results]
        )

    def _walk(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(points))[:, None]
        entry_ids = np.arange(beam_width) * len(self._links) // beam_width
        candidates = np.tile(entry_ids, (len(points), 1))
        scores = points @ self.centroids[entry_ids].T
        unexpanded = np.ones(candidates.shape, bool)
        visited = np.zeros((len(points), len(self._links)), bool)
        visited[:, entry_ids] = True
        while True:
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :beam_width]
            candidates = candidates[rows, top_k]
            scores = scores[rows, top_k]
            unexpanded = unexpanded[rows, top_k]
            if not unexpanded.any():
                return candidates, inner_product_to_distance(scores)
            expansion_count = max(_EXPANSIONS_PER_STEP, beam_width // 8)
            to_expand = np.argsort(~unexpanded, axis=1, kind="stable")[
                :, :expansion_count
            ]
            unexpanded[rows, to_expand] = False
            neighbours = np.sort(
                self._links[candidates[rows, to_expand]].reshape(len(points), -1),
                axis=1,
            )
            is_new = ~visited[rows, neighbours] & (
                np.diff(neighbours, axis=1, prepend=-1) > 0
            )
            visited[rows, neighbours] = True
            neighbour_scores = np.full(neighbours.shape, -np.inf, np.float32)
            neighbour_scores[is_new] = np.einsum(
                "ij,ij->i",
                points[is_new.nonzero()[0]],
                self.centroids[neighbours[is_new]],
            )
            candidates = np.hstack([candidates, neighbours])
            scores = np.hstack([scores, neighbour_scores])
            unexpanded = np.hstack([unexpanded, is_new])

    def assign(
        self, points: np.ndarray, max_replicas: int, tolerance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each point to its nearest cluster, replicating points near a cluster boundary.

        An additional centroid must be within ``1 + tolerance`` times the nearest one's distance. It
        is pruned if it is closer to an already selected centroid than to the point, because queries
        probe those two clusters together. Returns parallel arrays of point indices and cluster IDs.
        """
        cluster_ids, distances = self.search(points, 4 * max_replicas)
        centroids = self.centroids[cluster_ids]
        pairwise_distances = inner_product_to_distance(
            centroids @ centroids.transpose(0, 2, 1)
        )
        selected = distances <= (1 + tolerance) * distances[:, :1]
        for rank in range(1, cluster_ids.shape[1]):
            already_selected = selected[:, :rank]
            is_redundant = (
                already_selected
                & (pairwise_distances[:, rank, :rank] < distances[:, rank, None])
            ).any(axis=1)
            selected[:, rank] &= ~is_redundant & (
                already_selected.sum(axis=1) < max_replicas
            )
        return selected.nonzero()[0], cluster_ids[selected]
