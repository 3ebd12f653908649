"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, TPAMI 2014)."""

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_STEPS = 10


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with a single matrix product.

    This is fast, but precision is limited by rounding error in the norms.
    """
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ other_points.T
        + np.square(other_points).sum(axis=1)
    )


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. The children of node ``n`` are the nodes ``children[n]:children[n + 1]``."""

    centres: np.ndarray
    children: list[int]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> "KMeansTree":
        """Split the sample until each leaf has at most ``leaf_size`` points or contains only identical points."""
        rng = np.random.default_rng(seed)
        centres = [sample.mean(axis=0)]
        children = []
        queue = deque([sample])
        while queue:
            points = queue.popleft()
            children.append(len(centres))
            if len(points) > leaf_size:
                clusters = _k_means(
                    points, min(branching, -(-len(points) // leaf_size)), rng
                )
                if len(clusters) > 1:
                    centres += [cluster.mean(axis=0) for cluster in clusters]
                    queue += clusters
        return cls(np.array(centres), [*children, len(centres)])

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            start, end = self.children[node : node + 2]
            if start == end:
                leaves[rows] = node
                continue
            nearest = squared_distances(points[rows], self.centres[start:end]).argmin(
                axis=1
            )
            stack += [
                (start + child, rows[nearest == child])
                for child in np.unique(nearest).tolist()
            ]
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using a priority queue keyed on distance to each node's centre."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            start, end = self.children[node : node + 2]
            if start == end:
                yield node
                continue
            distances = np.square(self.centres[start:end] - point).sum(axis=1).tolist()
            for branch in zip(distances, range(start, end), strict=True):
                heapq.heappush(queue, branch)


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the non-empty clusters after k-means++ seeding and a fixed number of Lloyd iterations."""
    centres = [points[rng.integers(len(points))]]
    min_sq_distances = np.square(points - centres[0]).sum(axis=1)
    while len(centres) < num_clusters and min_sq_distances.any():
        centres.append(
            points[rng.choice(len(points), p=min_sq_distances / min_sq_distances.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(points - centres[-1]).sum(axis=1)
        )
    for _ in range(LLOYD_STEPS):
        labels = squared_distances(points, np.array(centres)).argmin(axis=1)
        clusters = [points[labels == label] for label in np.unique(labels)]
        centres = [cluster.mean(axis=0) for cluster in clusters]
    return clusters
