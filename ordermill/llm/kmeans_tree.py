"""A hierarchical k-means tree with best-bin-first search.

See Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data" (2014).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from ordermill.llm.vectors import kmeans, nearest_centroid

_MAX_DEPTH = 32


class _Branch(NamedTuple):
    centres: np.ndarray
    children: list[_Branch | int]


class KMeansTree:
    """Recursively clusters a sample down to a target leaf size of ``leaf_points``.

    Leaf ids are assigned from left to right.
    """

    def __init__(self, points: np.ndarray, leaf_points: float, branching: int) -> None:
        leaf_counter = count()

        def build_subtree(cluster: np.ndarray, depth: int) -> _Branch | int:
            if len(cluster) <= leaf_points or depth == _MAX_DEPTH:
                return next(leaf_counter)
            centroids = kmeans(
                cluster, min(branching, math.ceil(len(cluster) / leaf_points))
            )
            if len(centroids) == 1:
                return next(leaf_counter)
            labels = nearest_centroid(cluster, centroids)
            children = [
                build_subtree(cluster[labels == i], depth + 1)
                for i in range(len(centroids))
            ]
            return _Branch(centroids, children)

        self._root = build_subtree(points, 0)
        self.leaves = next(leaf_counter)
        self.width = points.shape[1]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id, following the nearest centroid at every level."""
        leaf_ids = np.zeros(len(points), np.int64)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaf_ids[rows] = node
            elif len(rows):
                labels = nearest_centroid(points[rows], node.centres)
                stack += [
                    (child, rows[labels == i]) for i, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Centroids are scored by inner product with the query, which equals the mean inner product
        of their points. The search descends into the best child, pushes the others onto a priority
        queue, and resumes from the best queued node.
        """
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self._root)]
        while queue:
            node = heapq.heappop(queue)[-1]
            while not isinstance(node, int):
                priorities = (node.centres @ -query).tolist()
                best, *siblings = sorted(zip(priorities, tiebreaker, node.children))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
                node = best[-1]
            yield node
