"""KD-tree for maximum inner product search over one shard of integer vectors."""

import heapq
import math
from typing import NamedTuple

import numpy as np

from meterflow.llm.vectors import MAX_EXACT_DOUBLE_INT, unbounded

# Well above the relative error of a double-precision inner product.
_ROUNDING_MARGIN = 1e-6


class KdTree(NamedTuple):
    """A KD-tree backed by flat arrays, so it can be persisted and reused across searches.

    Node ``n`` has children ``2n + 1`` and ``2n + 2``, each covering half of its range of points.

    Attributes:
        ids: The ID of each point.
        points: One row per point, in leaf order.
        boxes: The bounding box of each node: per-dimension minimums followed by maximums.
        smallest_ids: The smallest point ID under each node.
    """

    ids: np.ndarray
    points: np.ndarray
    boxes: np.ndarray
    smallest_ids: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> "KdTree":
        """Build a tree by median splits on each node's widest dimension, down to ``leaf_size``."""
        depth = min(
            ((len(ids) - 1) // leaf_size).bit_length(), len(ids).bit_length() - 1
        )
        n_nodes = (2 << depth) - 1
        boxes = np.empty((n_nodes, 2 * points.shape[1]), points.dtype)
        tree = cls(ids.copy(), points.copy(), boxes, np.empty(n_nodes, ids.dtype))
        tree._split(0, 0, len(ids))
        return tree

    def may_reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return a mask that is False for queries whose minimum score no point can reach."""
        upper_bounds = _split_by_sign(queries.astype(float)) @ self.boxes[0].astype(
            float
        )
        return upper_bounds + _ROUNDING_MARGIN * self._magnitudes(queries) >= min_scores

    def search(
        self, query: np.ndarray, k: int, excluded_id: int, floor: float = -math.inf
    ) -> list[tuple[int, int]]:
        """Return (ID, score) for the top ``k`` points scoring at least ``floor``.

        Runs a best-first search, visiting nodes by descending upper bound until none can beat the
        current kth result. Ties go to the smaller ID. Scores too large to be exact as doubles are
        computed as integers.
        """
        to_exact = (
            np.asarray
            if 2 * self._magnitudes(query) < MAX_EXACT_DOUBLE_INT
            else unbounded
        )
        query = to_exact(query)
        split_query, top_k = _split_by_sign(query), []
        # Candidates and nodes are ranked by (negated score, ID), so lower is better.
        cutoff = (-floor, math.inf)
        frontier = [(-math.inf, 0, 0, 0, len(self.ids))]
        while frontier and frontier[0][:2] < cutoff:
            node, start, end = heapq.heappop(frontier)[2:]
            left, median = 2 * node + 1, (start + end) // 2
            if left < len(self.boxes):
                upper_bounds = (
                    to_exact(self.boxes[left : left + 2]) @ split_query
                ).tolist()
                min_ids = self.smallest_ids[left : left + 2].tolist()
                heapq.heappush(
                    frontier, (-upper_bounds[0], min_ids[0], left, start, median)
                )
                heapq.heappush(
                    frontier, (-upper_bounds[1], min_ids[1], left + 1, median, end)
                )
                continue
            scores = to_exact(self.points[start:end]) @ query
            candidate_indices = np.flatnonzero(scores >= -cutoff[0])
            if len(candidate_indices):
                candidates = zip(
                    (-scores[candidate_indices]).tolist(),
                    self.ids[start + candidate_indices].tolist(),
                )
                top_k = sorted(
                    [
                        *top_k,
                        *(entry for entry in candidates if entry[1] != excluded_id),
                    ]
                )[:k]
                cutoff = top_k[-1] if len(top_k) == k else cutoff
        return [(point_id, -int(negated_score)) for negated_score, point_id in top_k]

    def _magnitudes(self, queries: np.ndarray) -> np.ndarray:
        """Bound the magnitude of any partial sum in a query's inner product with a point or box."""
        extents = np.abs(self.boxes[0].astype(float)).reshape(2, -1).max(axis=0)
        return np.abs(queries.astype(float)) @ extents

    def _split(self, node: int, start: int, end: int) -> None:
        ids = self.ids[start:end]
        points = self.points[start:end]
        mins = points.min(axis=0)
        maxes = points.max(axis=0)
        self.boxes[node], self.smallest_ids[node] = (
            np.concatenate([mins, maxes]),
            ids.min(),
        )
        if 2 * node + 1 < len(self.boxes):
            order = np.lexsort((ids, points[:, np.argmax(maxes.astype(float) - mins)]))
            ids[:], points[:] = ids[order], points[order]
            median = (start + end) // 2
            self._split(2 * node + 1, start, median)
            self._split(2 * node + 2, median, end)


def _split_by_sign(queries: np.ndarray) -> np.ndarray:
    """Split queries into negative and positive parts, so a dot product with a box gives its maximum score."""
    return np.concatenate([np.minimum(queries, 0), np.maximum(queries, 0)], axis=-1)
