"""Exact maximum inner-product search with a ball tree, based on Ram and Gray (2012).

The score of any vector in a ball is bounded above by the centre's score plus the radius times the
query norm. A batch of queries traverses the tree together in best-first order, and each query
prunes a branch as soon as its upper bound falls below the query's current k-th best score.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

from linkrank.llm.arrays import run_offsets

LEAF_SIZE = 128
LOWEST, HIGHEST = -(2**63), 2**63 - 1

_FLOAT_EXACT_LIMIT = 2.0**52
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _BallNode:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: tuple[_BallNode, ...]


class TopKResults:
    """The running top ``k`` scores and ids per query, by descending score and then ascending id.

    Every entry is initialised to the query's floor, the threshold that a candidate must beat.
    """

    def __init__(self, k: int, floor_scores: np.ndarray, floor_ids: np.ndarray) -> None:
        self.scores, self.ids = (
            np.tile(floor[:, None], k) for floor in (floor_scores, floor_ids)
        )
        self.is_found = np.zeros(self.scores.shape, bool)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        is_better = (scores > self.scores[query_indices, -1]) | (
            ids < self.ids[query_indices, -1]
        )
        query_indices = query_indices[is_better]
        ids = ids[is_better]
        scores = scores[is_better]
        changed = np.unique(query_indices)
        k = self.scores.shape[1]
        query_indices = np.append(np.repeat(changed, k), query_indices)
        is_found = np.append(self.is_found[changed], np.ones(len(ids), bool))
        ids = np.append(self.ids[changed], ids)
        scores = np.append(self.scores[changed], scores)
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[run_offsets(query_indices[order])[:-1, None] + np.arange(k)]
        self.scores[changed], self.ids[changed] = scores[top_indices], ids[top_indices]
        self.is_found[changed] = is_found[top_indices]


class BallTree:
    """A ball tree index over integer vectors.

    Attributes:
        products: Number of query-vector inner products computed by all searches so far.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._points = vectors.astype(np.float64)
        self._longest = np.linalg.norm(self._points, axis=1).max()
        self._root = self._grow(np.arange(len(ids)), leaf_size)
        self.products = 0

    def _grow(self, rows: np.ndarray, leaf_size: int) -> _BallNode:
        """Build a subtree, splitting at the median along the axis between two distant pivots."""
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _ROUNDING_TOLERANCE * self._longest
        if len(rows) <= leaf_size:
            return _BallNode(centre, radius, rows, ())
        left_pivot = points[distances.argmax()]
        right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
        halves = np.array_split(
            rows[np.argsort(points @ (right_pivot - left_pivot))], 2
        )
        return _BallNode(
            centre, radius, rows, tuple(self._grow(half, leaf_size) for half in halves)
        )

    def search(
        self, queries: np.ndarray, exclude_ids: np.ndarray | None, top_k: TopKResults
    ) -> None:
        """Update ``top_k`` in place, skipping vectors with the query's id in ``exclude_ids``."""
        points = queries.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        is_float_exact = norms.max() * self._longest < _FLOAT_EXACT_LIMIT
        tiebreaker = count()
        heap = [(0.0, next(tiebreaker), self._root, np.arange(len(points)), np.inf)]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= top_k.scores[active, -1]]
            if not len(active):
                continue
            active_points = points[active]
            for child in node.children:
                bounds = np.maximum(
                    active_points @ child.centre + norms[active] * child.radius, LOWEST
                )
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )
            if node.children:
                continue
            if is_float_exact:
                scores = (active_points @ self._points[node.rows].T).astype(np.int64)
            else:
                exact_scores = (
                    queries[active].astype(object)
                    @ self._vectors[node.rows].astype(object).T
                )
                scores = exact_scores.clip(LOWEST, HIGHEST).astype(np.int64)
            self.products += scores.size
            rows, columns = np.nonzero(scores >= top_k.scores[active, -1:])
            hits = np.stack(
                [active[rows], self._ids[node.rows[columns]], scores[rows, columns]]
            )
            top_k.offer(
                *(
                    hits
                    if exclude_ids is None
                    else hits[:, hits[1] != exclude_ids[hits[0]]]
                )
            )
