"""KD-tree with batched top-k search, using a separate best-first traversal for each query."""

from __future__ import annotations

import numpy as np

from chartlake.llm.arrays import runs

LEAF_POINTS = 256

NO_ID = np.iinfo(np.int64).max

# Bounds are relaxed by this fraction of their terms so that rounding never prunes a true neighbour.
_ROUNDING_TOLERANCE = 1e-12


class InnerProduct:
    """Metric that scores points by their inner product with the query."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        max_terms = np.maximum(queries * lows, queries * highs)
        return max_terms.sum(axis=1) + _ROUNDING_TOLERANCE * np.abs(max_terms).sum(
            axis=1
        )


class Euclidean:
    """Metric that scores points by negative squared distance, so higher scores are nearer."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        return -sum(
            np.subtract.outer(q, p) ** 2
            for q, p in zip(queries.T, points.T, strict=True)
        )

    @staticmethod
    def bounds(queries: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        return ((queries - np.clip(queries, lows, highs)) ** 2).sum(axis=1) * (
            _ROUNDING_TOLERANCE - 1
        )


Metric = type[InnerProduct] | type[Euclidean]


class KDTree:
    """KD-tree whose nodes store a bounding box and split at the median of the widest dimension.

    Node ``n`` has children ``2n + 1`` and ``2n + 2``, and all leaves are at the same depth.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        depth = ((len(ids) - 1) // LEAF_POINTS).bit_length()
        self._first_leaf = 2**depth - 1
        shape = 2, 2 * self._first_leaf + 1, points.shape[1]
        self._lows, self._highs = np.zeros(shape, points.dtype)
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        stack = [(0, np.arange(len(ids)))]
        while stack:
            node, rows = stack.pop()
            node_points = points[rows]
            self._lows[node], self._highs[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node >= self._first_leaf:
                self._leaves[node] = ids[rows], node_points
                continue
            split_dim = (self._highs[node] - self._lows[node]).argmax()
            middle = len(rows) // 2
            rows = rows[np.argpartition(node_points[:, split_dim], middle)]
            stack += [(2 * node + 1, rows[:middle]), (2 * node + 2, rows[middle:])]

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        metric: Metric,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and ids of each query's top ``k`` points at or above its minimum score.

        A query's own id is excluded. Results are sorted by descending score, then ascending id, and
        unused slots have a score of ``-inf``. In each iteration, every query expands the node with
        the highest upper bound. It stops once that bound is below its minimum score, which is
        raised to the kth best score found so far.
        """
        top_k = _TopK(ids, min_scores.astype(queries.dtype), k)
        active = np.arange(len(queries))
        frontier = np.full((len(queries), len(self._lows)), -np.inf)
        frontier[:, 0] = metric.bounds(queries, self._lows[0], self._highs[0])
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            should_expand = (bounds >= top_k.floors[active]) & (bounds > -np.inf)
            active = active[should_expand]
            nodes = nodes[should_expand]
            frontier[active, nodes] = -np.inf

            is_leaf = nodes >= self._first_leaf
            descending = active[~is_leaf]
            parents = nodes[~is_leaf]
            for children in (2 * parents + 1, 2 * parents + 2):
                boxes = self._lows[children], self._highs[children]
                frontier[descending, children] = metric.bounds(
                    queries[descending], *boxes
                )

            candidates = []
            for leaf in np.unique(nodes[is_leaf]):
                query_indices, (leaf_ids, points) = (
                    active[nodes == leaf],
                    self._leaves[leaf],
                )
                scores = metric.scores(queries[query_indices], points)
                candidates.append(top_k.contenders(query_indices, scores, leaf_ids))
            if candidates:
                top_k.merge(*map(np.concatenate, zip(*candidates, strict=True)))
        return top_k.scores, top_k.ids


class _TopK:
    """Running top-k results for each query."""

    def __init__(self, query_ids: np.ndarray, min_scores: np.ndarray, k: int):
        self.own_ids = query_ids
        self.floors = min_scores
        self.k = k
        self.scores = np.full((len(min_scores), k), -np.inf, min_scores.dtype)
        self.ids = np.full((len(min_scores), k), NO_ID)

    def contenders(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> tuple:
        min_scores = self.floors[query_indices]
        if len(ids) > self.k + 1 and np.isinf(min_scores).any():
            # Keep k + 1 candidates because one of the points may be the query itself.
            min_scores = np.maximum(
                min_scores, np.partition(scores, -self.k - 1)[:, -self.k - 1]
            )
        rows, columns = np.nonzero(scores >= min_scores[:, None])
        not_self = ids[columns] != self.own_ids[query_indices[rows]]
        rows, columns = rows[not_self], columns[not_self]
        return query_indices[rows], scores[rows, columns], ids[columns]

    def merge(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        affected = np.unique(query_indices)
        query_indices = np.concatenate([np.repeat(affected, self.k), query_indices])
        scores = np.concatenate([self.scores[affected].ravel(), scores])
        ids = np.concatenate([self.ids[affected].ravel(), ids])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[runs(query_indices[order])[0][:, None] + np.arange(self.k)]
        self.scores[affected], self.ids[affected] = (
            scores[top_indices],
            ids[top_indices],
        )
        self.floors[affected] = np.maximum(
            self.floors[affected], self.scores[affected, -1]
        )
