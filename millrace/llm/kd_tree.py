"""A KD-tree for exact maximum inner product search over integer vectors."""

import numpy as np

from millrace.llm.arrays import runs

NO_SCORE = np.iinfo(np.int64).min
# Doubles represent all integers below this exactly, and multiply much faster than integers.
_EXACT_IN_DOUBLES = 2.0**52


class KdTree:
    """A complete binary tree in which node n has children 2n+1 and 2n+2.

    Each node splits its points at the median of their widest dimension and stores their minimum
    bounding box. The box's highest-scoring corner is an upper bound on the score of its points.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self.ids, self.points = ids, points
        n_leaves = 1 << ((len(points) - 1) // max(leaf_size, 2)).bit_length()
        self.first_leaf = n_leaves - 1
        self.low, self.high = np.empty((2, 2 * n_leaves - 1, points.shape[1]))
        indices = [np.arange(len(points))]
        for node in range(2 * n_leaves - 1):
            node_points = points[indices[node]]
            self.low[node], self.high[node] = node_points.min(axis=0), node_points.max(
                axis=0
            )
            if node < self.first_leaf:
                split_dim = np.argmax(self.high[node] - self.low[node])
                mid = len(node_points) // 2
                indices += np.split(
                    indices[node][np.argpartition(node_points[:, split_dim], mid)],
                    [mid],
                )
        self.leaves = indices[self.first_leaf :]
        self.points_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and ids of each query's top ``k`` points, padded with ``NO_SCORE``.

        Points with the query's own id or a score below its minimum are excluded, and ties go to the
        smaller id. The search is best-first: each query expands the node with the highest upper
        bound, and stops once no remaining node can reach its k-th score.
        """
        top_k = np.full((2, len(queries), k), NO_SCORE)
        min_scores = min_scores.copy()
        max_abs_scores = np.abs(queries) @ np.maximum(
            np.abs(self.low[0]), np.abs(self.high[0])
        )
        if max_abs_scores.max() < _EXACT_IN_DOUBLES:
            queries = queries.astype(float)
        tolerance = max_abs_scores * queries.shape[1] * np.finfo(float).eps
        upper_bounds = np.full((len(queries), len(self.low)), -np.inf)
        upper_bounds[:, 0] = np.inf
        active = np.arange(len(queries))
        while len(active):
            node = upper_bounds[active].argmax(axis=1)
            can_improve = (
                upper_bounds[active, node] + tolerance[active] >= min_scores[active]
            )
            active = active[can_improve]
            node = node[can_improve]
            upper_bounds[active, node] = -np.inf
            at_leaf = node >= self.first_leaf
            internal_rows = active[~at_leaf]
            internal_nodes = node[~at_leaf]
            for child in (2 * internal_nodes + 1, 2 * internal_nodes + 2):
                upper_bounds[internal_rows, child] = self._bounds(
                    queries[internal_rows], child
                )
            if at_leaf.any():
                leaf_rows = active[at_leaf]
                scores, ids = self._scan(
                    queries[leaf_rows], node[at_leaf] - self.first_leaf
                )
                is_excluded = (scores < min_scores[leaf_rows, None]) | (
                    ids == query_ids[leaf_rows, None]
                )
                scores[is_excluded] = NO_SCORE
                _merge_top_k(top_k, leaf_rows, scores, ids)
                np.maximum(min_scores, top_k[0, :, -1], out=min_scores)
        return top_k[0], top_k[1]

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (queries * np.where(queries > 0, self.high[nodes], self.low[nodes])).sum(
            axis=1
        )

    def _scan(self, queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the scores and ids of the points in each query's leaf."""
        results = np.full((2, len(queries), max(map(len, self.leaves))), NO_SCORE)
        order = np.argsort(leaves)
        for rows in np.split(order, runs(leaves[order])[0][1:]):
            indices = self.leaves[leaves[rows[0]]]
            points = self.points[indices].astype(queries.dtype)
            results[0, rows, : len(indices)] = queries[rows] @ points.T
            results[1, rows, : len(indices)] = self.ids[indices]
            self.points_scored += len(rows) * len(indices)
        return results


def _merge_top_k(
    top_k: np.ndarray, query_rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> None:
    """Merge new scores and ids into the sorted ``top_k`` of each of ``query_rows``, in place."""
    rows, columns = np.nonzero(scores > NO_SCORE)
    updated_rows = query_rows[np.unique(rows)]
    k = top_k.shape[2]
    query_index = np.concatenate([updated_rows.repeat(k), query_rows[rows]])
    candidates = np.hstack(
        [
            top_k[:, updated_rows].reshape(2, -1),
            [scores[rows, columns], ids[rows, columns]],
        ]
    )
    order = np.lexsort((candidates[1], ~candidates[0], query_index))
    top_k[:, updated_rows] = candidates[
        :, order[runs(query_index[order])[0][:, None] + np.arange(k)]
    ]
