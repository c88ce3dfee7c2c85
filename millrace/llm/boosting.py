"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays.

Features are binned by quantile once. Each tree level then needs only the gradient and Hessian sums
of the loss per node, feature and bin. Split gain and leaf values follow Chen and Guestrin,
"XGBoost: A Scalable Tree Boosting System" (2016).
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per array row. Node n has children 2n+1 and 2n+2.

    A sample goes to the right child if its ``feature`` value exceeds ``threshold``, which is
    infinite for nodes that do not split.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, traversing all trees level by level."""
        n_trees, n_internal_nodes = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(rows), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return _sigmoid(
            self.base + self.leaf_value[tree, node - n_internal_nodes].sum(axis=1)
        )


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    *,
    n_trees: int = 60,
    depth: int = 4,
    n_bins: int = 64,
    learning_rate: float = 0.2,
    l2_penalty: float = 1.0,
) -> BoostedTrees:
    """Fit trees to 0/1 ``labels`` by minimizing log loss. A model fit on no rows predicts 0.5."""
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    split_shape = (n_trees, 2**depth - 1)
    model = BoostedTrees(
        base_margin,
        np.zeros(split_shape, np.int64),
        np.full(split_shape, np.inf),
        np.zeros((n_trees, 2**depth)),
    )
    if not len(rows):
        return model
    edges = np.array([_compute_bin_edges(column, n_bins) for column in rows.T])
    binned = np.array(
        [np.searchsorted(upper, column) for upper, column in zip(edges, rows.T)]
    )
    margin = np.full(len(rows), base_margin)
    for tree in range(n_trees):
        probabilities = _sigmoid(margin)
        grad_hess = probabilities - labels, probabilities * (1 - probabilities)
        node = np.zeros(len(rows), np.int64)
        for n_nodes in 2 ** np.arange(depth):
            histograms = _build_histograms(binned, node, grad_hess, n_nodes, n_bins)
            feature, split_bin = _find_best_splits(histograms, l2_penalty)
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            model.feature[tree, level] = feature
            model.threshold[tree, level] = edges[feature, split_bin]
            node = 2 * node + (
                binned[feature[node], np.arange(len(rows))] > split_bin[node]
            )
        gradient, hessian = (
            np.bincount(node, weights, 2**depth) for weights in grad_hess
        )
        model.leaf_value[tree] = -learning_rate * gradient / (hessian + l2_penalty)
        margin += model.leaf_value[tree, node]
    return model


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return each bin's upper edge, the midpoint of its quantile and the next distinct value."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _build_histograms(
    binned: np.ndarray,
    node: np.ndarray,
    grad_hess: tuple[np.ndarray, ...],
    n_nodes: int,
    n_bins: int,
) -> np.ndarray:
    """Sum gradients and Hessians by node, feature and bin."""
    flat_indices = binned + node * n_bins
    sums = [
        [np.bincount(column, weights, n_nodes * n_bins) for column in flat_indices]
        for weights in grad_hess
    ]
    return np.reshape(sums, (2, len(binned), n_nodes, n_bins)).swapaxes(1, 2)


def _find_best_splits(
    histograms: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and last left-child bin; the final bin means no split."""
    left = histograms.cumsum(axis=-1)
    right = left[..., -1:] - left
    score = sum(
        gradient**2 / (hessian + l2_penalty) for gradient, hessian in (left, right)
    )
    gain = (score - score[..., -1:]).reshape(len(score), -1)
    n_bins = histograms.shape[-1]
    return np.divmod(
        np.where(gain.max(axis=1) > 1e-9, gain.argmax(axis=1), n_bins - 1), n_bins
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
