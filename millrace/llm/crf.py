"""A conditional random field that labels the nodes of trees as boilerplate (0) or content (1).

The score of a labelling is the sum of one log potential per node, which depends on the node's
features, its label and its parent's label. A linear chain is the special case where each node's
parent is the previous node. Trees are processed in batches, level by level. See Sutton and
McCallum, "An Introduction to Conditional Random Fields" (2012).
"""

from dataclasses import dataclass

import numpy as np

from millrace.llm.descent import optimize_adam

BOILERPLATE, CONTENT, UNKNOWN = 0, 1, -1
_MASKED_LOG_POTENTIAL = -1e4


class Forest:
    """A batch of trees: each node's ``parent`` (-1 for a root), ``depth`` and features.

    ``own`` holds the unary features, which score a node's label. ``link`` holds the pairwise
    features, which score each (parent label, node label) pair. Roots have a virtual parent that is
    labelled boilerplate.
    """

    def __init__(
        self,
        parent: np.ndarray,
        depth: np.ndarray,
        unary: np.ndarray,
        pairwise: np.ndarray,
    ):
        self.parent = parent
        self.own = unary
        self.link = pairwise
        self.levels = group_nodes_by_depth(depth)


def group_nodes_by_depth(depth: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at each depth, starting with the roots."""
    return np.split(np.argsort(depth, kind="stable"), np.bincount(depth).cumsum()[:-1])


@dataclass(frozen=True)
class TreeCRF:
    """A tree CRF with unary weights (``own``) and pairwise weights per label pair (``link``)."""

    own: np.ndarray
    link: np.ndarray

    def potentials(self, forest: Forest) -> np.ndarray:
        """Return log potentials indexed by (node, parent label, node label)."""
        log_potentials = np.tensordot(forest.link, self.link, axes=1)
        log_potentials[:, :, CONTENT] += (forest.own @ self.own)[:, None]
        return log_potentials

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's probability of being content."""
        return compute_pairwise_marginals(forest, self.potentials(forest))[
            :, :, CONTENT
        ].sum(axis=1)

    def viterbi(self, forest: Forest) -> np.ndarray:
        """Return the highest-scoring labelling, breaking ties in favour of content."""
        scores = self.potentials(forest)
        content_margin = np.zeros(len(scores) + 1)
        for nodes in reversed(forest.levels):
            scores[nodes, :, CONTENT] += content_margin[nodes, None]
            max_scores = scores[nodes].max(axis=2)
            np.add.at(
                content_margin,
                forest.parent[nodes],
                max_scores[:, CONTENT] - max_scores[:, BOILERPLATE],
            )
        backpointers = scores[:, :, CONTENT] >= scores[:, :, BOILERPLATE]
        labels = np.full(len(scores) + 1, BOILERPLATE)
        for nodes in forest.levels:
            labels[nodes] = backpointers[nodes, labels[forest.parent[nodes]]]
        return labels[:-1]


def compute_pairwise_marginals(forest: Forest, potentials: np.ndarray) -> np.ndarray:
    """Return each node's (parent label, node label) marginals, using sum-product message passing.

    The upward pass adds each subtree's contribution to its parent's log odds of being content. The
    downward pass computes each child's marginal from its parent's. The extra last array element
    represents the virtual parent of the roots.
    """
    log_odds = np.zeros(len(potentials) + 1)
    content_given_parent = np.empty((len(potentials), 2))
    for nodes in reversed(forest.levels):
        content_score = potentials[nodes, :, CONTENT] + log_odds[nodes, None]
        message = np.logaddexp(potentials[nodes, :, BOILERPLATE], content_score)
        content_given_parent[nodes] = np.exp(content_score - message)
        np.add.at(
            log_odds,
            forest.parent[nodes],
            message[:, CONTENT] - message[:, BOILERPLATE],
        )
    content_prob = np.zeros(len(potentials) + 1)
    for nodes in forest.levels:
        parent_prob = content_prob[forest.parent[nodes]]
        conditional = content_given_parent[nodes]
        content_prob[nodes] = (1 - parent_prob) * conditional[
            :, BOILERPLATE
        ] + parent_prob * conditional[:, CONTENT]
    return _to_binary_distribution(content_prob[forest.parent])[
        :, :, None
    ] * _to_binary_distribution(content_given_parent)


def fit_crf(
    forest: Forest,
    labels: np.ndarray,
    steps: int = 80,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.3,
) -> TreeCRF:
    """Maximise the likelihood of the known labels, marginalising over the ``UNKNOWN`` ones.

    If no label is known, all weights stay 0.
    """
    model = TreeCRF(
        np.zeros(forest.own.shape[1]), np.zeros((forest.link.shape[1], 2, 2))
    )
    label_mask = (
        _MASKED_LOG_POTENTIAL
        * np.stack([labels == CONTENT, labels == BOILERPLATE], axis=1)[:, None]
    )

    def compute_gradients() -> list[np.ndarray]:
        potentials = model.potentials(forest)
        grad_potentials = compute_pairwise_marginals(
            forest, potentials
        ) - compute_pairwise_marginals(forest, potentials + label_mask)
        return [
            forest.own.T @ grad_potentials[:, :, CONTENT].sum(axis=1)
            + l2_penalty * model.own,
            np.tensordot(forest.link.T, grad_potentials, axes=1)
            + l2_penalty * model.link,
        ]

    optimize_adam([model.own, model.link], compute_gradients, steps, learning_rate)
    return model


def _to_binary_distribution(content_prob: np.ndarray) -> np.ndarray:
    return np.stack([1 - content_prob, content_prob], axis=-1)
