"""CRF message passing and Viterbi decoding match brute-force enumeration of all labellings."""

from itertools import product

import numpy as np
import pytest

from millrace.llm.crf import UNKNOWN, TreeCRF, Forest, fit_crf


def make_random_case(seed: int, num_nodes: int = 9) -> tuple[TreeCRF, Forest]:
    rng = np.random.default_rng(seed)
    is_chain = seed % 2
    parent = np.array(
        [n - 1 if is_chain else rng.integers(-1, n) for n in range(num_nodes)]
    )
    depth = np.zeros(num_nodes, int)
    for node in np.flatnonzero(parent >= 0):
        depth[node] = depth[parent[node]] + 1
    forest = Forest(
        parent, depth, rng.normal(size=(num_nodes, 3)), rng.normal(size=(num_nodes, 2))
    )
    return TreeCRF(rng.normal(size=3), rng.normal(size=(2, 2, 2))), forest


@pytest.mark.parametrize("seed", range(12))
def test_inference_is_exact(seed):
    crf, forest = make_random_case(seed)
    potentials = crf.potentials(forest)
    nodes = np.arange(len(forest.parent))
    labellings = np.array(list(product((0, 1), repeat=len(nodes))))
    parent_labels = np.where(forest.parent < 0, 0, labellings[:, forest.parent])
    scores = potentials[nodes, parent_labels, labellings].sum(axis=1)
    assert crf.viterbi(forest).tolist() == labellings[scores.argmax()].tolist()
    assert crf.marginals(forest) == pytest.approx(
        np.average(labellings, 0, np.exp(scores))
    )


def test_ambiguous_node_takes_label_of_neighbours():
    evidence = np.tile([1, 1, 0, 1, 1, -1, -1, 0, -1, -1], 20)
    depth = np.arange(len(evidence)) % 5
    parent = np.where(depth > 0, np.arange(len(evidence)) - 1, -1)
    forest = Forest(
        parent, depth, evidence[:, None], (depth > 0)[:, None].astype(float)
    )
    true_labels = np.tile(np.repeat([1, 0], 5), 20)
    train_labels = np.where(np.arange(len(true_labels)) < 100, true_labels, UNKNOWN)
    assert (
        fit_crf(forest, train_labels).viterbi(forest).tolist() == true_labels.tolist()
    )
