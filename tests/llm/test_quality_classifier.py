"""Tests for boosted tree training, vectorized prediction and quality scoring."""

import numpy as np
import pytest

from millrace.llm.boosting import fit_trees
from millrace.llm.quality_classifier import (
    fit_quality_model,
    quality_score,
    text_statistics,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_prose
from tests.support.tables import rows, make_partitioned_df, table, values


def test_trees_learn_ring_boundary_and_match_reference_traversal():
    points = np.random.default_rng(0).normal(size=(3000, 3))
    labels = (np.abs(np.hypot(points[:, 0], points[:, 1]) - 1.2) < 0.5).astype(float)
    model = fit_trees(points[:2000], labels[:2000])
    assert np.mean((model.predict(points[2000:]) > 0.5) == labels[2000:]) > 0.93

    def traverse_tree(point: np.ndarray, tree: int) -> float:
        node = 0
        num_internal_nodes = model.feature.shape[1]
        while node < num_internal_nodes:
            is_above = point[model.feature[tree, node]] > model.threshold[tree, node]
            node = 2 * node + (2 if is_above else 1)
        return model.leaf_value[tree, node - num_internal_nodes]

    margins = [
        model.base + sum(traverse_tree(p, tree) for tree in range(60))
        for p in points[:20]
    ]
    assert model.predict(points[:20]) == pytest.approx(
        1 / (1 + np.exp(-np.array(margins)))
    )


def test_constant_features_predict_class_prior():
    model = fit_trees(np.zeros((400, 2)), np.tile([1.0, 1, 1, 0], 100))
    assert model.predict(np.array([[0.0, 0], [9, -9]])) == pytest.approx(0.75, abs=0.01)


def test_scores_unseen_and_edge_case_texts():
    def make_text(n: int) -> str:
        return generate_prose(n) if n % 2 else generate_prose(n).replace(" ", " $$ ")

    edge_case_examples = [
        (None, 0),
        ("", 0),
        (generate_prose(1), None),
        (generate_prose(2), 7),
    ]
    examples = [(make_text(n), n % 2) for n in range(80)]
    labelled = make_partitioned_df(
        "text string, label int", examples + edge_case_examples
    )
    model = fit_quality_model(labelled, text_statistics(), "label")
    score_col = quality_score(model, text_statistics())
    unseen_scores = rows(
        make_documents_df([(n, make_text(n)) for n in range(100, 140)]),
        "doc_id",
        score_col,
    )
    assert all(round(score) == n % 2 for n, score in unseen_scores)
    edge_case_scores = rows(make_documents_df(EDGE_CASE_DOCUMENTS), "text", score_col)
    assert len(edge_case_scores) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= score <= 1 for _, score in edge_case_scores)
    assert dict(edge_case_scores)[None] == dict(edge_case_scores)[""]


def test_score_defaults_to_half_without_training_examples():
    invalid_examples = table("statistics array<float>, label int", (None, 1))
    model = fit_quality_model(invalid_examples, "statistics", "label")
    assert values(invalid_examples, quality_score(model, "statistics")) == [0.5]
