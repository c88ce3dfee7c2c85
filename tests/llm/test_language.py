"""Tests for GRU gradients and document-level language identification."""

import numpy as np
import pytest

from millrace.llm.gru import PADDING, Network
from millrace.llm.language import fit_language_model, identify_language
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.tables import rows, make_partitioned_df

# Synthetic languages. The first two share an alphabet and differ only in character order.
LANGUAGES = {"abc": ["abc", "def"], "cba": ["cba", "fed"], "xyz": ["ху", "zé"]}


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_prose(n, 30, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(20)
    ]
    invalid_examples = [(None, "none"), ("123", "digits"), ("unnamed", None)]
    return fit_language_model(
        make_partitioned_df("text string, lang string", examples + invalid_examples),
        window=24,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*[w.astype(float) for w in Network.untrained(3, 4, rng).weights])
    windows = np.array([[1, 2], [2, 0], [1, 1], [0, PADDING], [2, PADDING]])
    labels = np.array([2, 0])

    def compute_loss() -> float:
        label_probs = network.probabilities(windows)[:, labels, [0, 1]]
        return -np.log(label_probs[windows != PADDING]).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_padding_does_not_affect_probabilities():
    network = Network.untrained(3, 4, np.random.default_rng(0))
    padded_probs = network.probabilities(np.array([[5], [6], [PADDING], [PADDING]]))
    assert padded_probs[:2] == pytest.approx(
        network.probabilities(np.array([[5], [6]])), abs=1e-6
    )
    assert not padded_probs[2:].any()


def test_classifies_unseen_texts_by_character_order(model):
    unseen = [
        (generate_prose(n, 12, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for n in range(50, 60)
    ]
    predictions = identify_language(
        make_partitioned_df("text string, lang string", unseen), model
    )
    assert model.languages == tuple(LANGUAGES)
    assert all(
        lang == lang_pred and score > 0.6
        for lang, lang_pred, score in rows(predictions.drop("text"))
    )


def test_prediction_uses_full_text(model):
    text = generate_prose(1, 2000, LANGUAGES["abc"]) + generate_prose(
        2, 6000, LANGUAGES["cba"]
    )
    [(lang_pred, score)] = rows(
        identify_language(make_documents_df([(1, text)]), model), "lang_pred", "score"
    )
    assert (lang_pred, score) == ("cba", pytest.approx(0.75, abs=0.05))


def test_texts_without_letters_are_undetermined(model):
    predictions = identify_language(
        with_conflicting_columns(
            make_documents_df(EDGE_CASE_DOCUMENTS), "score", "_fields"
        ),
        model,
    )
    actual = rows(predictions, "text", "lang_pred", "score", "_fields")
    assert len(actual) == len(EDGE_CASE_DOCUMENTS)
    for text, lang, score, passthrough_value in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            (lang in LANGUAGES and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )
        assert passthrough_value == "own"


def test_language_is_undetermined_without_training_examples():
    unlabelled = make_partitioned_df("text string, lang string", [("words", None)])
    predictions = identify_language(unlabelled, fit_language_model(unlabelled))
    assert rows(predictions) == [("words", None, "und", 0)]
