"""Tests for exact text statistics and document filtering based on line labels."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.line_counts import compute_line_stats
from millrace.llm.quality_rules import apply_quality_rules, fit_line_model
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.plans import get_query_plan
from tests.support.tables import assert_same_rows, rows, table, values

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def generate_low_quality_text(seed: int, num_words: int = 60) -> str:
    """Generate synthetic prose corrupted with one of three noise patterns."""
    text = generate_prose(seed, num_words)
    corrupted = [
        text.replace(" ", " | "),
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
    ]
    return corrupted[seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    return fit_line_model(
        make_documents_df(
            [
                (n, generate_low_quality_text(n) if n % 4 == 0 else generate_prose(n))
                for n in range(200)
            ]
        )
    )


@settings(deadline=None)
@given(st.lists(st.text("aaé#   \n\r", max_size=90), min_size=1, max_size=4))
def test_counts_never_leak_between_texts(texts):
    line_stats = compute_line_stats(pa.array(["ignored", *texts])[1:])
    metrics = ["words", "chars", "symbols", "duplicates", "repeat_words"]
    assert list(
        zip(*[line_stats.per_text(line_stats[metric]) for metric in metrics])
    ) == list(map(plain_counts, texts))


def test_counts_are_exact_for_edge_case_rows(model):
    result = apply_quality_rules(
        with_conflicting_columns(
            make_documents_df(EDGE_CASE_DOCUMENTS), "kept", "_fields"
        ),
        model,
    )
    expected = [
        (doc_id, *plain_counts(text or ""), "own")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_same_rows(result.select("doc_id", *COUNT_COLUMNS, "_fields"), expected)
    assert values(result.filter("kept"), "doc_id") == [None, 13, 50, 50, 50]


def test_base_rules_at_threshold_boundaries(model):
    def make_distinct_words(count: int) -> str:
        return " ".join(f"w{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(count))

    texts = [
        make_distinct_words(9),
        make_distinct_words(10),
        *[f"a b c d e {make_distinct_words(n)} a b c d e" for n in (39, 40)],
    ]
    result = apply_quality_rules(make_documents_df(list(enumerate(texts))), model)
    assert rows(result, "doc_id", "base_failed", "kept") == [
        (0, True, False),
        (1, False, True),
        (2, True, False),
        (3, False, True),
    ]


def test_rejects_unseen_low_quality_text_and_keeps_prose(model):
    unseen = [
        (n, generate_low_quality_text(n) if n % 2 else generate_prose(n))
        for n in range(1000, 1060)
    ]
    result = apply_quality_rules(make_documents_df(unseen), model)
    expected = [(n, False, n % 2 == 0) for n, _ in unseen]
    assert rows(result, "doc_id", "base_failed", "kept") == expected


def test_content_ratio_determines_whether_document_is_kept(model):
    def to_single_line(text: str) -> str:
        return text.replace("\n", " ")

    texts = [
        f"{to_single_line(generate_low_quality_text(3, noise_words))}\n{to_single_line(generate_prose(1, content_words))}"
        for noise_words, content_words in ((10, 90), (90, 10))
    ]
    result = apply_quality_rules(
        table("doc_id int, text string", *enumerate(texts)), model
    )
    assert rows(result, "doc_id", "content_lines", "kept") == [
        (0, [False, True], True),
        (1, [False, True], False),
    ]
    assert "Exchange" not in get_query_plan(result)


def test_untrained_model_falls_back_to_base_rules():
    untrained_model = fit_line_model(make_documents_df([]))
    result = apply_quality_rules(
        make_documents_df([(1, generate_low_quality_text(1)), (2, "short")]),
        untrained_model,
    )
    assert rows(result, "doc_id", "kept") == [(1, True), (2, False)]
