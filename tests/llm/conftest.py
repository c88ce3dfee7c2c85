"""Fixtures for edge-case and empty corpus directories."""

import math

import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    lang_source_pairs = [("aa", "web"), (None, "books"), ("bb", None)]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (*row, *lang_source_pairs[n % 3], None)
            for n, row in enumerate(EDGE_CASE_DOCUMENTS)
        ],
        labels=[
            (0, 0),
            (1, None),
            (None, 1),
            (12, 0),
            (13, 1),
            (13, 1),
            (50, 1),
            (50, 0),
        ],
        pages=[(page_id, None, html) for page_id, html in EDGE_CASE_DOCUMENTS],
        embeddings=[
            (0, [1, 0]),
            (1, [0.5, 1]),
            (20, None),
            (40, [None, 1]),
            (60, [math.nan, 1]),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
