"""Each corpus pipeline stage is applied to the full output of the previous stage."""

import pytest

import corpus_pipeline
from millrace.llm import jobs
from millrace.llm.bpe import decode_documents
from millrace.storage import materialize
from tests.llm.corpus import generate_prose, with_conflicting_columns, write_corpus
from tests.support.tables import check_in_parallel, rows, values

PASSAGE = generate_prose(99, 90)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input and stage outputs for a corpus with low-quality text, duplicates and a shared passage."""
    texts = {n: generate_prose(n, 200) for n in range(30)}
    texts |= {40: texts[0], 41: texts[1].replace("ka", "KA"), 42: None, 43: "too short"}
    texts |= {44 + n: generate_prose(n + 44).replace(" ", " ### ") for n in range(3)}
    texts |= {
        50 + n: f"{generate_prose(n + 50, 200)} {PASSAGE} {generate_prose(n + 60, 200)}"
        for n in range(2)
    }
    input_rows = [
        (n, text, "aa", "abc"[n % 3], len(text or "")) for n, text in texts.items()
    ]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("planted"), documents=[*input_rows, input_rows[2]]
    )
    docs = jobs.read_corpus_table(spark, corpus_dir, "documents")
    results = [with_conflicting_columns(docs, "kept", "removed", "size", "epoch")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    return results


def test_intermediate_stages_preserve_columns(stages):
    for result in stages[1:-1]:
        assert result.dtypes == stages[0].dtypes
        assert set(rows(result, "kept", "removed", "size", "epoch")) == {("own",) * 4}


def test_removes_only_low_quality_and_duplicate_documents(stages):
    assert values(stages[1], "doc_id") == sorted([*range(30), 2, 40, 41, 50, 51])
    assert values(stages[2], "doc_id") == [*range(30), 50, 51]


def test_removes_only_the_duplicate_passage(stages):
    original_texts = dict(rows(stages[2], "doc_id", "text"))
    for doc_id, text, n_chars in rows(stages[3], "doc_id", "text", "n_chars"):
        assert n_chars == len(text)
        assert (
            text == original_texts[doc_id] if doc_id < 50 else PASSAGE[:60] not in text
        )
        assert len(original_texts[doc_id]) - len(text) < len(PASSAGE) + 20


def test_mixing_upsamples_documents_and_token_ids_round_trip(stages):
    mixed_ids = values(stages[4], "doc_id")
    assert len(mixed_ids) == pytest.approx(1.5 * 32, abs=3)
    assert all(mixed_ids.count(doc_id) == 2 for doc_id in range(0, 30, 3))
    decoded = decode_documents(stages[5], jobs.load_corpus_ranks())
    decoded_texts = decoded.selectExpr("doc_id", "string(decoded)")
    assert rows(decoded_texts) == rows(stages[4], "doc_id", "text")


def test_handles_edge_case_and_empty_tables(spark, odd_corpus, empty_corpus):
    expected = {odd_corpus: {None, 13, 50}, empty_corpus: set()}

    def check_doc_ids(corpus_dir: str) -> None:
        assert (
            set(values(corpus_pipeline.run(spark, corpus_dir), "doc_id"))
            == expected[corpus_dir]
        )

    check_in_parallel(check_doc_ids, expected)
