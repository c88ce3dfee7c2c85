"""Tests for the built-in jobs on the sample corpus, edge-case rows and empty tables."""

import hashlib
import html
import re
import runpy
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from pyspark.sql.pandas.types import from_arrow_schema

from millrace import cli
from millrace.llm import jobs
from millrace.llm.statements import load_sql
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, SCHEMAS, write_corpus
from tests.llm.test_bpe import make_tiktoken_encoder
from tests.support.plans import assert_scalable_plan
from tests.support.tables import (
    assert_same_rows,
    check_in_parallel,
    rows,
    read_source_rows,
    values,
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("job", jobs.JOBS.values())
def test_no_rows_are_lost_on_edge_case_and_empty_tables(
    spark, odd_corpus, empty_corpus, job
):
    edge_case_count = 1 if job is jobs.nearest_embeddings else len(EDGE_CASE_DOCUMENTS)
    expected = {odd_corpus: edge_case_count, empty_corpus: 0}

    def check_row_count(corpus_dir: str) -> None:
        assert (
            len(rows(assert_scalable_plan(job(spark, corpus_dir))))
            == expected[corpus_dir]
        )

    check_in_parallel(check_row_count, expected)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.line_quality_rules, "word_and_repeat_counts"),
        (jobs.repeated_passages, "bytes_in_repeats"),
        (jobs.nearest_embeddings, "best_inner_products"),
    ],
)
def test_results_match_reference_sql(spark, sample_tables, job, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{sample_tables}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(load_sql(name)).to_arrow_table()
    actual = job(spark, sample_tables).select(expected.column_names)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, [tuple(row.values()) for row in expected.to_pylist()])


def test_reports_duplicate_passage_below_removal_threshold(spark, tmp_path):
    words = [f"w{n}" for n in range(51)]
    passage = " ".join(words)
    texts = [f"one {passage} two", f"three {passage} four", " ".join(words[:49])]
    documents = [(*row, None, None, None) for row in enumerate(texts)]
    assert_same_rows(
        jobs.repeated_passages(spark, write_corpus(tmp_path, documents=documents)),
        [
            (0, 201, 0, 0, sha256(texts[0]), 51, True),
            (1, 204, 0, 0, sha256(texts[1]), 51, True),
            (2, 185, 0, 0, sha256(texts[2]), 0, False),
        ],
    )


def test_token_digests_match_tiktoken(spark, sample_tables):
    encode = make_tiktoken_encoder(jobs.load_corpus_ranks())
    encoded = [
        (row, encode(row["text"]))
        for row in read_source_rows(sample_tables, "documents")
    ]
    assert_same_rows(
        jobs.bpe_round_trip(spark, sample_tables),
        [
            (
                row["doc_id"],
                len(ids),
                sha256(" ".join(map(str, ids))),
                sha256(row["text"]),
            )
            for row, ids in encoded
        ],
    )


def test_extracts_article_from_each_sample_page(spark, sample_tables):
    def build_expected_row(page: dict) -> tuple:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        return page["page_id"], page["url"], text, len(text)

    pages = read_source_rows(sample_tables, "pages")
    assert_same_rows(
        jobs.page_main_text(spark, sample_tables), map(build_expected_row, pages)
    )


def test_sampled_size_is_close_to_target_for_each_source(spark, sample_tables):
    sources = jobs.source_mix(spark, sample_tables).groupBy(
        "source", "source_size", "target"
    )
    source_stats = rows(sources.agg(F.sum("taken"), F.max("size"), F.max("copies")))
    assert sum(row[2] for row in source_stats) == pytest.approx(
        1.5 * sum(row[1] for row in source_stats)
    )
    for _, _, target, sampled_size, max_doc_size, max_copies in source_stats:
        assert abs(sampled_size - target) <= max_doc_size / 2
        assert max_copies <= 2


@pytest.mark.parametrize(
    ("job", "table", "truth", "guess", "wrong"),
    [
        (jobs.language_id, "documents", "lang", "lang_pred", "zz"),
        (jobs.quality_scores, "labels", "quality", "predicted", 0),
    ],
)
def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_tables, tmp_path, job, table, truth, guess, wrong
):
    predictions = spark.createDataFrame(job(spark, sample_tables).toArrow())
    held_out = predictions.where("held_out")
    labelled = held_out.join(
        jobs.read_corpus_table(spark, sample_tables, table), "doc_id"
    )
    assert labelled.agg(avg((col(truth) == col(guess)).cast("int"))).first()[0] > 0.97

    held_out_ids = set(values(held_out, "doc_id"))
    tables = {
        name: read_source_rows(sample_tables, name) for name in ("documents", "labels")
    }
    for row in tables[table]:
        row[truth] = wrong if row["doc_id"] in held_out_ids else row[truth]
    corrupted = {
        name: [[row[c] for c in SCHEMAS[name]] for row in tables[name]]
        for name in tables
    }
    assert_same_rows(job(spark, write_corpus(tmp_path, **corrupted)), rows(predictions))


def test_jobs_run_from_cli(spark, odd_corpus, tmp_path):
    output_path = str(tmp_path / "matches")
    arguments = ["--data-dir", odd_corpus, "--query-every", "1", "--save", output_path]
    cli.main(["nearest_embeddings", *arguments], jobs.JOBS)
    assert rows(spark.read.parquet(output_path)) == [(0, 1, 1, 2048), (1, 1, 0, 2048)]


def test_readme_lists_every_job_and_example_runs(spark, sample_tables, tmp_path):
    readme = Path(jobs.__file__).with_name("README.md").read_text()
    assert all(f"| `{name}` |" in readme for name in jobs.JOBS)
    [example] = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    code = example.replace("/data/corpus", sample_tables).replace(
        "/data/out", str(tmp_path)
    )
    (tmp_path / "example.py").write_text(code)
    shards = runpy.run_path(str(tmp_path / "example.py"), {"spark": spark})["shards"]
    assert set(values(shards.rows, "source")) == {"src0", "src1"}
