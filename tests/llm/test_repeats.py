"""Test suffix arrays, chunking and duplicate substring removal against brute-force references."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from millrace.llm.arrays import sizes_to_offsets
from millrace.llm.pieces import split_into_chunks
from millrace.llm.repeats import remove_duplicate_substrings
from millrace.llm.suffix_array import build_suffix_arrays
from millrace.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.plans import get_query_plan, assert_scalable_plan
from tests.support.tables import assert_same_rows, rows

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00aab\xff"), max_size=25).map(bytes)
periodic_texts = st.lists(
    st.builds(bytes.__mul__, small_alphabet_bytes, st.integers(1, 4)), max_size=4
)


def concatenate_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.array(
        list(map(len, texts)), int
    )


def reference_remove_repeats(input_rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in input_rows]
    counts = Counter(
        t[start : start + length] for t in texts for start in range(len(t) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(input_rows, texts):
        mask = bytearray(b"." * len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        parts = [text[run.start() : run.end()] for run in re.finditer(rb"\.+", mask)]
        decoded_text = "".join(part.decode(errors="ignore") for part in parts)
        results.append((doc_id, spans, b"".join(parts), decoded_text))
    return results


def assert_removal_matches_reference(
    input_rows: list[tuple], length: int, **options
) -> None:
    docs_df = with_conflicting_columns(
        make_documents_df(input_rows), "removed", "doc", "_key"
    )
    cleaned_df = assert_scalable_plan(
        remove_duplicate_substrings(docs_df, length, **options)
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "removed", "kept_bytes", "kept_text", "_key"),
        [(*row, "own") for row in reference_remove_repeats(input_rows, length)],
    )


def reference_repeat_report(input_rows: list[tuple], length: int) -> list[list[dict]]:
    texts = [tuple((text or "").encode().split()) for _, text in input_rows]
    counts = Counter(
        t[start : start + length] for t in texts for start in range(len(t) - length + 1)
    )
    results = []
    for words in texts:
        mask = bytearray(b"." * len(words))
        for start in range(len(words) - length + 1):
            if counts[words[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        results.append(spans)
    return results


def assert_report_matches_reference(
    input_rows: list[tuple], length: int, report_words: int, **options
) -> None:
    docs_df = with_conflicting_columns(
        make_documents_df(input_rows), "removed", "repeated_words"
    )
    cleaned_df = assert_scalable_plan(
        remove_duplicate_substrings(
            docs_df, length, report_words=report_words, **options
        )
    )
    expected = zip(
        reference_remove_repeats(input_rows, length),
        reference_repeat_report(input_rows, report_words),
    )
    assert_same_rows(
        cleaned_df.select(
            "doc_id", "removed", "kept_bytes", "kept_text", "repeated_words"
        ),
        [(*row, spans) for row, spans in expected],
    )


@settings(deadline=None)
@given(periodic_texts)
@example(
    [b"graindraining", b"", b"mississippi", b"a" * 300, generate_prose(1, 400).encode()]
)
def test_suffixes_are_sorted_within_each_text(texts):
    data, sizes = concatenate_texts(texts)
    expected = [
        offset + start
        for text, offset in zip(texts, sizes_to_offsets(sizes))
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert build_suffix_arrays(data, sizes).tolist() == expected


@settings(deadline=None)
@given(periodic_texts, st.integers(1, 12), st.integers(1, 12))
@example([b"ab" * 20_000, generate_prose(1, 9000).encode() * 2], 12, 4)
def test_chunks_cover_each_window_once_and_duplicates_share_anchor(
    texts, length, width
):
    data, sizes = concatenate_texts(texts)
    offsets = sizes_to_offsets(sizes)
    content = data.tobytes()
    chunks = split_into_chunks(data, offsets, length, min(width, length))
    starts, chunks_by_window = [], defaultdict(list)
    for chunk_id, (chunk_start, size) in enumerate(zip(chunks.start, chunks.size)):
        for start in range(chunk_start, chunk_start + size - length + 1):
            starts.append(start)
            chunks_by_window[content[start : start + length]].append(chunk_id)
    assert starts == [
        n for a, b in zip(offsets, offsets[1:]) for n in range(a, b - length + 1)
    ]
    for chunk_ids in chunks_by_window.values():
        assert len(set(chunks.anchor[chunk_ids])) == 1
        assert all(
            chunks.recurs[chunk_id]
            for chunk_id, count in Counter(chunk_ids).items()
            if count > 1
        )


def test_removal_handles_edge_cases_and_injected_duplicates():
    passage = generate_prose(70, 120)
    cross_doc_duplicates = [
        (100 + n, generate_prose(100 + n) + passage + generate_prose(200 + n, n))
        for n in range(5)
    ]
    within_doc_duplicate = (
        110,
        generate_prose(71, 100) + generate_prose(72) + generate_prose(71, 100),
    )
    assert_removal_matches_reference(
        [*EDGE_CASE_DOCUMENTS, *cross_doc_duplicates, within_doc_duplicate], 400
    )


@pytest.mark.parametrize("shard_bytes", [40, 1 << 15])
def test_removes_dense_duplicates_across_split_shards(like_a_cluster, shard_bytes):
    rng = random.Random(1)
    input_rows = [
        (n, "".join(rng.choices("abéè€", k=rng.randint(0, 90)))) for n in range(120)
    ]
    assert_removal_matches_reference(input_rows, 14, shard_bytes=shard_bytes)


def test_word_span_report_handles_edge_cases_and_whitespace_variants():
    words = generate_prose(70, 50).split()
    separators = [" ", "\n", " \t\x0b\x0c\r", "\xa0", "\x1c"]
    whitespace_variants = [
        (100 + n, f" {generate_prose(100 + n)} {sep.join(words)} ")
        for n, sep in enumerate(separators)
    ]
    extra_rows = [
        (110, " ".join(words[1:])),
        (111, " " * 500),
        (None, f"x {' '.join(words)}"),
    ]
    assert_report_matches_reference(
        [*EDGE_CASE_DOCUMENTS, *whitespace_variants, *extra_rows], 400, 50
    )


@pytest.mark.parametrize("shard_bytes", [40, 1 << 15])
def test_reports_dense_duplicate_word_spans_across_split_shards(
    like_a_cluster, shard_bytes
):
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices(["a", "bé", "€"], k=rng.randint(0, 90)))
        for _ in range(120)
    ]
    input_rows = [(n % 7 or None, text) for n, text in enumerate(texts)]
    assert_report_matches_reference(input_rows, 30, 9, shard_bytes=shard_bytes)


def test_duplicate_must_reach_min_length_within_one_document():
    texts = ["<abcde>", "[abcde]", "(fghi)", "{fghi}", "klm", "no", "klmno"]
    cleaned_df = remove_duplicate_substrings(
        make_documents_df(list(enumerate(texts))).orderBy("doc_id").coalesce(1), 5
    )
    assert rows(cleaned_df, "doc_id", "kept_text") == list(
        enumerate(["<>", "[]", *texts[2:]])
    )


def test_texts_are_shuffled_once(sample_tables, spark, like_a_cluster):
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet").select(
        "doc_id", "text"
    )
    cleaned_df = remove_duplicate_substrings(docs_df)
    cleaned_df.collect()
    reused_exchanges = re.findall(
        r"ReusedExchange \[Reuses.*\nOutput.*", get_query_plan(cleaned_df)
    )
    assert any("text#" in exchange for exchange in reused_exchanges)


def test_heavily_duplicated_row_is_spread_across_partitions(spark, like_a_cluster):
    docs_df = spark.range(30_000, numPartitions=24).select(
        lit(7), lit("one and the same text")
    )
    cleaned_df = remove_duplicate_substrings(
        materialize(docs_df.toDF("doc_id", "text")), 20
    )
    partition_counts = rows(
        cleaned_df.groupBy("kept_text", spark_partition_id()).count()
    )
    assert {text for text, _, _ in partition_counts} == {""}
    assert sum(count for _, _, count in partition_counts) == 30_000
    assert len(partition_counts) > 3
