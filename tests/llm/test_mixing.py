"""Source mixing allocates targets by weight and meets them with full epochs, then weighted sampling."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, lit, spark_partition_id, when

from millrace.llm.mixing import mix_sources, explode_epochs
from millrace.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.plans import get_query_plan, assert_scalable_plan
from tests.support.tables import assert_same_rows, rows, make_partitioned_df, values

SCHEMA = "doc_id bigint, text string, source string"
SAMPLED_SIZE_EXPR = "sum(size * copies)"


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"B": 10, "a": 30, "é": 100, None: 60}
    docs = make_partitioned_df(
        SCHEMA, [(n, "word", source) for source in sizes for n in range(sizes[source])]
    )
    mixed = mix_sources(docs, [5, 2, 1], budget=1.5)
    # With a 300-word budget, B and a hit their caps first, then null, whose weight cycles back to 5.
    assert_same_rows(
        mixed.groupBy("source", "source_size", "target").agg(expr(SAMPLED_SIZE_EXPR)),
        [
            ("B", 10, 20.0, 20),
            ("a", 30, 60.0, 60),
            ("é", 100, 100.0, 100),
            (None, 60, 120.0, 120),
        ],
    )


def test_banded_sampling_matches_full_sort_per_source(like_a_cluster):
    docs = make_partitioned_df(
        SCHEMA,
        [(n, generate_prose(n, 5 + n % 40), "ab"[n % 3 > 0]) for n in range(600)],
    )
    weights = {"a": 1, "b": 1}
    mixed = assert_scalable_plan(mix_sources(docs, weights))
    assert rows(mixed) == rows(mix_sources(docs.repartition(3), weights, bands=0))
    totals = mixed.groupBy("source", "target").agg(
        expr(SAMPLED_SIZE_EXPR), F.min("copies"), F.max("copies")
    )
    [
        (_, target, sampled_size_a, *copy_range_a),
        (_, _, sampled_size_b, *copy_range_b),
    ] = rows(totals)
    assert (sampled_size_a, sampled_size_b) == pytest.approx((target, target), abs=22)
    assert (copy_range_a, copy_range_b) == ([1, 2], [0, 1])
    assert not any(
        operator in get_query_plan(mixed) for operator in ("Python", "Arrow", "Pandas")
    )


def test_sampling_is_quality_weighted_and_avoids_single_partition_sort(
    spark, like_a_cluster
):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "'word' AS text", "'all' AS source"
    )
    quality = when(col("doc_id") % 2 == 0, 1.0).otherwise(0.25)
    mixed = mix_sources(docs, [1], budget=0.1, quality=quality)
    [(_, high_quality_copies), (_, low_quality_copies)] = rows(
        mixed.groupBy(col("doc_id") % 2).sum("copies")
    )
    assert high_quality_copies + low_quality_copies == 800
    assert 3 < high_quality_copies / low_quality_copies < 4.6
    assert max(values(mixed.groupBy(spark_partition_id()).count(), "count")) < 8000 / 5


@pytest.mark.parametrize("budget", [1, 1.5])
def test_heavily_duplicated_row_is_spread_across_partitions(
    spark, like_a_cluster, budget
):
    duplicates = spark.range(30_000, numPartitions=24).select(
        lit(7), lit("two words"), lit("a")
    )
    mixed = mix_sources(
        materialize(duplicates.toDF("doc_id", "text", "source")), [1], budget=budget
    )
    partition_stats = rows(
        mixed.groupBy(spark_partition_id()).agg(F.count("*"), F.sum("copies"))
    )
    assert sum(count for _, count, _ in partition_stats) == 30_000
    assert sum(copies for _, _, copies in partition_stats) == budget * 30_000
    assert max(count for _, count, _ in partition_stats) <= 30_000 / 2


def test_most_rows_stay_in_input_partition_with_few_sources(spark):
    docs = spark.range(8000, numPartitions=4)
    docs = docs.selectExpr("id AS doc_id", "'word' AS text", "string(id % 3) AS source")
    mixed = mix_sources(docs, [5, 2, 1]).withColumn("task", spark_partition_id())
    assert (
        sum(
            partition_id != doc_id // 2000
            for doc_id, partition_id in rows(mixed, "doc_id", "task")
        )
        < 40
    )


def test_preserves_all_edge_case_rows():
    input_rows = [
        (*row, None if n % 2 else "listed") for n, row in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    docs = make_partitioned_df(SCHEMA, [*input_rows, (99, "word", "unlisted")])
    docs = with_conflicting_columns(docs, "size", "_band", "_key")
    edge_case_weights = lit([0.0, -1.0, float("nan"), float("inf")])
    quality = element_at(edge_case_weights, (col("doc_id") % 4 + 1).cast("int"))
    mixed = mix_sources(docs, {"listed": 1, None: 1}, budget=9, quality=quality)
    sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, text, _ in input_rows
    ]
    assert_same_rows(
        mixed.select("doc_id", "size", "copies", "_band"),
        [(doc_id, size, 2 if size else 0, "own") for doc_id, size in sizes]
        + [(99, 1, 0, "own")],
    )
    assert values(explode_epochs(mixed).where("doc_id IN (0, 3, 99)"), "epoch") == [
        0,
        1,
    ]


def test_corpus_without_words_has_zero_targets():
    mixed = mix_sources(
        make_partitioned_df(SCHEMA, [(1, None, "a"), (2, " ", None)]), [5, 2, 1]
    )
    assert (
        rows(mixed, "size", "source_size", "target", "copies") == [(0, 0, 0.0, 0)] * 2
    )
