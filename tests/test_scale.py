"""Scalability tests for predicate pushdown, shuffle reduction and skew handling."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sha1, spark_partition_id, when

from millrace import plans
from millrace.operators.duplicates import deduplicate, mark_duplicates
from millrace.operators.joins import (
    as_of_day_join,
    having_key,
    lookup_join,
    nest_join_in_parts,
)
from millrace.operators.merge import classify_inserts
from millrace.operators.ordering import PARTITION_COLUMN, sort_into_partitions, top_rows
from millrace.quality.checks import flag_unique
from millrace.quality.profile import profile_columns
from millrace.sinks.partitions import rebalance_for_write
from millrace.storage import materialize_bucketed
from tests.support.plans import get_query_plan
from tests.support.tables import rows, values

ROWS = 60_000


@pytest.fixture
def skewed(spark, like_a_cluster, configure):
    """A DataFrame with a third of its rows on one key, with AQE thresholds lowered to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        }
    )
    row_id = col("id")
    return spark.range(ROWS, numPartitions=12).withColumns(
        {
            "key": when(row_id % 3 == 0, 0).otherwise(row_id),
            "day": lit("2025-06-01").cast("date"),
            "text": sha1(row_id.cast("string")),
        }
    )


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(lambda df: mark_duplicates(df, "key", "id"), id="mark_duplicates"),
        pytest.param(lambda df: flag_unique(df, "key"), id="flag_unique"),
        pytest.param(lambda df: having_key(df, df, "key"), id="having_key"),
        pytest.param(
            lambda df: classify_inserts(df, df, "key", "id"), id="classify_inserts"
        ),
        pytest.param(lambda df: rebalance_for_write(df, "key"), id="clustered"),
        pytest.param(
            lambda df: as_of_day_join(
                df,
                df.groupBy("key").agg(F.min("day").alias("opened")),
                "key",
                "day",
                "opened",
            ),
            id="as_of_day_join",
        ),
    ],
)
def test_hot_key_is_split_across_tasks(skewed, operator):
    task_ids = (
        operator(skewed).withColumn("task", spark_partition_id()).toArrow()["task"]
    )
    assert len(task_ids) == ROWS
    assert max(task_ids.value_counts().field("counts").to_pylist()) < ROWS / 10


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [0, None])
def test_salting_splits_hot_key_and_preserves_rows_without_aqe_skew_join(
    skewed, configure, how, hot
):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    df = skewed.replace(0, hot, "key")
    lookup = (
        df.select("key", (-col("key")).alias("found")).distinct().filter("key % 2 = 0")
    )
    joined = lookup_join(df, lookup, "key", how, hot_in=df)
    assert rows(joined) == rows(lookup_join(df, lookup, "key", how))
    assert max(values(joined.groupBy(spark_partition_id()).count(), "count")) < ROWS / 8


def test_salting_splits_hot_key_from_single_input_partition(spark, skewed, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    df = spark.range(ROWS, numPartitions=3).withColumn(
        "key", greatest("id", lit(ROWS // 3))
    )
    joined = lookup_join(df, df.select("key").distinct(), "key", "inner", hot_in=df)
    assert max(values(joined.groupBy(spark_partition_id()).count(), "count")) < ROWS / 8


def test_hot_key_detection_is_cached_and_skipped_for_small_lookup(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup

    def triggers_scan(lookup_row_count: int) -> bool:
        previous_job_ids = set(get_job_ids())
        df = spark.range(ROWS + 1)
        lookup_join(df, spark.range(lookup_row_count), "id", hot_in=df)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return bool(set(get_job_ids()) - previous_job_ids)

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert [triggers_scan(9), triggers_scan(ROWS), triggers_scan(ROWS)] == [
        False,
        True,
        False,
    ]


def test_nest_join_splits_large_child_array_into_parts(spark, skewed):
    parents = spark.range(4).toDF("key")
    nested = nest_join_in_parts(parents, skewed, "key", "children", ["id"], 1000)
    sizes = rows(nested, "key", "part", F.size("children"))
    assert sizes[20:] == [(1, 0, 1), (2, 0, 1), (3, 0, 0)]
    assert sum(size for _, _, size in sizes[:20]) == ROWS / 3
    assert max(size for _, _, size in sizes) < 1200


def test_skewed_group_is_sorted_across_partitions(skewed):
    sizes = (
        sort_into_partitions(skewed, "id", by="key").groupBy(PARTITION_COLUMN).count()
    )
    assert max(values(sizes, "count")) < ROWS / 10


def test_join_uses_bucketed_scan(spark, skewed):
    joined = materialize_bucketed(skewed, "id", 32).join(
        skewed.groupBy("id").count(), "id"
    )
    assert "Bucketed: true" in get_query_plan(joined)
    assert joined.count() == ROWS
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_profiling_scans_input_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    profile = profile_columns(
        spark.range(100).mapInArrow(count_rows, "id bigint")
    ).toArrow()
    assert (profile["median"].to_pylist(), rows_read.value) == ([49.5], 200)


def test_delivery_files_union_does_not_rescan_landed_files(spark, sample_tables):
    assert "landed_files" not in get_query_plan(
        plans.delivery_files_union(spark, sample_tables)
    )


def test_deduplicate_and_top_rows_reduce_rows_before_shuffle(skewed):
    assert "partial_min_by" in get_query_plan(deduplicate(skewed, "key", "id"))
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_query_plan(top_rows(skewed, "id", 3, by="key")),
    )


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (plans.event_document_extract, "EqualTo(metadata.device,mobile)", "browser"),
        (plans.event_type_activity, "EqualTo(status,active)", "session_id"),
        (plans.run_log_summary, "EqualTo(source_name,run_log)", "page_cursor"),
        (
            plans.csv_header_audit,
            "StringStartsWith(file_path,deliveries/)",
            "modified_at",
        ),
        (plans.revenue_by_city, "IsNotNull(order_id)", "shipping_address"),
    ],
)
def test_pushes_down_filters_and_prunes_columns(
    spark, sample_tables, job, pushed, unread
):
    plan = get_query_plan(job(spark, sample_tables))
    assert pushed in plan
    assert unread not in plan


@pytest.mark.parametrize(
    "job",
    [
        plans.delivery_files_union,
        plans.file_manifest,
        plans.order_measures_unpivot,
        plans.outliers_iqr,
        plans.row_quality_scores,
        plans.standardize_text_columns,
    ],
)
def test_row_level_jobs_avoid_shuffle(spark, sample_tables, job):
    assert "Exchange" not in get_query_plan(job(spark, sample_tables))
