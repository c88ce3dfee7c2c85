"""Test that training samples are bounded in size and deterministic."""

import pytest
from pyspark.sql.functions import col, when, xxhash64

from millrace.llm.rows import MAX_CLASSES, collect_training_sample


def test_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    id_col = col("id")
    label_col = when(col("id") < 5, "rare").otherwise("common")
    single_partition_sample, multi_partition_sample = (
        collect_training_sample(
            spark.range(0, 9000, 1, num_partitions),
            xxhash64(id_col),
            50,
            label_col,
            n=id_col,
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_sample == multi_partition_sample
    assert single_partition_sample.num_rows == 55
    assert set(range(5)) < set(single_partition_sample["n"].to_pylist())


def test_rejects_too_many_classes(spark):
    df = spark.range(MAX_CLASSES + 1)
    with pytest.raises(ValueError, match="classes"):
        collect_training_sample(df, xxhash64(df.id), 1, df.id, n=df.id)
