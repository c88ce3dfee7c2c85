"""Test that deduplication matches pandas regardless of partitioning."""

import random

import pandas as pd
import pytest
from pyspark.sql.functions import col

from millrace.operators.duplicates import (
    deduplicate,
    get_latest_records,
    get_latest_records_where,
    merge_duplicates,
)
from millrace.operators.frames import MissingColumnsError
from tests.support.tables import rows, make_partitioned_df, table, values

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize("keys", [["a.b"], None])
@pytest.mark.parametrize("keep", ["first", "last", "only"])
def test_deduplicate_matches_pandas_and_is_idempotent(keys, keep):
    rng = random.Random(3)
    data = [
        (n, rng.choice([None, *range(40)]), rng.choice(["x", "", None]))
        for n in range(90)
    ]
    pdf = pd.DataFrame(data, columns=["n", "a.b", "text"])
    expected = pdf.drop_duplicates(
        keys or ["a.b", "text"], keep=keep != "only" and keep
    )
    deduplicated_df = deduplicate(
        make_partitioned_df("n int, `a.b` int, text string", data), keys, "n", keep
    )
    assert values(deduplicated_df, "n") == list(expected["n"])
    assert rows(deduplicate(deduplicated_df, keys, "n", keep)) == rows(deduplicated_df)


@pytest.mark.parametrize(("data_type", "old"), [("int", 5), ("string", "old")])
def test_latest_record_is_returned_even_with_null_values(data_type, old):
    versions_df = make_partitioned_df(
        f"key int, version int, x {data_type}", [(1, 2, None), (1, 1, old)]
    )
    assert rows(get_latest_records(versions_df, "key", "version")) == [(1, 2, None)]


def test_filter_applies_to_latest_record_per_key():
    data = [(1, 1, False), (1, 5, True), (2, 4, True), (2, 6, False), (3, 2, False)]
    versions_df = make_partitioned_df("key int, version int, wanted boolean", data)
    assert rows(
        get_latest_records_where(versions_df, "key", "version", col("wanted"))
    ) == [(1, 5, True)]
    assert (
        rows(get_latest_records_where(versions_df, "key", "version", col("key") > 9))
        == []
    )


def test_merge_takes_first_non_null_value_per_column():
    data = [(1, 1, None, "a"), (1, 2, 7, "b"), (1, 3, 8, None), (2, 4, None, None)]
    merged_df = merge_duplicates(
        make_partitioned_df("key int, n int, x int, y string", data), "key", "n"
    )
    assert rows(merged_df) == [(1, 7, "a"), (2, None, None)]


def test_deduplicate_rejects_invalid_arguments():
    df = table("key int, x int", (1, 1))
    with pytest.raises(ValueError, match="order_by"):
        deduplicate(df, "key")
    with pytest.raises(ValueError, match="keep"):
        deduplicate(df, "key", "x", keep="any")
    with pytest.raises(MissingColumnsError):
        deduplicate(df, "id", "x")
