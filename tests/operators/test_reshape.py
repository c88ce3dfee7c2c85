"""Test aggregations, pivots, type conversions and unions."""

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pandas_udf

from millrace.operators import aggregation as agg
from millrace.operators import frames, reshape
from millrace.operators.conversion import convert_types
from millrace.operators.filters import filter_range, filter_sql
from millrace.operators.unions import merge_by_priority, union_by_name
from tests.support.tables import rows, table, values


@pytest.fixture
def sales():
    data = [
        ("a", "x", 1),
        ("a", "x", 2),
        ("a", "y", 6),
        ("b", "y", math.nan),
        (None, "z", 9),
    ]
    return table("shop string, item string, amount double", *data)


def test_aggregate_drops_null_keys_and_sums_all_missing_group_to_zero(sales):
    aggregations = {"amount": ["sum", "median", "count"], "item": "nunique"}
    summary_df = agg.aggregate(sales, "shop", aggregations)
    assert summary_df.columns[1:] == [
        "amount_sum",
        "amount_median",
        "amount_count",
        "item_nunique",
    ]
    assert rows(summary_df) == [("a", 9, 2, 3, 2), ("b", 0, None, 0, 1)]


def test_global_aggregation(sales):
    assert rows(agg.aggregate(sales, [], {"amount": ["max", "median"]})) == [(9, 4)]
    assert rows(agg.count_rows(sales, "item = 'y'")) == [(2,)]


def test_combines_custom_and_builtin_aggregations(sales):
    @pandas_udf("double")
    def product_udf(amounts: pd.Series) -> float:
        return amounts.prod()

    spread = agg.ColumnAggregation("spread", lambda x: F.max(x) - F.min(x))
    aggregations = [
        "mean",
        spread,
        agg.ColumnAggregation("product", product_udf, separate=True),
    ]
    assert rows(agg.aggregate(sales, "shop", {"amount": aggregations}))[0] == (
        "a",
        3,
        5,
        12,
    )


def test_with_calculation_accepts_sql_callable_or_pandas_udf():
    @pandas_udf("int")
    def double_values_udf(numbers: pd.Series) -> pd.Series:
        return numbers * 2

    for calculation in ("x * 2", lambda df: df["x"] * 2, double_values_udf("x")):
        assert rows(frames.with_calculation(table("x int", 4), "y", calculation)) == [
            (4, 8)
        ]


def test_pivot_infers_labels_and_fills_empty_cells(sales):
    pivoted_df = reshape.pivot(sales, "shop", "item", "amount")
    assert pivoted_df.columns == ["shop", "x", "y"]
    assert rows(pivoted_df) == [("a", 3, 6), ("b", 0, 0)]


def test_pivot_rejects_too_many_labels_instead_of_truncating(spark):
    df = spark.range(reshape.MAX_PIVOT_LABELS + 1).withColumn("key", lit(1))
    with pytest.raises(ValueError, match="list the labels"):
        reshape.pivot(df, "key", "id", "id")


@pytest.mark.parametrize(
    ("source", "target", "given", "expected"),
    [
        ("string", "int", [" 3.0", "3.5", "x"], [3, None, None]),
        ("double", "int", [3.0, 3.5, math.nan, 1e30], [3, None, None, None]),
        ("string", "float", ["1e1", "ten"], [10, None]),
        ("double", "str", [1.5, math.nan], ["1.5", None]),
        ("string", "bool", ["False", "yes", "maybe"], [False, True, None]),
        ("string", "date", ["02.01.2025", "soon"], [dt.date(2025, 1, 2), None]),
        (
            "string",
            "datetime",
            ["2025-01-02T03:00Z", ""],
            [dt.datetime(2025, 1, 2, 3), None],
        ),
    ],
)
def test_convert_types_returns_null_for_invalid_values(source, target, given, expected):
    df = table(f"n int, x {source}", *enumerate(given))
    assert [x for _, x in rows(convert_types(df, {"x": target}))] == expected


def test_conform_to_schema_renames_reorders_drops_and_adds_columns():
    df = table("extra int, old string", (1, "7"))
    conformed_df = frames.conform_to_schema(df, "absent date, new int", {"old": "new"})
    assert conformed_df.dtypes == [("absent", "date"), ("new", "int")]
    assert rows(conformed_df) == [(None, 7)]


def test_filter_range_drops_nan_with_only_lower_bound():
    df = table("x double", -1.0, 0.0, math.inf, math.nan, None)
    assert values(filter_range(df, "x", lower=0), "x") == [0, math.inf]


def test_filter_parameters_prevent_sql_injection():
    # Synthetic SQL injection payload for this test.
    payload = "x' OR '1'='1"
    df = table("name string", "x", payload, "{y}")
    filtered_df = filter_sql(df, "name IN (:name, '{y}')", {"name": payload})
    assert values(filtered_df, "name") == [payload, "{y}"]


def test_union_widens_numeric_types_and_casts_other_conflicts_to_string():
    first_df = table("n int, clash int", (1, 1))
    second_df = table("clash array<int>, n double, extra string", ([2], 2.5, "x"))
    assert rows(union_by_name([first_df, second_df])) == [
        (1, "1", None),
        (2.5, "[2]", "x"),
    ]


def test_merge_prefers_earlier_source_and_sorts_nulls_last_within_source():
    sources = {
        "first": table("key string, id int", ("a", None), ("a", 9)),
        "second": table("key string, id int", ("a", 1), (None, 2), (None, 3)),
    }
    assert rows(merge_by_priority(sources, "key", "id")) == [
        (None, 2, "second"),
        ("a", 9, "first"),
    ]
