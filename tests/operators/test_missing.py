"""Test that missing value imputation matches pandas, even for gaps spanning many partitions."""

import math
import random

import pandas as pd
import pytest

from millrace.operators.gaps import fill_gaps
from millrace.operators.missing import Constant, fill_group_median, handle_missing
from tests.support.tables import (
    assert_same_rows,
    rows,
    make_partitioned_df,
    table,
    values,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        ("drop", [9, 1, 2]),
        ("mean", [4, 9, 4, 1, 2, 4]),
        ("median", [2, 9, 2, 1, 2, 2]),
        ("mode", [1, 9, 1, 1, 2, 1]),
        ("constant:7", [7, 9, 7, 1, 2, 7]),
        (Constant(0), [0, 9, 0, 1, 2, 0]),
        ("ffill", [None, 9, 9, 1, 2, 2]),
        ("bfill", [9, 9, 1, 1, 2, None]),
        ("interpolate", [None, 9, 5, 1, 2, 2]),
    ],
)
def test_applies_missing_value_strategy(strategy, expected):
    df = make_partitioned_df(
        "n int, x double", enumerate([None, 9.0, math.nan, 1.0, 2.0, None])
    )
    assert [
        x for _, x in rows(handle_missing(df, {"x": strategy}, "n"), "n", "x")
    ] == expected


def test_strategies_are_applied_in_order():
    df = table("key int, x double", (None, 100.0), (1, 2.0), (2, None))
    assert values(handle_missing(df, {"key": "drop", "x": "mean"}), "x") == [2, 2]
    assert values(handle_missing(df, {"x": "mean", "key": "drop"}), "x") == [2, 51]


@pytest.mark.parametrize("strategy", ["mean", "median", "mode", "ffill"])
def test_all_missing_column_returns_nulls(strategy):
    df = table("n int, x double", (1, None), (2, math.nan))
    assert values(handle_missing(df, {"x": strategy}, "n"), "x") == [None, None]


@pytest.mark.parametrize("strategy", ["guess", "ffill"])
def test_rejects_unknown_strategy_or_missing_order_column(strategy):
    with pytest.raises(ValueError, match=strategy):
        handle_missing(table("x int", 1), {"x": strategy})


def test_group_median_skips_rows_with_null_group_key():
    data = [("a", 1.0), ("a", 2.0), ("a", None), ("b", None), (None, 5.0), (None, None)]
    filled_df = fill_group_median(
        make_partitioned_df("g string, x double", data), "x", "g"
    )
    assert rows(filled_df) == [
        (None, None),
        (None, 5),
        ("a", 1),
        ("a", 1.5),
        ("a", 2),
        ("b", None),
    ]


@pytest.mark.parametrize("groups", [["all"], ["hot"] * 8 + ["cold", None]])
def test_filling_long_gaps_matches_pandas(groups):
    rng = random.Random(5)
    data = [
        (
            n * n,
            rng.choice(groups),
            rng.random() if n % 7 == 3 and not 60 < n < 330 else None,
        )
        for n in range(400)
    ]
    pdf = pd.DataFrame(data, columns=["n", "g", "x"])
    series = pdf.groupby("g", dropna=False)["x"]
    columns = [
        pdf["n"],
        series.ffill(),
        series.bfill(),
        series.transform(pd.Series.interpolate),
    ]
    expected = [[None if pd.isna(x) else x for x in row] for row in zip(*columns)]
    methods = {name: name for name in ("forward", "backward", "linear")}
    filled_df = fill_gaps(
        make_partitioned_df("n int, g string, x double", data),
        "x",
        "n",
        methods,
        by="g",
    )
    assert_same_rows(filled_df.select("n", *methods), expected)
