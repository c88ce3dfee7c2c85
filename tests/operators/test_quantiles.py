"""Test that order statistics are exact regardless of the data distribution."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from millrace.operators import quantiles as q
from millrace.operators.ordering import (
    sort_limit,
    top_rows,
    with_row_number,
    with_running_total,
)
from millrace.operators.outliers import remove_outliers, scale_column
from tests.support.tables import (
    assert_same_rows,
    rows,
    make_partitioned_df,
    table,
    values,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")

PROBABILITIES = {"least": 0, "q1": 0.25, "median": 0.5, "p999": 0.999, "greatest": 1}
RNG = np.random.default_rng(11)
SAMPLES = {
    "one": np.array([4.0]),
    "few": RNG.normal(size=10),
    "just_bracketed": RNG.normal(size=q.SKETCH_ACCURACY + 2),
    "skewed": RNG.lognormal(sigma=5, size=60_000),
    "hot_value": np.concatenate([np.zeros(20_000), RNG.normal(size=20_000)]),
    "two_values": np.repeat([1.0, 2.0], 15_000),
}


@pytest.mark.parametrize("method", ["linear", "higher"])
@pytest.mark.parametrize("sample", SAMPLES)
def test_column_quantiles_match_numpy(sample, method):
    df = make_partitioned_df("x double", [*SAMPLES[sample], None, math.nan])
    actual = q.quantile_values(
        df, {name: ("x", p) for name, p in PROBABILITIES.items()}, method
    )
    expected = np.quantile(SAMPLES[sample], list(PROBABILITIES.values()), method=method)
    assert list(actual.values()) == pytest.approx(expected, rel=1e-9)


def test_oversized_bracket_falls_back_to_distributed_ranking():
    df = make_partitioned_df("x double", SAMPLES["skewed"])
    actual = q.quantile_values(df, {"median": ("x", 0.5)}, max_bracket=10)
    assert actual == {"median": pytest.approx(np.median(SAMPLES["skewed"]))}


def test_quantile_is_exact_when_outside_estimated_bracket(monkeypatch):
    monkeypatch.setattr(q, "_REACH", 0.0)
    actual = q.quantile_values(
        make_partitioned_df("x double", SAMPLES["skewed"]), {"median": ("x", 0.5)}
    )
    assert actual == {"median": pytest.approx(np.median(SAMPLES["skewed"]))}


def test_group_statistics_match_numpy():
    groups = {
        "hot": RNG.integers(0, 500, 2000) / 4,
        "cold": SAMPLES["few"],
        None: SAMPLES["one"],
    }
    df = make_partitioned_df(
        "g string, x double", [(g, x) for g, sample in groups.items() for x in sample]
    )
    assert_same_rows(
        q.quantiles(df, "x", PROBABILITIES, "g"),
        [(g, *np.quantile(x, list(PROBABILITIES.values()))) for g, x in groups.items()],
    )
    assert_same_rows(
        q.trimmed_mean(df, "x", 10, "g"),
        [
            (g, np.sort(x)[len(x) // 10 : len(x) - len(x) // 10].mean())
            for g, x in groups.items()
        ],
    )


def test_ties_share_a_quantile_score():
    df = make_partitioned_df("x int", [1, 1, 1, 1, 1, 2, 3, 4, 5, 6, None])
    scored_df = q.with_quantile_scores(df, {"score": col("x")}, levels=5)
    assert dict(rows(scored_df)) == {None: None, 1: 1, 2: 3, 3: 4, 4: 4, 5: 5, 6: 5}


def test_row_numbers_and_running_totals_span_partitions():
    df = make_partitioned_df("n int", range(300))
    assert rows(with_row_number(df, desc("n"))) == [(n, 300 - n) for n in range(300)]
    running_total_df = with_running_total(df, "n", "n")
    assert rows(running_total_df) == [
        (n, sum(range(n)), sum(range(300))) for n in range(300)
    ]


def test_selects_top_rows_globally_and_per_group():
    df = make_partitioned_df("g int, n int", [(n % 2, n) for n in range(20)])
    assert rows(top_rows(df, desc("n"), 2)) == [(0, 18, 2), (1, 19, 1)]
    assert rows(top_rows(df, "n", 2, "g")) == [
        (0, 0, 1),
        (0, 2, 2),
        (1, 1, 1),
        (1, 3, 2),
    ]
    assert sort_limit(df, "n", limit=0).count() == 20


@pytest.mark.parametrize("method", ["iqr", "zscore"])
def test_removes_outliers_nulls_and_non_finite_values(method):
    df = table("x double", *[1.0, 2.0, 3.0, 4.0, 5.0, 99.0, math.inf, math.nan, None])
    assert rows(remove_outliers(df, "x", method)) == [(1,), (2,), (3,), (4,), (5,)]


@pytest.mark.parametrize("method", ["iqr", "zscore"])
def test_constant_column_has_no_outliers(method):
    assert (
        remove_outliers(
            make_partitioned_df("x double", [0.1] * 50), "x", method
        ).count()
        == 50
    )


@pytest.mark.parametrize(
    ("method", "expected"), [("minmax", [0, 0.5, 1]), ("zscore", [-1, 0, 1])]
)
def test_scaling(method, expected):
    assert values(scale_column(table("x int", 2, 4, 6), "x", method), "x") == expected
    assert values(scale_column(table("x int", 2, 2), "x", method), "x") == [None, None]
