"""Tests for numeric functions, including exact monetary rounding and bin boundaries."""

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from millrace.functions import numbers
from millrace.functions.numbers import Bins
from tests.support.tables import apply_column_function, rows, table


def test_finite_replaces_nan_and_infinities_with_null():
    actual = apply_column_function(
        numbers.finite, "double", [1.5, math.nan, math.inf, -math.inf, None]
    )
    assert actual == [1.5, None, None, None, None]


def test_clamp_preserves_nulls():
    assert apply_column_function(
        lambda x: numbers.clamp(x, 0, 9), "int", [-1, 5, 10, None]
    ) == [0, 5, 9, None]


def test_to_money_rounds_decimal_representation_half_away_from_zero():
    amounts = [1.005, -2.675, 1e-7, 99.995, math.nan, math.inf]
    actual = apply_column_function(lambda x: numbers.to_money(x, 4), "double", amounts)
    assert actual == [Decimal("1.01"), Decimal("-2.68"), 0, None, None, None]


def test_round_half_even_matches_numpy():
    amounts = [0.125, 0.135, 1.015, 2.675, -0.125, 1e15]
    assert apply_column_function(numbers.round_half_even, "double", amounts) == list(
        np.round(amounts, 2)
    )


@pytest.mark.parametrize("scale", [0, 2, 4])
def test_rounded_ratio_avoids_double_rounding(scale):
    cases = [
        (1, 200),
        (-1, 200),
        (1, 2),
        (49_999_999, 10**10),
        (10**12 - 1, 2 * 10**16),
        (7, 3),
    ]
    df = table("total bigint, n bigint", *cases)
    for total, n, ratio in rows(
        df, "*", numbers.rounded_ratio("total", "n", 10, scale)
    ):
        assert ratio == (Decimal(total) / n).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP
        )


def test_ratios_return_zero_for_zero_denominator():
    df = table("total int, n int", (None, 0))
    assert rows(
        df, numbers.rounded_ratio("total", "n", 5, 4), numbers.safe_divide("n", "n")
    ) == [(0, 0)]


@pytest.mark.parametrize("right", [True, False])
def test_bins_match_pandas_cut(right):
    edges = (0, 1, 3, 10)
    labels = ("low", "middle", "high")
    values = [-0.1, 0.0, 0.5, 1.0, 1.01, 3.0, 10.0, 10.1, math.nan, math.inf]
    expected = pd.cut(values, edges, right=right, labels=labels, include_lowest=True)
    actual = apply_column_function(Bins(edges, labels, right).label, "double", values)
    assert actual == [None if pd.isna(label) else label for label in expected]


@pytest.mark.parametrize(
    ("edges", "labels"), [((0, 1), ("a", "b")), ((0, 0), ("a",)), ((0,), ())]
)
def test_bins_reject_invalid_edges_or_label_count(edges, labels):
    with pytest.raises(ValueError, match="bin"):
        Bins(edges, labels)
