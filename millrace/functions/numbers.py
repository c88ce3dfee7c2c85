"""Numeric helpers for dirty data: missing values, monetary amounts, ratios and binning."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    isnan,
    lit,
    rint,
    try_divide,
    when,
)

from millrace.functions.columns import ColumnOrName, col


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass lower bounds."""
    return when(~isnan(col(number)), col(number))


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a number is neither NaN nor infinite; null for null input."""
    return (col(number) > -math.inf) & (col(number) < math.inf)


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(number), col(number))


def clamp(
    number: ColumnOrName, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clamp values to the given bounds. Unlike ``greatest``, this preserves nulls."""
    number = col(number)
    return (
        when(number < lit(lower), lower)
        .when(number > lit(upper), upper)
        .otherwise(number)
    )


def to_money(number: ColumnOrName, precision: int) -> Column:
    """Round a number's shortest decimal representation to two places, half away from zero.

    The result is ``decimal(precision, 2)``, or null if the number is non-finite or overflows.
    """
    return col(number).try_cast(f"decimal({precision},2)")


def round_half_even(number: ColumnOrName, places: int = 2) -> Column:
    """Round a double as NumPy does: scale it, round half to even, then scale it back."""
    return rint(col(number) * 10.0**places) / 10.0**places


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning 0 if the denominator is 0 or either operand is null."""
    ratio = try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
    return coalesce(ratio, lit(0.0))


def rounded_ratio(
    total: ColumnOrName, count: ColumnOrName, precision: int, scale: int
) -> Column:
    """Divide an exact total by a count and round half away from zero; 0 if the count is 0.

    Uses integer division to avoid double rounding, since decimal division already rounds its
    result. The total may have up to six decimal places.
    """
    total = col(total).cast("decimal(28,6)")
    count = col(count)
    numerator = total * (2 * 10**scale) + when(total < 0, -count).otherwise(count)
    quotient = when(count > 0, call_function("div", numerator, count * 2))
    ratio = quotient.cast("decimal(20,0)") / 10**scale
    return coalesce(ratio, lit(0)).cast(f"decimal({precision},{scale})")


def total(number: ColumnOrName) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(col(number)), lit(0))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum an amount column exactly as ``decimal(20,2)``; 0 for empty or all-null input."""
    return total(amount).cast("decimal(20,2)")


@dataclass(frozen=True)
class Bins:
    """Labeled, contiguous bins defined by ascending edges.

    Intervals are ``(a, b]``, with the first also including its lower edge, or ``[a, b)`` if
    ``right`` is false.
    """

    edges: Sequence[float]
    labels: Sequence[str]
    right: bool = True

    def __post_init__(self) -> None:
        if not self.labels or len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                "bins need at least one label, and one edge more than labels"
            )
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError("bin edges must ascend")

    def label(self, number: ColumnOrName) -> Column:
        """Return the bin label for a number; null if it is out of range."""
        number = col(number)
        case_expr = when(isnan(number) | (number < self.edges[0]), None)
        for edge, label in zip(self.edges[1:], self.labels):
            case_expr = case_expr.when(
                number <= edge if self.right else number < edge, label
            )
        return case_expr
