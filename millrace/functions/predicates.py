"""Row-level predicates for filtering and validation. They never return null."""

import datetime as dt
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, date_add

from millrace.functions.columns import (
    ColumnOrName,
    all_of,
    any_of,
    col,
    cols,
    holds,
    literal,
)
from millrace.functions.text import matches

# A valid email address; word characters are Unicode letters, digits and underscores.
EMAIL_PATTERN = r"[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+"
# A phone number in international format: country code +7 followed by ten digits.
PHONE_PATTERN = r"\+7[0-9]{10}"


def is_email(text: ColumnOrName) -> Column:
    """Check whether a string is an email address, without trimming it first."""
    return matches(text, EMAIL_PATTERN)


def is_phone(text: ColumnOrName, pattern: str | None = None) -> Column:
    """Check whether a string is a phone number. A custom pattern is anchored at the start only."""
    return matches(text, pattern or PHONE_PATTERN, whole=pattern is None)


def in_range(
    value: ColumnOrName,
    lower: Any = None,
    upper: Any = None,
    *,
    allow_null: bool = False
) -> Column:
    """Check whether a value is within the given inclusive bounds."""
    value = col(value)
    conditions = []
    if lower is not None:
        conditions.append(value >= literal(lower))
    if upper is not None:
        conditions.append(value <= literal(upper))
    return _apply_null_policy(value, all_of(conditions), allow_null or not conditions)


def in_period(
    time: ColumnOrName,
    start: dt.date | None,
    end: dt.date | None,
    *,
    include_end: bool = True
) -> Column:
    """Check whether a timestamp is between ``start`` and ``end``; None means unbounded.

    ``start`` is inclusive, as is ``end`` unless ``include_end`` is false. Datetime bounds are
    exact, while an inclusive date bound covers the whole day.
    """
    if end is None or (include_end and isinstance(end, dt.datetime)):
        return in_range(time, start, end)
    exclusive_end = date_add(literal(end), 1) if include_end else literal(end)
    return in_range(time, start) & col(time).isNotNull() & (col(time) < exclusive_end)


def is_allowed(
    value: ColumnOrName, allowed: Collection, *, allow_null: bool = False
) -> Column:
    """Check whether a value exactly matches one of the allowed values."""
    non_null_values = [item for item in allowed if item is not None]
    return _apply_null_policy(
        col(value), col(value).isin(non_null_values), allow_null or None in allowed
    )


def all_not_null(columns: Sequence[ColumnOrName]) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(column.isNotNull() for column in cols(columns))


def differs_from(value: ColumnOrName, other: Any) -> Column:
    """Check for null-safe inequality with ``other``; null differs from any non-null value."""
    return ~col(value).eqNullSafe(literal(other))


def has_all(array: ColumnOrName, wanted: Collection) -> Column:
    """Check whether an array contains all of the given values, in any order."""
    return all_of(holds(array_contains(col(array), item)) for item in wanted)


def has_any(array: ColumnOrName, wanted: Collection) -> Column:
    """Check whether an array contains at least one of the given values."""
    return any_of(holds(array_contains(col(array), item)) for item in wanted)


def _apply_null_policy(value: Column, condition: Column, allow_null: bool) -> Column:
    # Use AND/OR instead of coalesce to allow predicate pushdown.
    return value.isNull() | condition if allow_null else value.isNotNull() & condition
