"""Helpers for column references, literals and null-safe boolean logic."""

import datetime as dt
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, struct

ColumnOrName = Column | str
Names = str | Sequence[str]


def col(column: ColumnOrName) -> Column:
    """Reference a top-level column. Dots are treated literally; pass a Column for nested fields."""
    if isinstance(column, Column):
        return column
    return F.col("`" + column.replace("`", "``") + "`")


def as_list(names: Any) -> list:
    """Normalize a name, a Column, an iterable of either, or None to a list."""
    if names is None:
        return []
    return [names] if isinstance(names, (str, Column)) else list(names)


def cols(names: Any) -> list[Column]:
    """Apply :func:`col` to one or more names."""
    return [col(name) for name in as_list(names)]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**fields: Any) -> Column:
    """Build a struct from named columns or literal values."""
    return struct(*[literal(value).alias(name) for name, value in fields.items()])


def literal(value: Any) -> Column:
    """Create a literal. Naive datetimes become TIMESTAMP_NTZ, ignoring the session time zone."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")
    return lit(value)


def holds(condition: Column) -> Column:
    """Coalesce null to false, so every row matches either the condition or its negation."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def sum_of(terms: Iterable[Column]) -> Column:
    """Sum columns row-wise; 0 if there are none."""
    return reduce(operator.add, terms, lit(0))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum_of(holds(condition).cast("int") for condition in conditions)
