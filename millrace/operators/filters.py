"""Filters that support predicate pushdown to file and database sources."""

import datetime as dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.columns import col, literal
from millrace.functions.predicates import in_period, in_range
from millrace.operators.frames import is_floating, require_columns


def filter_range(
    df: DataFrame, column: str, lower: Any = None, upper: Any = None
) -> DataFrame:
    """Filter rows to an inclusive range. Setting either bound also drops missing values."""
    require_columns(df, column)
    if lower is not None and upper is None and is_floating(df, column):
        upper = float("inf")
    return df.filter(in_range(column, lower, upper))


def filter_time_range(
    df: DataFrame,
    column: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    *,
    include_end: bool = True,
) -> DataFrame:
    """Filter rows to a time range; see :func:`millrace.functions.predicates.in_period`."""
    require_columns(df, column)
    return df.filter(in_period(column, start, end, include_end=include_end))


def filter_to_range_of(df: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Filter rows to the min/max range of ``column`` in ``other``.

    Applied before joining a batch with a narrow id range, this lets the scan skip most files.
    """
    min_value, max_value = other.agg(F.min(col(column)), F.max(col(column))).first()
    return df.filter(col(column).between(literal(min_value), literal(max_value)))


def filter_sql(
    df: DataFrame, condition: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Filter rows by a SQL condition with ``:name`` parameters.

    Parameters are bound as literals after parsing, so their values cannot inject SQL.
    """
    escaped = condition.replace("{", "{{").replace("}", "}}")
    return run_sql(f"SELECT * FROM {{source}} WHERE {escaped}", parameters, source=df)


def run_sql(
    query: str, parameters: Mapping[str, Any] | None = None, **tables: DataFrame
) -> DataFrame:
    """Run a SQL query with ``:name`` parameters and ``{table}`` placeholders for DataFrames."""
    if not tables:
        raise ValueError("pass the tables that the query reads")
    spark = next(iter(tables.values())).sparkSession
    arguments = {name: literal(value) for name, value in (parameters or {}).items()}
    return spark.sql(query, args=arguments, **tables)
