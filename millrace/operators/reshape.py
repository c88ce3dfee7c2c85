"""Reshape tables between long and wide formats, and encode categorical columns."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, coalesce, concat, lit, when

from millrace.functions.columns import Names, as_list, col, cols, literal
from millrace.functions.numbers import safe_divide
from millrace.functions.predicates import all_not_null
from millrace.operators.aggregation import STANDARD_AGGREGATIONS
from millrace.operators.frames import nans_to_nulls, require_columns
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import with_row_number

MAX_PIVOT_LABELS = 1000


def pivot(
    df: DataFrame,
    index: Names,
    column: str,
    value: str,
    aggregations: Names = "sum",
    labels: Sequence[Any] | None = None,
) -> DataFrame:
    """Pivot the values of ``column`` into columns, with one row per ``index``; empty cells are 0.

    Columns are named ``<label>``, or ``<label>_<aggregation>`` for multiple aggregations. ``labels``
    defaults to the sorted distinct values; finding more than ``MAX_PIVOT_LABELS`` raises an error.
    """
    agg_names = as_list(aggregations)
    require_columns(df, [*as_list(index), column, value])
    unknown = set(agg_names) - set(STANDARD_AGGREGATIONS)
    if unknown:
        raise ValueError(
            f"unknown reductions {sorted(unknown)}; use {list(STANDARD_AGGREGATIONS)}"
        )
    valid_df = nans_to_nulls(df, value).filter(all_not_null([*as_list(index), column]))
    if labels is None:
        label_rows = valid_df.select(col(column)).distinct().take(MAX_PIVOT_LABELS + 1)
        if len(label_rows) > MAX_PIVOT_LABELS:
            raise ValueError(
                f"{column!r} has over {MAX_PIVOT_LABELS} values; list the labels"
            )
        labels = sorted(row[0] for row in label_rows)

    def build_pivot_column(label: Any, agg_name: str) -> Column:
        matching_value = when(col(column) == literal(label), col(value))
        # avg rounds decimals, so compute the mean from the exact sum instead.
        if agg_name == "mean":
            result = safe_divide(F.sum(matching_value), F.count(matching_value))
        else:
            result = coalesce(STANDARD_AGGREGATIONS[agg_name](matching_value), lit(0))
        return result.alias(f"{label}_{agg_name}" if len(agg_names) > 1 else str(label))

    pivot_columns = [
        build_pivot_column(label, agg_name)
        for label in labels
        for agg_name in agg_names
    ]
    grouped = valid_df.filter(col(column).isin(list(labels))).groupBy(*cols(index))
    return grouped.agg(F.count("*").alias("_rows"), *pivot_columns).drop("_rows")


def unpivot(
    df: DataFrame,
    ids: Names,
    measures: Sequence[str],
    name: str = "measure",
    value: str = "value",
    data_type: str = "double",
) -> DataFrame:
    """Unpivot measure columns into rows, cast to ``data_type``. Missing values are kept as null."""
    require_columns(df, [*as_list(ids), *measures])
    typed = nans_to_nulls(df, measures).withColumns(
        {measure: col(measure).cast(data_type) for measure in measures}
    )
    return typed.unpivot(cols(ids), cols(measures), name, value)


def category_codes(df: DataFrame, column: str, code_column: str = "code") -> DataFrame:
    """Assign zero-based codes to a column's distinct non-null values, in ascending order."""
    categories = df.select(col(column)).filter(col(column).isNotNull()).distinct()
    numbered = with_row_number(categories, column, code_column)
    return numbered.withColumn(code_column, (col(code_column) - 1).cast("int"))


def encode_categories(df: DataFrame, columns: Names, one_hot: Names = ()) -> DataFrame:
    """Add ``<column>_code`` for each column, and ``<column>_one_hot`` for those in ``one_hot``.

    One-hot vectors have one element per category. Nulls get a null code and an all-zero vector.
    """
    encoded = df
    for column in dict.fromkeys([*as_list(columns), *as_list(one_hot)]):
        code_column = f"{column}_code"
        codes = category_codes(df, column, code_column)
        encoded = lookup_join(encoded, codes, column, hot_in=df)
        if column in as_list(one_hot):
            num_categories = codes.agg(F.count("*").cast("int")).scalar()
            encoded = _with_one_hot(
                encoded, f"{column}_one_hot", col(code_column), num_categories
            )
    return encoded


def _with_one_hot(
    df: DataFrame, name: str, code: Column, num_categories: Column
) -> DataFrame:
    def zeros(count: Column) -> Column:
        return array_repeat(lit(0), count)

    vector = concat(zeros(code), array(lit(1)), zeros(num_categories - code - 1))
    return df.withColumn(name, coalesce(vector, zeros(num_categories)))
