"""Handle missing values (null or NaN) with one strategy per column."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, desc

from millrace.functions.columns import Names, col, cols, literal
from millrace.functions.predicates import all_not_null
from millrace.operators.frames import nans_to_nulls, require_columns
from millrace.operators.gaps import fill_gaps
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import Order
from millrace.operators.quantiles import median_value, quantiles

_ORDERED_STRATEGIES = {"ffill": "forward", "bfill": "backward", "interpolate": "linear"}


@dataclass(frozen=True)
class Constant:
    """Fill with a fixed value, cast to the column's type."""

    value: Any


def handle_missing(
    df: DataFrame, strategies: Mapping[str, str | Constant], order_by: Order = ()
) -> DataFrame:
    """Drop or impute missing values, applying each column's strategy in sequence.

    The strategies are ``drop``, ``mean``, ``median``, ``mode`` (ties use the smallest value), a
    :class:`Constant` or its string form ``constant:VALUE``, and ``ffill``, ``bfill`` and
    ``interpolate``, which require ``order_by``. A column with no values to impute from stays null.

    Each statistic rescans the input, so checkpoint it first if it is expensive to compute.
    """
    require_columns(df, list(strategies))
    df = nans_to_nulls(df, list(strategies))
    for name, strategy in strategies.items():
        if strategy == "drop":
            df = df.filter(col(name).isNotNull())
        elif isinstance(strategy, str) and strategy in _ORDERED_STRATEGIES:
            if not cols(order_by):
                raise ValueError(f"strategy {strategy!r} needs order_by")
            df = fill_gaps(df, name, order_by, {name: _ORDERED_STRATEGIES[strategy]})
        else:
            df = df.withColumn(
                name, coalesce(col(name), _resolve_fill_value(df, name, strategy))
            )
    return df


def fill_group_median(df: DataFrame, column: str, by: Names) -> DataFrame:
    """Fill missing values with the exact group median. Rows with a null group key stay unfilled."""
    df = nans_to_nulls(df, column)
    medians = quantiles(df.filter(all_not_null(by)), column, {"_median": 0.5}, by)
    filled = coalesce(col(column), F.col("_median"))
    return (
        lookup_join(df, medians, by, hot_in=df)
        .withColumn(column, filled)
        .drop("_median")
    )


def most_frequent_value(df: DataFrame, column: str) -> Column:
    """Return the column's most frequent value, breaking ties by the smallest value.

    Grouping by value distributes the work, whereas ``mode`` buffers all values in a single task.
    """
    counts = (
        df.filter(col(column).isNotNull()).groupBy(col(column).alias("value")).count()
    )
    return counts.orderBy(desc("count"), "value").limit(1).select("value").scalar()


def _resolve_fill_value(df: DataFrame, name: str, strategy: str | Constant) -> Column:
    if isinstance(strategy, str) and strategy.startswith("constant:"):
        strategy = Constant(strategy.removeprefix("constant:"))
    match strategy:
        case Constant(value):
            return literal(value).cast(df.schema[name].dataType)
        case "mean":
            return df.agg(avg(col(name))).scalar()
        case "median":
            return median_value(df, name)
        case "mode":
            return most_frequent_value(df, name)
    raise ValueError(f"unknown strategy {strategy!r} for column {name!r}")
