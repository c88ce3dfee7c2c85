"""Standard and custom group aggregations, value counts and descriptive statistics."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    lit,
    stddev_pop,
    stddev_samp,
    var_samp,
    when,
)

from millrace.functions.columns import Names, as_list, col, cols, make_struct
from millrace.functions.numbers import Bins, is_finite, safe_divide, total
from millrace.functions.predicates import all_not_null
from millrace.operators.frames import (
    explode_records,
    nans_to_nulls,
    require_columns,
    create_small_df,
    aggregate_to_rows,
)
from millrace.operators.joins import lookup_join
from millrace.operators.quantiles import quantile_values, quantiles, trimmed_mean

STANDARD_AGGREGATIONS: Mapping[str, Callable[[Column], Column]] = {
    "count": count,
    "nunique": count_distinct,
    "sum": total,
    "mean": avg,
    "std": stddev_samp,
    "var": var_samp,
    "min": F.min,
    "max": F.max,
}


@dataclass(frozen=True)
class ColumnAggregation:
    """A custom aggregation defined by an aggregate expression over one column.

    Set ``separate`` for a grouped-aggregate pandas UDF, which cannot run in the same pass as built-in
    aggregates. Such a UDF loads a whole group into memory, so use it only on groups of bounded size.
    """

    name: str
    expression: Callable[[Column], Column]
    separate: bool = False


@dataclass(frozen=True)
class TableAggregation:
    """A custom multi-step aggregation, such as one that depends on ranks.

    ``reduce(df, column, keys, output)`` returns the keys and ``output``, one row per group.
    """

    name: str
    reduce: Callable[[DataFrame, str, list[str], str], DataFrame]


Aggregation = str | ColumnAggregation | TableAggregation

MEDIAN = TableAggregation(
    "median",
    lambda df, column, keys, output: quantiles(df, column, {output: 0.5}, keys),
)


def trimmed_mean_aggregation(percent: int) -> TableAggregation:
    """Build a mean aggregation that excludes each group's lowest and highest ``percent`` of values."""
    return TableAggregation(
        "trimmed",
        lambda df, column, keys, output: trimmed_mean(
            df, column, percent, keys, output
        ),
    )


def aggregate(
    df: DataFrame,
    by: Names,
    aggregations: Mapping[str, Aggregation | Sequence[Aggregation]],
) -> DataFrame:
    """Group rows and compute one or more aggregations per column, named ``<column>_<aggregation>``.

    An aggregation is ``median``, a name in ``STANDARD_AGGREGATIONS`` or a custom aggregation. Rows
    with a null key are dropped, NaN is treated as null, and a sum over no values is 0.
    """
    keys = as_list(by)
    require_columns(df, [*keys, *aggregations])
    valid_df = nans_to_nulls(df, [*keys, *aggregations]).where(all_not_null(keys))
    output_cols = []
    agg_exprs = []
    separate_results = []
    for column, specs in aggregations.items():
        for aggregation in specs if isinstance(specs, (list, tuple)) else [specs]:
            aggregation = _resolve_aggregation(aggregation)
            output_col = f"{column}_{aggregation.name}"
            output_cols.append(output_col)
            if isinstance(aggregation, TableAggregation):
                separate_results.append(
                    aggregation.reduce(valid_df, column, keys, output_col)
                )
                continue
            agg_expr = aggregation.expression(col(column)).alias(output_col)
            if aggregation.separate:
                separate_results.append(valid_df.groupBy(*cols(keys)).agg(agg_expr))
            else:
                agg_exprs.append(agg_expr)
    summary = valid_df.groupBy(*cols(keys)).agg(count("*").alias("_rows"), *agg_exprs)
    for result in separate_results:
        if keys:
            summary = summary.join(result, keys, "left")
        else:
            summary = summary.withColumn(result.columns[0], result.scalar())
    return summary.select(*cols(keys + output_cols))


def count_rows(df: DataFrame, where: Column | str | None = None) -> DataFrame:
    """Count rows, optionally filtered by ``where``, and return a single row with ``row_count``."""
    return (df if where is None else df.where(where)).agg(count("*").alias("row_count"))


def value_counts(df: DataFrame, columns: Mapping[str, Bins | None]) -> DataFrame:
    """Compute the count and share of each non-null value for several columns in one pass.

    Columns mapped to :class:`Bins` are counted per bin, including empty bins.
    """
    require_columns(df, list(columns))
    labels = [
        make_struct(
            column_name=name,
            label=bins.label(name) if bins else col(name).cast("string"),
            n=1,
        )
        for name, bins in columns.items()
    ]
    all_bins = create_small_df(
        df.sparkSession,
        [
            (name, label, 0)
            for name, bins in columns.items()
            if bins
            for label in bins.labels
        ],
        "column_name string, label string, n int",
    )
    counts = (
        explode_records(nans_to_nulls(df, list(columns)), labels)
        .unionByName(all_bins)
        .where(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.sum("n").alias("row_count"))
    )
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("counted"))
    return lookup_join(counts, totals, "column_name", match_nulls=True).select(
        "column_name",
        "label",
        "row_count",
        safe_divide("row_count", "counted").alias("share"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute summary statistics over the finite values of numeric columns, one row per ``measure``.

    ``std_dev`` is the population standard deviation. ``median`` is the exact upper median, so it is
    always one of the input values.
    """
    require_columns(df, columns)
    finite_values = {
        name: when(is_finite(name), col(name).cast("double")) for name in columns
    }
    medians = quantile_values(
        df, {name: (x, 0.5) for name, x in finite_values.items()}, "higher"
    )
    column_stats = [
        make_struct(
            measure=name,
            value_count=count(value),
            total=total(value),
            mean=avg(value),
            minimum=F.min(value),
            maximum=F.max(value),
            value_range=F.max(value) - F.min(value),
            std_dev=stddev_pop(value),
            median=lit(medians[name]).cast("double"),
        )
        for name, value in finite_values.items()
    ]
    return aggregate_to_rows(df, column_stats)


def _resolve_aggregation(
    aggregation: Aggregation,
) -> ColumnAggregation | TableAggregation:
    if not isinstance(aggregation, str):
        return aggregation
    if aggregation == "median":
        return MEDIAN
    if aggregation not in STANDARD_AGGREGATIONS:
        raise ValueError(
            f"unknown reduction {aggregation!r}; use {[*STANDARD_AGGREGATIONS, 'median']}"
        )
    return ColumnAggregation(aggregation, STANDARD_AGGREGATIONS[aggregation])
