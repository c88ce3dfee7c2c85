"""Exact and approximate column profiling, pipeline step impact and data freshness."""

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    collect_list,
    count,
    desc,
    hll_sketch_estimate,
    lit,
    sort_array,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from millrace.functions.columns import col, cols, count_true, literal, make_struct
from millrace.functions.dates import seconds_between
from millrace.functions.numbers import safe_divide, total
from millrace.operators.frames import (
    explode_records,
    flatten_structs,
    is_floating,
    nans_to_nulls,
    aggregate_to_rows,
)
from millrace.operators.ordering import top_rows
from millrace.operators.quantiles import quantile_from_counts
from millrace.operators.sketches import distinct_sketch
from millrace.operators.unions import union_by_name
from millrace.storage import materialize

Step = Callable[[DataFrame], DataFrame]


def profile_columns(df: DataFrame, top_n: int = 5) -> DataFrame:
    """Profile every column exactly: nulls, distinct counts, numeric statistics and top strings.

    Value counts for all columns are computed in one shuffle. Distinct counts, medians and the most
    frequent strings are derived from those counts. One more scan computes the other statistics.
    """
    df = nans_to_nulls(df)
    string_columns = [f.name for f in df.schema if isinstance(f.dataType, StringType)]
    counts = materialize(_value_counts(df))
    distinct_counts = counts.groupBy("column_name").agg(
        count("*").alias("distinct_values")
    )
    is_string = F.col("column_name").isin(string_columns)
    top_values = (
        top_rows(
            counts.filter(is_string),
            [desc("copies"), asc("text")],
            top_n,
            "column_name",
        )
        .groupBy("column_name")
        .agg(sort_array(collect_list(struct("place", "text", "copies"))).alias("top"))
    )
    numeric_columns = [f.name for f in df.schema if isinstance(f.dataType, NumericType)]
    value = coalesce(
        *[F.col(name).cast("double") for name in ("whole", "fraction", "text")]
    )
    numeric_counts = counts.filter(F.col("column_name").isin(numeric_columns))
    numeric_counts = numeric_counts.select(
        "column_name", value.alias("value"), "copies"
    )
    medians = quantile_from_counts(numeric_counts, 0.5, "column_name", "median")
    profile = _compute_statistics(df, numeric_columns)
    for stats_df in (distinct_counts, top_values, medians):
        profile = profile.join(stats_df, "column_name", "left")
    return profile.select(
        *["column_name", "data_type", "filled", "missing", "missing_share"],
        zeroifnull("distinct_values").alias("distinct_values"),
        *["mean", "std_dev", "minimum", "maximum", "median"],
        when(is_string, coalesce("top.text", array())).alias("top_values"),
        when(is_string, coalesce("top.copies", array())).alias("top_counts"),
    )


def estimate_profile(df: DataFrame) -> DataFrame:
    """Compute each field's non-null, null and approximate distinct counts in one pass.

    Nested fields are named by their dotted path. Only fixed-size sketches are shuffled.
    """
    flat_df = nans_to_nulls(flatten_structs(df))
    column_profiles = [
        make_struct(
            column_name=name,
            filled=count(col(name)),
            missing=count("*") - count(col(name)),
            distinct_estimate=hll_sketch_estimate(distinct_sketch(name)),
        )
        for name in flat_df.columns
    ]
    return aggregate_to_rows(flat_df, column_profiles)


def measure_step_impact(
    df: DataFrame, steps: Mapping[str, Step], columns: Sequence[str]
) -> DataFrame:
    """Apply steps in order; report each one's row counts, and nulls and duplicates in ``columns``."""
    snapshots = [df.select(lit(0).alias("_step"))]
    for step_no, step in enumerate(steps.values(), start=1):
        df = step(df)
        snapshots.append(df.select(lit(step_no).alias("_step"), *cols(columns)))
    counts = (
        union_by_name(snapshots)
        .groupBy("_step", *cols(columns))
        .agg(count("*").alias("_n"))
    )
    row_count = F.col("_n")
    nulls_per_row = count_true(column.isNull() for column in cols(columns))

    def sum_for_step(step_no: int, value: Column) -> Column:
        return total(when(F.col("_step") == step_no, value))

    step_metrics = [
        make_struct(
            step_no=step_no,
            step_name=name,
            rows_before=sum_for_step(step_no - 1, row_count),
            rows_after=sum_for_step(step_no, row_count),
            rows_removed=sum_for_step(step_no - 1, row_count)
            - sum_for_step(step_no, row_count),
            missing_cells=sum_for_step(step_no, row_count * nulls_per_row),
            duplicate_rows=sum_for_step(step_no, row_count - 1),
        )
        for step_no, name in enumerate(steps, start=1)
    ]
    return aggregate_to_rows(counts, step_metrics)


def measure_freshness(df: DataFrame, column: str, as_of: dt.datetime) -> DataFrame:
    """Return a table's ``row_count``, ``latest_update`` and ``lag_seconds`` behind ``as_of``."""
    latest_update = F.max(col(column)).cast("timestamp_ntz")
    return df.agg(
        count("*").alias("row_count"),
        latest_update.alias("latest_update"),
        seconds_between(latest_update, literal(as_of)).alias("lag_seconds"),
    )


def _value_counts(df: DataFrame) -> DataFrame:
    def to_struct(field: StructField) -> Column:
        # Use a column per type: doubles lose precision on large integers, and casting numbers to
        # strings is slow.
        types = {"whole": "bigint", "fraction": "double", "text": "string"}
        target = "whole" if isinstance(field.dataType, IntegralType) else "text"
        target = "fraction" if is_floating(df, field.name) else target
        nulls = {name: lit(None).cast(data_type) for name, data_type in types.items()}
        return make_struct(
            column_name=field.name,
            **nulls | {target: col(field.name).cast(types[target])},
        )

    long_df = explode_records(df, map(to_struct, df.schema)).dropna(
        "all", subset=["whole", "fraction", "text"]
    )
    return long_df.groupBy(long_df.columns).agg(count("*").alias("copies"))


def _compute_statistics(df: DataFrame, numeric_columns: Sequence[str]) -> DataFrame:
    def summarize(name: str, data_type: str) -> Column:
        numeric_value = (col(name) if name in numeric_columns else lit(None)).cast(
            "double"
        )
        null_count = count("*") - count(col(name))
        return make_struct(
            column_name=name,
            data_type=data_type,
            filled=count(col(name)),
            missing=null_count,
            missing_share=safe_divide(null_count, count("*")),
            mean=avg(numeric_value),
            std_dev=stddev_samp(numeric_value),
            minimum=F.min(numeric_value),
            maximum=F.max(numeric_value),
        )

    return aggregate_to_rows(
        df, [summarize(name, data_type) for name, data_type in df.dtypes]
    )
