"""Estimates from fixed-size, mergeable sketches, for tables too large to count exactly each day."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from millrace.functions.columns import ColumnOrName, Names, col, cols
from millrace.operators.joins import lookup_join
from millrace.operators.outliers import iqr_bounds
from millrace.storage import checkpoint

# 2**14 registers give a standard error of about 0.8%.
HLL_PRECISION_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch supports only a few types and ignores empty strings.
    """
    value = col(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_PRECISION_BITS)


def approx_rolling_distinct(
    df: DataFrame, day: str, value: str, window_days: int
) -> DataFrame:
    """Estimate distinct counts per day (``daily``) and over the window ending on it (``trailing``).

    The input is scanned once. Only the daily sketches are replicated across overlapping windows.
    """
    non_null_df = df.filter(col(day).isNotNull())
    daily_sketches = non_null_df.groupBy(col(day)).agg(
        distinct_sketch(value).alias("seen")
    )
    exploded = daily_sketches.withColumn(
        "ahead", explode(sequence(lit(0), lit(window_days - 1)))
    )
    return (
        exploded.groupBy(date_add(col(day), "ahead").alias(day))
        .agg(
            F.max(when(F.col("ahead") == 0, hll_sketch_estimate("seen"))).alias(
                "daily"
            ),
            hll_sketch_estimate(hll_union_agg("seen")).alias("trailing"),
        )
        .filter(F.col("daily").isNotNull())
    )


def approx_iqr_outliers(
    df: DataFrame,
    by: Names,
    column: str,
    accuracy: int = 1000,
    *,
    distinct: bool = False
) -> DataFrame:
    """Estimate each group's quartiles and return an exact count of rows outside their IQR bounds.

    ``q1``, ``median`` and ``q3`` are observed values with a relative rank error of at most
    ``1 / accuracy``. The estimates depend on sketch merge order, so they are checkpointed before
    use. With ``distinct``, rows are deduplicated before aggregation.
    """

    def group_rows(rows: DataFrame) -> GroupedData:
        return (rows.distinct() if distinct else rows).groupBy(*cols(by))

    quartiles = percentile_approx(col(column), [0.25, 0.5, 0.75], accuracy)
    estimates = checkpoint(
        group_rows(df).agg(
            count(col(column)).alias("row_count"),
            *[
                quartiles[index].alias(name)
                for index, name in enumerate(["q1", "median", "q3"])
            ],
        )
    )
    lower, upper = iqr_bounds(F.col("q1"), F.col("q3"), lit(Decimal("1.5")))
    is_outlier = ~col(column).between(lower, upper)
    outliers = lookup_join(
        df, estimates, by, "left_semi", match_nulls=True, where=is_outlier, hot_in=df
    )
    outlier_counts = group_rows(outliers).agg(count("*").alias("outliers"))
    return lookup_join(estimates, outlier_counts, by, match_nulls=True).fillna(
        {"outliers": 0}
    )
