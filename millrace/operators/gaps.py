"""Forward-fill, backward-fill or interpolate gaps of any length in an ordered series."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    desc,
    last,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from millrace.functions.columns import Names, col
from millrace.operators.frames import nans_to_nulls, require_columns
from millrace.operators.ordering import (
    GROUP_COLUMN,
    INDEX_COLUMN,
    PARTITION_COLUMN,
    Order,
    global_row_number,
    sort_into_partitions,
    with_partition_summaries,
)

GAP_METHODS = ("forward", "backward", "linear")


def fill_gaps(
    df: DataFrame,
    column: str,
    order_by: Order,
    outputs: Mapping[str, str],
    by: Names = (),
) -> DataFrame:
    """Fill missing values in ``column`` using one or more methods.

    ``outputs`` maps each output column to a fill method. ``forward`` uses the previous non-null
    value and ``backward`` the next one. ``linear`` interpolates between the two by row position;
    it leaves leading gaps null and forward-fills trailing gaps.
    Each ``by`` group is filled independently.
    """
    require_columns(df, column)
    unknown_methods = set(outputs.values()) - set(GAP_METHODS)
    if unknown_methods:
        raise ValueError(
            f"unknown gap methods {sorted(unknown_methods)}; use {GAP_METHODS}"
        )
    prev_point = F.col("_before")
    next_point = F.col("_after")
    fill_exprs = {
        "forward": prev_point["value"],
        "backward": next_point["value"],
        "linear": _interpolate_linear(prev_point, next_point, F.col("_position")),
    }
    return (
        _with_neighbours(nans_to_nulls(df, column), column, order_by, by)
        .withColumns({name: fill_exprs[method] for name, method in outputs.items()})
        .drop(
            GROUP_COLUMN,
            PARTITION_COLUMN,
            INDEX_COLUMN,
            "_position",
            "_before",
            "_after",
        )
    )


def _with_neighbours(
    df: DataFrame, column: str, order_by: Order, by: Names
) -> DataFrame:
    """Add the nearest non-null point at or before each row, and the nearest at or after it."""
    partitioned_df = sort_into_partitions(df, order_by, by)
    partitioned_df = partitioned_df.withColumn(
        "_position", global_row_number(partitioned_df)
    )
    point = when(
        col(column).isNotNull(),
        struct(F.col("_position").alias("position"), col(column).alias("value")),
    )

    def last_non_null(
        value: Column, keys: list[str], order: Column, frame_end: int
    ) -> Column:
        # Look ahead by reversing the sort order: an unbounded-following frame takes quadratic time.
        window = (
            Window.partitionBy(*keys)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return last(value, ignorenulls=True).over(window)

    position = point["position"]
    partition_neighbours = (
        partitioned_df.groupBy(GROUP_COLUMN, PARTITION_COLUMN)
        .agg(
            min_by(point, position).alias("_first"),
            max_by(point, position).alias("_last"),
        )
        .select(
            GROUP_COLUMN,
            PARTITION_COLUMN,
            last_non_null(
                F.col("_last"), [GROUP_COLUMN], asc(PARTITION_COLUMN), -1
            ).alias("_before"),
            last_non_null(
                F.col("_first"), [GROUP_COLUMN], desc(PARTITION_COLUMN), -1
            ).alias("_after"),
        )
    )
    return with_partition_summaries(partitioned_df, partition_neighbours).withColumns(
        {
            "_before": coalesce(
                last_non_null(
                    point, [GROUP_COLUMN, PARTITION_COLUMN], asc(INDEX_COLUMN), 0
                ),
                "_before",
            ),
            "_after": coalesce(
                last_non_null(
                    point, [GROUP_COLUMN, PARTITION_COLUMN], desc(INDEX_COLUMN), 0
                ),
                "_after",
            ),
        }
    )


def _interpolate_linear(
    prev_point: Column, next_point: Column, position: Column
) -> Column:
    start = prev_point["value"].cast("double")
    end = next_point["value"].cast("double")
    slope = try_divide(end - start, next_point["position"] - prev_point["position"])
    return coalesce(start + slope * (position - prev_point["position"]), start)
