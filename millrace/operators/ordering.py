"""Distributed row numbers and running totals for data too large to sort in a single task.

A window with no partition key, or with a hot key, bottlenecks on one task. These operators instead
range-partition the table, compute within each partition, and propagate a small summary of each
partition to the subsequent ones.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from millrace.functions.columns import ColumnOrName, Names, col, cols
from millrace.storage import checkpoint

Order = ColumnOrName | Sequence[ColumnOrName]

GROUP_COLUMN = "_group"
PARTITION_COLUMN = "_slice"
INDEX_COLUMN = "_index"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return monotonically_increasing_id().bitwiseAND(_INDEX_MASK)


def sort_into_partitions(df: DataFrame, order_by: Order, by: Names = ()) -> DataFrame:
    """Range-partition and sort, adding ``GROUP_COLUMN``, ``PARTITION_COLUMN`` and ``INDEX_COLUMN``.

    A large group can span multiple partitions, provided that the sort key has few ties. Spark
    samples the partition boundaries, so the result is checkpointed to give downstream readers, and
    tasks retried after executor loss, the same partitions.
    """
    sort_keys = cols(by) + cols(order_by)
    position_columns = {
        GROUP_COLUMN: struct(*(cols(by) or [lit(0)])),
        PARTITION_COLUMN: spark_partition_id(),
        INDEX_COLUMN: index_in_partition(),
    }
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return checkpoint(sorted_df.withColumns(position_columns))


def global_row_number(sorted_df: DataFrame) -> Column:
    """Return the one-based global row number for the output of :func:`sort_into_partitions`."""
    sizes = dict(sorted_df.groupBy(PARTITION_COLUMN).count().collect())
    rows_before = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    offsets = from_json(lit(json.dumps(list(rows_before))), "array<bigint>")
    return offsets[F.col(PARTITION_COLUMN)] + F.col(INDEX_COLUMN) + 1


def with_partition_summaries(sorted_df: DataFrame, summaries: DataFrame) -> DataFrame:
    """Join one summary row per group and partition, keeping a task per partition for later windows.

    Hash partitioning would assign several range partitions to some tasks and leave others empty.
    """
    num_partitions = int(
        sorted_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows, summary_rows = (
        df.repartitionById(num_partitions, PARTITION_COLUMN)
        for df in (sorted_df, summaries)
    )
    return rows.join(summary_rows.hint("merge"), [GROUP_COLUMN, PARTITION_COLUMN])


def with_row_number(
    df: DataFrame, order_by: Order, name: str = "position"
) -> DataFrame:
    """Add a consecutive, one-based row number in the given sort order."""
    sorted_df = sort_into_partitions(df, order_by)
    return sorted_df.withColumn(name, global_row_number(sorted_df)).drop(
        GROUP_COLUMN, PARTITION_COLUMN, INDEX_COLUMN
    )


def with_running_total(
    df: DataFrame, weight: str, order_by: Order, by: Names = ()
) -> DataFrame:
    """Add the sum of ``weight`` over a group's preceding rows (``below``) and all rows (``total``)."""
    sorted_df = sort_into_partitions(df, order_by, by)
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(GROUP_COLUMN)
    offsets = (
        sorted_df.groupBy(GROUP_COLUMN, PARTITION_COLUMN)
        .agg(F.sum(col(weight)).alias("_weight"))
        .withColumns(
            {
                "_start": zeroifnull(
                    F.sum("_weight").over(
                        group_window.orderBy(PARTITION_COLUMN).rowsBetween(
                            *preceding_frame
                        )
                    )
                ),
                "total": F.sum("_weight").over(group_window),
            }
        )
    )
    partition_window = (
        Window.partitionBy(GROUP_COLUMN, PARTITION_COLUMN)
        .orderBy(INDEX_COLUMN)
        .rowsBetween(*preceding_frame)
    )
    return (
        with_partition_summaries(sorted_df, offsets)
        .withColumn(
            "below",
            F.col("_start") + zeroifnull(F.sum(col(weight)).over(partition_window)),
        )
        .select(*cols(df.columns), "below", "total")
    )


def sort_limit(
    df: DataFrame, order_by: Order = (), limit: int | None = None
) -> DataFrame:
    """Sort by the given keys, if any, and keep the first ``limit`` rows. None or 0 keeps all."""
    sorted_df = df.orderBy(*cols(order_by)) if cols(order_by) else df
    return sorted_df.limit(limit) if limit else sorted_df


def top_rows(
    df: DataFrame,
    order_by: Order,
    limit: int,
    by: Names = (),
    rank_column: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows, overall or per group, numbered from 1.

    In both cases Spark applies the limit in each task before the shuffle.
    """
    sort_keys = cols(order_by)
    if cols(by):
        row_number = F.row_number().over(
            Window.partitionBy(*cols(by)).orderBy(*sort_keys)
        )
        return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)
    top_df = df.orderBy(*sort_keys).limit(limit)
    return top_df.withColumn(
        rank_column, F.row_number().over(Window.orderBy(*sort_keys))
    )
