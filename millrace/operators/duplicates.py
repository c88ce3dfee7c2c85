"""Deduplicate rows by key. DataFrames are unordered, so the caller specifies the ordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    explode,
    first,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from millrace.functions.columns import ColumnOrName, Names, as_list, col, cols, holds
from millrace.operators.frames import other_columns, require_columns

_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def deduplicate(
    df: DataFrame,
    keys: Names | None = None,
    order_by: ColumnOrName | list[ColumnOrName] | None = None,
    keep: str = "first",
) -> DataFrame:
    """Keep the ``first`` or ``last`` row per key, or ``only`` the rows whose key is unique.

    Key comparison is null-safe. ``keys`` defaults to all columns not named in ``order_by``.
    Rows are partially aggregated before the shuffle, so a hot key shuffles only one row per task.
    """
    if keep not in ("first", "last", "only"):
        raise ValueError(f"keep must be 'first', 'last' or 'only', not {keep!r}")
    order_cols = as_list(order_by)
    if keys is None:
        keys = other_columns(
            df, *[name for name in order_cols if isinstance(name, str)]
        )
    require_columns(df, keys)
    value_cols = other_columns(df, *as_list(keys))
    row = struct(*cols(value_cols))
    grouped = df.groupBy(*cols(keys))
    if keep == "only":
        key_counts = grouped.agg(first(row).alias("_row"), count("*").alias("_copies"))
        deduplicated = key_counts.filter(F.col("_copies") == 1)
    elif not value_cols:
        return df.distinct()
    elif not order_cols:
        raise ValueError(f"order_by must say which row of a key is the {keep}")
    else:
        agg_func = min_by if keep == "first" else max_by
        deduplicated = grouped.agg(
            agg_func(row, struct(*cols(order_cols))).alias("_row")
        )
    return deduplicated.select(
        *[
            F.col("_row")[name].alias(name) if name in value_cols else col(name)
            for name in df.columns
        ]
    )


def get_latest_records(df: DataFrame, keys: Names, version_col: str) -> DataFrame:
    """Return the latest record for each key. ``version_col`` must not contain nulls."""
    value_cols = other_columns(df, *as_list(keys))
    if not all(
        isinstance(df.schema[name].dataType, _FIXED_WIDTH_TYPES) for name in value_cols
    ):
        return deduplicate(df, keys, version_col, keep="last")
    # Fixed-width types allow in-place hash aggregation, avoiding the sorts on both sides of the shuffle.
    latest_values = [
        max_by(col(name), col(version_col)).alias(name) for name in value_cols
    ]
    return df.groupBy(*cols(keys)).agg(*latest_values).select(*cols(df.columns))


def get_latest_records_where(
    df: DataFrame, keys: Names, version_col: str, condition: Column
) -> DataFrame:
    """Return each key's latest record if it matches ``condition``, without shuffling the full history.

    Filtering on the condition first would be wrong, because a later version may not match. Records
    older than the earliest match can be skipped, though, and both filters are pushed down to the scan.
    """
    min_version = df.filter(condition).agg(F.min(col(version_col))).scalar()
    return get_latest_records(
        df.filter(col(version_col) >= min_version), keys, version_col
    ).filter(condition)


def merge_duplicates(df: DataFrame, keys: Names, order_col: str) -> DataFrame:
    """Merge the rows for each key into one, taking the first non-null value of each column."""
    require_columns(df, [*as_list(keys), order_col])
    first_values = [
        min_by(col(name), when(col(name).isNotNull(), col(order_col))).alias(name)
        for name in other_columns(df, *as_list(keys), order_col)
    ]
    return df.groupBy(*cols(keys)).agg(*first_values)


def mark_duplicates(
    df: DataFrame,
    keys: Names,
    order_col: str,
    first_col: str = "is_first",
    last_col: str = "is_last",
) -> DataFrame:
    """Flag the first and last row per key by ``order_col``, which must be unique across all rows.

    The flags are joined back on ``order_col``, so hot keys do not skew the join.
    """
    min_position = F.min(col(order_col))
    max_position = F.max(col(order_col))
    bounds = df.groupBy(*cols(keys)).agg(
        array(min_position, max_position).alias("_ends")
    )
    boundary_rows = bounds.select(
        explode(array_distinct("_ends")).alias(order_col), "_ends"
    )
    flags = {
        name: col(order_col) == F.col("_ends")[i]
        for i, name in enumerate([first_col, last_col])
    }
    flagged_df = df.join(boundary_rows.withColumns(flags), order_col, "left")
    return flagged_df.select(
        *cols(df.columns), *[holds(col(name)).alias(name) for name in flags]
    )


def find_duplicate_keys(df: DataFrame, keys: Names) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    key_counts = df.groupBy(*cols(keys)).agg(count("*").alias("copies"))
    return key_counts.filter(F.col("copies") > 1)
