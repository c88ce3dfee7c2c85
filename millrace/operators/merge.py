"""Merge a batch into a keyed table. These are pure functions; the sinks write their results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from millrace.functions.columns import Names, as_list, col, cols
from millrace.functions.predicates import all_not_null
from millrace.operators.frames import other_columns, require_columns
from millrace.operators.joins import lookup_join


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Names,
    update: Sequence[str] | None = None,
) -> DataFrame:
    """Insert batch rows with new keys and update existing ones. Both tables need unique keys.

    For matched keys, the ``update`` columns (by default all batch columns) are overwritten with the
    batch values, including nulls; other columns are unchanged. Batch-only columns are added.
    """
    keys = as_list(keys)
    batch_columns = other_columns(batch, *keys)
    update = batch_columns if update is None else update
    require_columns(batch, [*keys, *update])
    target_columns = other_columns(target, *keys)
    joined = target.select(
        *cols(keys), struct(*cols(target_columns)).alias("_old")
    ).join(
        batch.select(*cols(keys), struct(*cols(batch_columns)).alias("_new")),
        keys,
        "full",
    )
    old, new = F.col("_old"), F.col("_new")

    def merge_column(name: str) -> Column:
        if name in keys:
            return col(name)
        if name not in batch_columns:
            return old[name]
        if name not in target_columns:
            return new[name]
        use_batch_value = new.isNotNull() if name in update else old.isNull()
        return when(use_batch_value, new[name]).otherwise(old[name])

    output_columns = dict.fromkeys([*target.columns, *batch_columns])
    return joined.select(*[merge_column(name).alias(name) for name in output_columns])


def classify_inserts(
    target: DataFrame, batch: DataFrame, keys: Names, position: str
) -> DataFrame:
    """Add an ``action`` column with each batch row's insert outcome under a unique key constraint.

    The action is ``rejected`` if any key column is null, ``existing`` if the key is in the target,
    ``repeated`` if a batch row with a lower ``position`` has the same key, or else ``inserted``.
    """
    batch_keys = batch.select(*cols(keys), col(position).alias("_first"))
    target_keys = target.select(*cols(keys), lit(True).alias("_existing"))
    key_stats = (
        batch_keys.unionByName(target_keys, allowMissingColumns=True)
        .groupBy(*cols(keys))
        .agg(F.min("_first").alias("_first"), bool_or("_existing").alias("_existing"))
    )
    action = (
        when(~all_not_null(keys), "rejected")
        .when(F.col("_existing"), "existing")
        .when(col(position) > F.col("_first"), "repeated")
        .otherwise("inserted")
    )
    joined = lookup_join(batch, key_stats, keys, hot_in=batch)
    return joined.withColumn("action", action).drop("_first", "_existing")


def detect_changes(
    batch: DataFrame, current: DataFrame, keys: Names, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return batch rows that are new or differ from ``current``, using null-safe comparison.

    Adds ``action`` (inserted or updated) and ``changed_columns``, the tracked columns that differ.
    """
    current_values = F.col("_known")
    joined = lookup_join(
        batch,
        current.select(*cols(keys), struct(*cols(tracked_columns)).alias("_known")),
        keys,
    )
    changed_names = [
        when(~col(name).eqNullSafe(current_values[name]), name)
        for name in tracked_columns
    ]
    change_metadata = {
        "action": when(current_values.isNull(), "inserted").otherwise("updated"),
        "changed_columns": array_compact(array(*changed_names)),
    }
    changed = joined.filter(~current_values.eqNullSafe(struct(*cols(tracked_columns))))
    return changed.withColumns(change_metadata).drop("_known")


def compact_versions(
    df: DataFrame,
    keys: Names,
    version: str,
    insert_only_columns: Sequence[str],
    first_version: str,
) -> DataFrame:
    """Compact to the latest row per key, keeping the earliest values of ``insert_only_columns``.

    The earliest version is stored in ``first_version``, so the result can be compacted again with
    later batches. The result does not depend on how the input is ordered or split into batches.
    """
    if first_version not in df.columns:
        df = df.withColumn(first_version, col(version))
    earliest_columns = [*insert_only_columns, first_version]
    latest_columns = other_columns(df, *as_list(keys), *earliest_columns)
    compacted = df.groupBy(*cols(keys)).agg(
        min_by(struct(*cols(earliest_columns)), col(first_version)).alias("_oldest"),
        max_by(struct(*cols(latest_columns)), col(version)).alias("_newest"),
    )
    return compacted.select(*cols(keys), "_oldest.*", "_newest.*").select(
        *cols(df.columns)
    )
