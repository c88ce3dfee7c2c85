"""Helpers for row keys, deterministic sampling, and adding columns without name collisions."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import create_map, lit, shiftrightunsigned, xxhash64

from millrace.functions.columns import (
    ColumnOrName,
    alias_columns,
    col,
    cols,
    make_struct,
)
from millrace.operators.ordering import top_rows

MAX_CLASSES = 500


def row_key(doc_id: ColumnOrName, text: ColumnOrName) -> Column:
    """Build a composite key from the ID and text hash, since IDs may be null or non-unique."""
    return make_struct(id=col(doc_id), text_hash=xxhash64(col(text)))


def hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_col, 12) + 0.5) / float(1 << 52)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    return unique_column_name(df, name) if name in existing_names else name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def transform_preserving_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` and return the original columns; only ``input_cols`` can change."""
    names = [
        name if name in input_cols else f"_kept_{i}"
        for i, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*names)).select(*cols(names)).toDF(*df.columns)


def collect_training_sample(
    df: DataFrame,
    hash_col: Column,
    limit: int,
    class_col: Column | None = None,
    **columns: Column,
) -> pa.Table:
    """Collect ``columns`` for the ``limit`` distinct rows with the smallest hashes in each class.

    Class sizes are counted first, so only about twice the sample is computed and shuffled,
    regardless of the number of tasks. The sample and its order do not depend on partitioning.
    """
    group = lit(0) if class_col is None else class_col
    sizes = df.groupBy(group.alias("class")).count().limit(MAX_CLASSES + 1).collect()
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"cannot learn more than {MAX_CLASSES} classes")
    fractions = [
        lit(item) for name, count in sizes for item in (name, 2 * limit / count)
    ]
    is_sampled = (
        hash_to_uniform(hash_col) < create_map(*fractions)[group]
        if sizes
        else lit(False)
    )
    candidates = df.filter(is_sampled).select(
        group.alias("_class"),
        hash_to_uniform(hash_col).alias("_draw"),
        *alias_columns(columns),
    )
    sample = top_rows(
        candidates.distinct(), ["_draw", *columns], limit, "_class", "_place"
    ).toArrow()
    return sample.sort_by([("_class", "ascending"), ("_place", "ascending")]).select(
        list(columns)
    )
