"""Projections and DataFrame helpers shared by the other operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, StructType

from millrace.functions.columns import Names, alias_columns, as_list, col
from millrace.functions.numbers import nan_to_null

Schema = StructType | str
Calculation = Column | str | Callable[[DataFrame], Column]


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def as_schema(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def require_columns(df: DataFrame, names: Names) -> None:
    """Raise :class:`MissingColumnsError` unless ``df`` has all the named columns."""
    missing = [name for name in as_list(names) if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"missing columns {missing}; the table has {df.columns}"
        )


def other_columns(df: DataFrame, *excluded: str) -> list[str]:
    """Return the column names of ``df`` that are not in ``excluded``."""
    return [name for name in df.columns if name not in excluded]


def distinct_names(names: Iterable[str]) -> Iterator[str]:
    """Yield unique column names, suffixing duplicates (``price_2``). Case-insensitive, like Spark."""
    seen = {""}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.lower())
        yield candidate


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few report or parameter rows without starting Python workers."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema=to_arrow_schema(schema))
    df = spark.createDataFrame(table, schema)
    return df if records else df.limit(0)


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_small_df(spark, [], schema)


def is_floating(df: DataFrame, column: str) -> bool:
    """Return whether the column has a floating-point type and can therefore hold NaN."""
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def nans_to_nulls(df: DataFrame, columns: Names | None = None) -> DataFrame:
    """Replace NaN with null in the given columns (all by default), so missing values are always null."""
    names = df.columns if columns is None else as_list(columns)
    return df.withColumns(
        {name: nan_to_null(name) for name in names if is_floating(df, name)}
    )


def table_statistics(df: DataFrame, **aggregates: Column) -> Column:
    """Return global aggregates of ``df`` as a struct-valued scalar subquery, avoiding a join."""
    return df.agg(struct(*alias_columns(aggregates))).scalar()


def compute_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that references it. It cannot
    inline through a generator, so the value is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, explode(array(value)))


def with_calculation(df: DataFrame, name: str, calculation: Calculation) -> DataFrame:
    """Add or replace a column defined by a Column, a SQL expression or a function of ``df``."""
    if isinstance(calculation, str):
        calculation = expr(calculation)
    elif not isinstance(calculation, Column):
        calculation = calculation(df)
    return df.withColumn(name, calculation)


def conform_to_schema(
    df: DataFrame, schema: Schema, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform ``df`` to a target schema: rename, reorder, drop extra columns and add missing ones.

    Values that cannot be cast to the target type become null.
    """
    require_columns(df, list(renames or {}))
    df = df.withColumnsRenamed(dict(renames or {}))
    existing_cols = set(df.columns)
    return df.select(
        *[
            (col(f.name) if f.name in existing_cols else lit(None))
            .try_cast(f.dataType)
            .alias(f.name)
            for f in as_schema(schema)
        ]
    )


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Flatten nested struct fields into top-level columns named by their path."""

    def flatten(value: Column, name: str, data_type) -> list[Column]:
        if not isinstance(data_type, StructType):
            return [value.alias(name)]
        return [
            leaf
            for f in data_type
            for leaf in flatten(value[f.name], f"{name}{separator}{f.name}", f.dataType)
        ]

    return df.select(
        *[leaf for f in df.schema for leaf in flatten(col(f.name), f.name, f.dataType)]
    )


def explode_records(
    df: DataFrame, records: Iterable[Column], keep: Names = ()
) -> DataFrame:
    """Explode each row into one row per struct in ``records``, retaining the ``keep`` columns."""
    return df.select(*map(col, as_list(keep)), inline(array(*records)))


def aggregate_to_rows(df: DataFrame, records: Iterable[Column]) -> DataFrame:
    """Compute structs of global aggregates in a single pass and return one row per struct."""
    return df.agg(array(*records).alias("records")).select(inline("records"))
