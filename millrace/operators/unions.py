"""Union DataFrames from sources with different schemas."""

import datetime as dt
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_json
from pyspark.sql.types import ArrayType, MapType, NullType, NumericType, StructType

from millrace.functions.columns import Names, col, cols, literal
from millrace.operators.duplicates import deduplicate
from millrace.operators.frames import distinct_names

LINEAGE_SCHEMA = "source string, extracted_at timestamp_ntz"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Mixed numeric types are widened. Columns with any other type conflict are converted to string,
    so that no value is lost to a failed cast.
    """
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is no table to stack")
    types_by_column = defaultdict(set)
    for df in dfs:
        for f in df.schema:
            if not isinstance(f.dataType, NullType):
                is_numeric = isinstance(f.dataType, NumericType)
                types_by_column[f.name.lower()].add(
                    "number" if is_numeric else f.dataType.simpleString()
                )

    def resolve_type_conflicts(df: DataFrame) -> DataFrame:
        nested_types = (StructType, ArrayType, MapType)
        return df.withColumns(
            {
                f.name: (
                    to_json(col(f.name))
                    if isinstance(f.dataType, nested_types)
                    else col(f.name).cast("string")
                )
                for f in df.schema
                if len(types_by_column[f.name.lower()]) > 1
            }
        )

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(resolve_type_conflicts, dfs),
    )


def with_lineage(df: DataFrame, source: str, extracted_at: dt.datetime) -> DataFrame:
    """Add the ``source`` and ``extracted_at`` lineage columns.

    An existing column with either name is kept with a suffix, e.g. ``source_2``.
    """
    lineage_df = df.select(lit(source), literal(extracted_at), "*")
    return lineage_df.toDF(*distinct_names(["source", "extracted_at", *df.columns]))


def merge_by_priority(
    sources: Mapping[str, DataFrame], keys: Names, order_by: Names
) -> DataFrame:
    """Union sources and deduplicate by key, adding each retained row's ``source``.

    Earlier sources take priority. Ties within a source are broken by ``order_by`` ascending,
    nulls last.
    """
    unioned = union_by_name(
        df.withColumns({"source": lit(name), "_priority": lit(priority)})
        for priority, (name, df) in enumerate(sources.items())
    )
    nulls_last = [
        expr for column in cols(order_by) for expr in (column.isNull(), column)
    ]
    return deduplicate(unioned, keys, ["_priority", *nulls_last]).drop("_priority")
