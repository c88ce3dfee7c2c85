"""Type conversion and string cleanup for DataFrame columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import NumericType, StringType

from millrace.functions import parsing
from millrace.functions.columns import col
from millrace.functions.text import null_if_in, split_text, strip
from millrace.operators.frames import nans_to_nulls, require_columns

# Maps short type aliases to Spark SQL types.
TYPE_NAMES = {
    "int": "bigint",
    "float": "double",
    "str": "string",
    "datetime": "timestamp_ntz",
    "date": "date",
    "bool": "boolean",
}

_TEXT_PARSERS = {
    "int": parsing.parse_whole_number,
    "float": parsing.parse_double,
    "datetime": lambda text: coalesce(
        parsing.parse_wall_time(text),
        parsing.parse_mixed_date(text).cast("timestamp_ntz"),
    ),
    "date": parsing.parse_mixed_date,
    "bool": lambda text: text.try_cast("boolean"),
}


def convert_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types, specified as keys of ``TYPE_NAMES``.

    Individual values that cannot be converted, such as a fractional value for ``int``, become null.
    """
    require_columns(df, list(types))
    unknown_types = set(types.values()) - set(TYPE_NAMES)
    if unknown_types:
        raise ValueError(
            f"unknown types {sorted(unknown_types)}; use {list(TYPE_NAMES)}"
        )

    def convert_column(name: str, target_type: str) -> Column:
        source_type = df.schema[name].dataType
        if isinstance(source_type, StringType) and target_type in _TEXT_PARSERS:
            return _TEXT_PARSERS[target_type](strip(name))
        value = col(name).try_cast(TYPE_NAMES[target_type])
        if isinstance(source_type, NumericType) and target_type == "int":
            return when(value == col(name), value)
        return value

    return nans_to_nulls(df, list(types)).withColumns(
        {name: convert_column(name, target_type) for name, target_type in types.items()}
    )


def strip_text_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Trim the given string columns (all by default) and replace empty strings with null."""
    string_cols = columns or [
        f.name for f in df.schema if isinstance(f.dataType, StringType)
    ]
    return df.withColumns({name: null_if_in(strip(name)) for name in string_cols})


def split_column(
    df: DataFrame, column: str, separator: str, into: Sequence[str], regex: bool = False
) -> DataFrame:
    """Split a string column into trimmed parts. Extra parts are dropped; missing parts are null."""
    require_columns(df, column)
    return df.withColumns(
        dict(zip(into, split_text(column, separator, len(into), regex)))
    )
