"""Validate incoming files before they are loaded: headers, field counts and column types."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    count_if,
    lit,
    size,
    sort_array,
    when,
)

from millrace.functions.columns import holds, make_struct
from millrace.functions.parsing import INTEGER_PATTERN, DECIMAL_PATTERN
from millrace.functions.text import matches
from millrace.operators.frames import explode_records
from millrace.sources.contents import (
    FileContents,
    get_cell,
    is_well_formed_record,
    is_record,
)
from millrace.sources.delimited import repeated_names

# Inferred column types from narrowest to widest; a column has the widest type among its cells.
CELL_TYPES = ["empty", "integer", "float", "text"]


def validate_headers(
    contents: FileContents, required_columns: Sequence[str]
) -> DataFrame:
    """Check each header for missing or duplicate columns; having no data rows is only a warning."""
    files = contents.rows.groupBy("file_path", "problem", "header").agg(
        (F.max("record_no") == 0).alias("no_data_rows")
    )
    is_readable = col("problem").isNull()
    missing = sort_array(array_except(lit(list(required_columns)), "header"))
    duplicates = sort_array(repeated_names())
    return files.select(
        "file_path",
        is_readable.alias("is_readable"),
        when(is_readable, missing).alias("missing_columns"),
        when(is_readable, duplicates).alias("repeated_columns"),
        when(is_readable, col("no_data_rows")).alias("no_data_rows"),
        holds(is_readable & (size(missing) == 0) & (size(duplicates) == 0)).alias(
            "is_valid"
        ),
    )


def check_field_counts(contents: FileContents) -> DataFrame:
    """Per readable file, count records whose field count is at, below or above the header's."""
    field_count = when(is_record(), size("fields"))
    expected_count = size("header")
    return (
        contents.rows.filter(col("problem").isNull())
        .groupBy("file_path", expected_count.alias("header_fields"))
        .agg(
            count_if(field_count == expected_count).alias("full_records"),
            count_if(field_count < expected_count).alias("short_records"),
            count_if(field_count > expected_count).alias("rejected_records"),
        )
    )


def check_column_types(
    contents: FileContents, expected_types: Mapping[str, str]
) -> DataFrame:
    """Infer each readable file's column types from all its cells and compare to the expected types.

    The ``finding`` is ``error`` for a missing column, ``warning`` for a type mismatch, else ``ok``.
    """

    def infer_type(name: str) -> Column:
        value = when(is_well_formed_record(), get_cell(name))
        type_index = (
            when(value.isNull(), 0)
            .when(matches(value, INTEGER_PATTERN), 1)
            .when(matches(value, DECIMAL_PATTERN), 2)
            .otherwise(3)
        )
        return when(array_contains("header", name), lit(CELL_TYPES)[F.max(type_index)])

    files = (
        contents.rows.filter(col("problem").isNull())
        .groupBy("file_path", "header")
        .agg(array(*map(infer_type, expected_types)).alias("found"))
    )
    comparisons = [
        make_struct(
            column_name=name, expected_type=data_type, found_type=col("found")[index]
        )
        for index, (name, data_type) in enumerate(expected_types.items())
    ]
    finding = (
        when(col("found_type").isNull(), "error")
        .when(col("found_type") == col("expected_type"), "ok")
        .otherwise("warning")
    )
    return explode_records(files, comparisons, keep="file_path").withColumn(
        "finding", finding
    )
