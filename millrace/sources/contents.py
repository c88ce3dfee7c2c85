"""Parsed records from multiple files, where each file has its own header."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    from_json,
    get,
    isnull,
    lit,
    size,
    transform,
)

from millrace.functions.columns import ColumnOrName, cols
from millrace.functions.parsing import parse_as
from millrace.functions.text import null_if_in
from millrace.operators.frames import Schema, as_schema, compute_once, distinct_names
from millrace.storage import checkpoint


def get_cell(
    name: str | Column, null_tokens: Sequence[str] = ("",), array_col: str = "fields"
) -> Column:
    """Return a record's string value by header name, or null if the file or record lacks it."""
    value = get(array_col, (array_position("header", name) - 1).cast("int"))
    return null_if_in(value, null_tokens) if null_tokens else value


def cast_cells(
    records: DataFrame,
    schema: Schema,
    null_tokens: Sequence[str] = ("",),
    keep: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Select ``source_file``, the ``keep`` columns and the schema's columns by header name.

    A cell that cannot be parsed as its type becomes null. Extraction and parsing are separate
    projections, which keeps the generated code small enough for the JVM to compile.
    """
    fields = as_schema(schema)
    raw_df = records.select(
        col("file_path").alias("source_file"),
        *cols(keep),
        *[get_cell(field.name, ()).alias(field.name) for field in fields],
    )
    if null_tokens:
        raw_df = raw_df.withColumns(
            {name: null_if_in(name, null_tokens) for name in fields.names}
        )
    return raw_df.withColumns(
        {field.name: parse_as(field.name, field.dataType) for field in fields}
    )


def is_record() -> Column:
    """Check whether a row is a data record rather than the file's metadata row."""
    return col("record_no") > 0


def is_well_formed_record() -> Column:
    """Check whether a row is a data record with no more fields than its header."""
    return is_record() & (size("fields") <= size("header"))


@dataclass(frozen=True)
class FileContents:
    """Files parsed into ``rows``.

    Every file has one metadata row with ``record_no`` 0, even if it is unreadable, plus one row per
    record. Each row has ``file_path``, ``problem``, ``header`` and ``fields`` columns.
    """

    rows: DataFrame

    def records(self) -> DataFrame:
        """Return well-formed records, including short ones that :func:`get_cell` pads with nulls."""
        return self.rows.filter(is_well_formed_record())

    def surplus_records(self) -> DataFrame:
        """Return the records that have more fields than their header."""
        return self.rows.filter(is_record() & ~is_well_formed_record())

    def skipped_files(self) -> DataFrame:
        """Return the ``file_path`` and ``problem`` of each file that could not be read."""
        return self.rows.filter(col("problem").isNotNull()).select(
            "file_path", "problem"
        )

    def checkpointed(self) -> "FileContents":
        """Checkpoint the rows, so a job that reads them repeatedly parses the files only once."""
        return FileContents(checkpoint(self.rows))

    def stacked(self) -> DataFrame:
        """Return the records with their ``source_file`` and a string column for every header name.

        Cells are first extracted into one array, to keep the plan small with thousands of columns.
        """
        headers = self.rows.filter(isnull("problem")).select("header").distinct()
        names = sorted(
            name for (name,) in headers.select(explode("header")).distinct().collect()
        )
        names_array = from_json(lit(json.dumps(names)), "array<string>")
        records = compute_once(
            self.records(), "cells", transform(names_array, lambda n: get_cell(n))
        )
        wide_df = records.selectExpr(
            "file_path", *[f"cells[{i}]" for i in range(len(names))]
        )
        return wide_df.toDF(*distinct_names(["source_file", *names]))
