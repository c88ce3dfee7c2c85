"""Lossless CSV, JSON and Parquet exports that can be verified by reading them back."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_distinct, struct
from pyspark.sql.types import LongType, StructField, StructType

from millrace import storage
from millrace.functions.columns import Names, as_list, cols
from millrace.operators.frames import Schema, create_small_df

_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# RFC 4180 quoting. An explicit line separator preserves carriage returns inside values.
_CSV = {"header": True, "escape": '"', "lineSep": "\n", **_TIME_FORMATS}

WRITE_OPTIONS = {
    "csv": {
        **_CSV,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {**_TIME_FORMATS, "ignoreNullFields": False},
}
# Null is written as an empty field and an empty string as "". The reader distinguishes them only if
# nullValue is non-empty, so it is set to Unicode noncharacters, which are never written.
READ_OPTIONS = {
    "csv": {
        **_CSV,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": chr(0xFDD0) * 8,
    },
    "json": _TIME_FORMATS,
}


class ExportError(RuntimeError):
    """Raised when an export fails verification."""


@dataclass(frozen=True)
class ExportResult:
    """An exported directory of part files, with the schema and number of ``rows`` written."""

    spark: SparkSession
    path: str
    file_format: str
    schema: StructType
    rows: int

    def read(self) -> DataFrame:
        """Read the export back with its schema; a malformed record fails the read."""
        return read_export(self.spark, self.path, self.file_format, self.schema)

    def verify(self, required: Names = (), unique: Names = ()) -> DataFrame:
        """Read back, validate and return the export, or raise :class:`ExportError`.

        It must exist, parse, be non-empty, match the written row count, contain the ``required``
        columns and have no duplicates on the key formed by the ``unique`` columns.
        """
        if not storage.exists(self.spark, self.path):
            raise ExportError(f"{self.path} is missing")
        df = self.read()
        distinct_expr = (
            count_distinct(struct(*cols(unique))) if as_list(unique) else count("*")
        )
        try:
            # Counting every column forces the reader to parse every value.
            row_count, distinct_count, *_ = df.agg(
                count("*"), distinct_expr, *map(count, cols(df.columns))
            ).first()
        except (PySparkException, Py4JJavaError) as error:
            raise ExportError(f"{self.path} is not valid {self.file_format}") from error
        if row_count == 0:
            raise ExportError(f"{self.path} is empty")
        if row_count != self.rows:
            raise ExportError(
                f"{self.path} has {row_count} rows, but {self.rows} were written"
            )
        if not self._has_columns(as_list(required)):
            raise ExportError(
                f"{self.path} lacks some of the columns {as_list(required)}"
            )
        if distinct_count != row_count:
            raise ExportError(
                f"{self.path} repeats {as_list(unique)} in {row_count - distinct_count} rows"
            )
        return df

    def _has_columns(self, columns: list[str]) -> bool:
        # Reading a CSV export already validates each file's header against the schema.
        infer_schema = columns and self.file_format == "json"
        actual_schema = (
            self.spark.read.json(self.path).schema if infer_schema else self.schema
        )
        return set(columns) <= set(actual_schema.names)


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: Schema
) -> DataFrame:
    """Read an export directory written by this run or an earlier one."""
    options = READ_OPTIONS.get(file_format, {})
    return spark.read.load(path, file_format, schema, mode="FAILFAST", **options)


def dated_folder(folder: str, run_date: dt.date | None) -> str:
    """Return the export path for a run date."""
    return f"{folder}/run_date={run_date:%Y-%m-%d}" if run_date else folder


def export_csv(
    df: DataFrame, folder: str, run_date: dt.date | None = None
) -> ExportResult:
    """Write UTF-8 CSV with a header; see :func:`export` for the output path."""
    return export(df, folder, "csv", run_date)


def export_json(
    df: DataFrame, folder: str, run_date: dt.date | None = None
) -> ExportResult:
    """Write JSON Lines, including null fields; see :func:`export` for the output path."""
    return export(df, folder, "json", run_date)


def export_parquet(
    df: DataFrame, folder: str, run_date: dt.date | None = None
) -> ExportResult:
    """Write Parquet for downstream jobs; see :func:`export` for the output path."""
    return export(df, folder, "parquet", run_date)


def export_lines(
    df: DataFrame, folder: str, run_date: dt.date | None = None
) -> ExportResult:
    """Write a single string column verbatim, one line per row; see :func:`export` for the path."""
    return export(df, folder, "text", run_date)


def export_counts(
    spark: SparkSession,
    counts: Mapping[str, int],
    folder: str,
    run_date: dt.date | None = None,
) -> ExportResult:
    """Write a run's named counts as one JSON object; see :func:`export` for the output path."""
    schema = StructType([StructField(name, LongType()) for name in counts])
    return export_json(
        create_small_df(spark, [list(counts.values())], schema), folder, run_date
    )


def export(
    df: DataFrame, folder: str, file_format: str, run_date: dt.date | None = None
) -> ExportResult:
    """Write a DataFrame and count its rows in the same pass.

    With a run date, output goes to ``folder/run_date=...``, and a rerun overwrites only that date.
    Without one, it goes to ``folder`` itself, which must not exist yet.
    """
    path = dated_folder(folder, run_date)
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write
    writer.options(**WRITE_OPTIONS.get(file_format, {})).save(
        path, format=file_format, mode="overwrite" if run_date else "errorifexists"
    )
    return ExportResult(
        df.sparkSession, path, file_format, df.schema, observation.get["rows"]
    )
