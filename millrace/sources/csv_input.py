"""Read CSV files of any size that share one layout, using Spark's built-in CSV reader."""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    monotonically_increasing_id,
    size,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.columns import col, holds
from millrace.functions.parsing import parse_date, parse_whole_number
from millrace.functions.text import null_if_in, strip
from millrace.operators.frames import MissingColumnsError, Schema, as_schema
from millrace.operators.ordering import with_row_number
from millrace.sinks.exports import READ_OPTIONS
from millrace.sources.delimited import split_fields
from millrace.sources.files import recode

# Encodings that Spark decodes natively, keyed by Python codec name.
_NATIVE_ENCODINGS = {
    "utf-8": "UTF-8",
    "utf-8-sig": "UTF-8",
    "ascii": "US-ASCII",
    "iso8859-1": "ISO-8859-1",
    "utf-16": "UTF-16",
    "utf-16-le": "UTF-16LE",
    "utf-16-be": "UTF-16BE",
}


@dataclass(frozen=True)
class CsvInput:
    """Location and format options of a CSV input.

    ``path`` is a file, directory or glob; gzip and bzip2 are detected by extension. ``skip_rows``
    records are skipped at the start of each file, before its header. Unquoted empty fields and
    ``null_tokens`` are read as null. If no value contains a line break, disable ``multiline``
    so that Spark can split a large file across tasks.
    """

    path: str
    delimiter: str = ","
    encoding: str = "utf-8"
    header: bool = True
    skip_rows: int = 0
    null_tokens: Sequence[str] = ()
    multiline: bool = True


class CsvReadResult(NamedTuple):
    """The typed ``rows``, plus the ``source_file`` and ``raw`` text of each rejected record."""

    rows: DataFrame
    rejected: DataFrame


def read_csv(
    spark: SparkSession,
    source: CsvInput,
    schema: Schema | None = None,
    *,
    position: str | None = None,
    allow_missing: bool = False,
) -> CsvReadResult:
    """Read the schema's columns by header name, or all columns as strings if there is no schema.

    Records with extra fields are rejected and short records are padded. Values that cannot be cast
    become null. If the files lack the ``position`` column, it is filled with row numbers in
    file-name order. Other missing columns raise an error, or are omitted with ``allow_missing``.
    A missing input always raises an error.
    """
    target_schema = as_schema(schema) if schema is not None else None
    if source.header:
        names = _read_header(spark, source)
    elif target_schema is None:
        raise ValueError("a CSV input without a header needs a schema")
    else:
        names = [name for name in target_schema.names if name != position]
    target_schema = target_schema or StructType(
        [StructField(name, StringType()) for name in names]
    )
    missing = [name for name in target_schema.names if name not in (*names, position)]
    if missing and not allow_missing:
        raise MissingColumnsError(f"{source.path} lacks the columns {missing}")

    records = _scan(spark, source, names)
    # Spark disallows querying only the corrupt record column, so reference the first field too.
    raw = _decode_text(coalesce("_raw", "_c0"), source)
    field_count = size(split_fields(raw, lit(source.delimiter)))
    is_rejected = holds(F.col("_raw").isNotNull() & (field_count > len(names)))
    rows = records.filter(~is_rejected)
    if position and position not in names:
        rows = with_row_number(rows, ["_file", "_block", "_record"], position)

    def parse_field(field: StructField) -> Column:
        if field.name not in names:
            return col(field.name)
        text = _decode_text(F.col(f"_c{names.index(field.name)}"), source)
        text = null_if_in(text, source.null_tokens) if source.null_tokens else text
        return _cast_text(text, field.dataType).alias(field.name)

    return CsvReadResult(
        rows.select(
            *[
                parse_field(field)
                for field in target_schema
                if field.name not in missing
            ]
        ),
        records.filter(is_rejected).select(
            F.col("_file").alias("source_file"), raw.alias("raw")
        ),
    )


def _reader_options(source: CsvInput) -> dict:
    return {
        "sep": source.delimiter,
        "encoding": _native_encoding(source) or "ISO-8859-1",
        "multiLine": source.multiline or source.skip_rows > 0,
        "escape": '"',
        "nullValue": READ_OPTIONS["csv"]["nullValue"],
        "columnPruning": False,
        "columnNameOfCorruptRecord": "_raw",
    }


def _text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in [*names, "_raw"]])


def _read_header(spark: SparkSession, source: CsvInput) -> list[str]:
    """Read the header of the first file."""
    df = spark.read.options(**_reader_options(source)).csv(
        source.path, _text_schema(["_c0"])
    )
    raw = _decode_text(coalesce(_trimmed_raw(), F.col("_c0")), source)
    lines = df.select(split_fields(raw, lit(source.delimiter))).take(
        source.skip_rows + 1
    )
    if len(lines) <= source.skip_rows:
        raise MissingColumnsError(f"{source.path} has no header")
    return lines[-1][0]


def _scan(spark: SparkSession, source: CsvInput, names: list[str]) -> DataFrame:
    """Read fields as strings ``_c0``, ``_c1``..., keeping raw text on a field count mismatch."""
    validate_header = source.header and not source.skip_rows
    if not _native_encoding(source):
        names = [name.encode(source.encoding).decode("latin-1") for name in names]
    raw_df = spark.read.options(**_reader_options(source)).csv(
        source.path,
        _text_schema(names),
        header=validate_header,
        enforceSchema=not validate_header,
    )
    records = raw_df.select(
        *[col(name).alias(f"_c{index}") for index, name in enumerate(names)],
        _trimmed_raw().alias("_raw"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        monotonically_increasing_id().alias("_record"),
    )
    if not source.skip_rows:
        return records
    start_ids = records.groupBy("_file").agg(F.min("_record").alias("_start"))
    skip_count = source.skip_rows + source.header
    return records.join(start_ids, "_file").filter(
        F.col("_record") - F.col("_start") >= skip_count
    )


def _trimmed_raw() -> Column:
    return btrim("_raw", lit("\r\n"))


def _native_encoding(source: CsvInput) -> str | None:
    return _NATIVE_ENCODINGS.get(codecs.lookup(source.encoding).name)


def _decode_text(text: Column, source: CsvInput) -> Column:
    return text if _native_encoding(source) else recode(text, source.encoding)


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return parse_whole_number(strip(text), data_type.simpleString())
    if isinstance(data_type, DateType):
        return parse_date(strip(text))
    return strip(text).try_cast(data_type)
