"""Read many delimited files that vary in header and delimiter and may be malformed.

Spark's CSV reader applies one header to all files by position and silently replaces invalid bytes.
This module parses each file with its own header, using built-in string functions in the task that
scans it. Quoting follows RFC 4180 and blank lines are ignored. For large files that share one
header, use :mod:`millrace.sources.csv_input`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    split,
    transform,
    when,
)

from millrace.functions.columns import make_struct
from millrace.operators.frames import compute_once
from millrace.sources.contents import FileContents
from millrace.sources.files import record_read_error, with_text

# Candidates for delimiter detection, in order of preference.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}

# SEP is a placeholder for the delimiter. A quote opens a quoted value only at the start of a field.
_FIELD = r'(?:"(?:[^"]++|"")*+"?)?+[^SEP\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:SEP{_FIELD})*+"


def read_delimited(
    files: DataFrame,
    delimiter: str | Column = ",",
    *,
    allow_repeated_names: bool = False,
) -> FileContents:
    """Parse UTF-8 files, or files already decoded to ``text``, into records.

    Each record includes its ``raw`` text. Files without a header are skipped, as are files with
    duplicate column names unless ``allow_repeated_names`` is set. The delimiter may be a column
    of ``files``.
    """
    if "text" not in files.columns:
        files = with_text(files)
    delimiter = lit(delimiter)
    first_record = regexp_substr("text", _build_pattern(_RECORD, delimiter))
    with_header = compute_once(files, "header", split_fields(first_record, delimiter))
    error = when(col("header").isNull(), "empty")
    if not allow_repeated_names:
        error = error.when(size(repeated_names()) > 0, "repeated_header")
    raw_records = when(col("problem").isNull(), split_records(col("text"), delimiter))
    rows = record_read_error(with_header, error).select(
        "*", posexplode(coalesce(raw_records, array(lit("")))).alias("record_no", "raw")
    )
    return FileContents(
        compute_once(rows.drop("text"), "fields", split_fields(col("raw"), delimiter))
    )


def split_records(text: Column, delimiter: Column) -> Column:
    """Split text on unquoted line breaks, skipping blank lines."""
    return regexp_extract_all(text, _build_pattern(_RECORD, delimiter), 0)


def split_fields(raw: Column, delimiter: Column) -> Column:
    """Split a record on unquoted delimiters and unquote its fields."""

    def unquote(field: Column) -> Column:
        unquoted = regexp_replace(field, r'\A"|"("?)', "$1")
        return when(field.startswith('"'), unquoted).otherwise(field)

    field_pattern = _build_pattern(f"SEP({_FIELD})", delimiter)
    quoted_fields = regexp_extract_all(concat(delimiter, raw), field_pattern, 1)
    plain_fields = split(raw, _build_pattern("SEP", delimiter))
    return when(raw.contains('"'), transform(quoted_fields, unquote)).otherwise(
        plain_fields
    )


def repeated_names() -> Column:
    """Return the duplicate column names in a file's header."""
    header = col("header")
    duplicates = F.filter(
        header, lambda name, index: array_position(header, name) <= index
    )
    return array_distinct(duplicates)


def detect_delimiter(
    files: DataFrame, candidates: Mapping[str, str] = DELIMITERS, sample_size: int = 5
) -> DataFrame:
    """Detect each decoded file's delimiter and add ``delimiter`` and ``delimiter_name``.

    A candidate must split each of the first ``sample_size`` records into the same number of fields,
    at least two. The one with the most fields is chosen, with ties broken by candidate order.
    Files with no matching candidate are flagged as ``no_delimiter``.
    """

    def score_candidate(rank: int, name: str, separator: str) -> Column:
        delimiter = lit(separator)
        sample_pattern = _build_pattern(
            rf"(?:{_RECORD}[\r\n]*+){{1,{sample_size}}}", delimiter
        )
        sample = regexp_substr("text", sample_pattern)
        field_counts = array_distinct(
            transform(
                split_records(sample, delimiter),
                lambda raw: size(split_fields(raw, delimiter)),
            )
        )
        return make_struct(
            widths=field_counts, rank=-rank, name=name, separator=separator
        )

    scores = [
        score_candidate(rank, *item) for rank, item in enumerate(candidates.items())
    ]
    valid_scores = F.filter(
        array(*scores), lambda s: (size(s["widths"]) == 1) & (get(s["widths"], 0) > 1)
    )
    best = col("_best")
    scored_df = compute_once(files, "_best", array_max(valid_scores))
    return (
        record_read_error(scored_df, when(best.isNull(), "no_delimiter"))
        .withColumns({"delimiter": best["separator"], "delimiter_name": best["name"]})
        .drop("_best")
    )


def _build_pattern(template: str, delimiter: Column) -> Column:
    escaped = regexp_replace(delimiter, r"([^\p{Alnum}])", r"\\$1")
    return replace(lit(template), lit("SEP"), escaped)
