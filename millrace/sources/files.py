"""Load input files as a DataFrame of ``file_path``, ``modified_at`` and ``file_bytes``.

All file readers accept this DataFrame, whether it comes from a folder, a stream or a Parquet
archive of small files. Unreadable files are flagged in ``problem`` and never block the others.
"""

import codecs
import datetime as dt
import re
from collections.abc import Callable
from typing import Any
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    coalesce,
    convert_timezone,
    desc,
    greatest,
    is_valid_utf8,
    isnull,
    length,
    lit,
    octet_length,
    regexp_extract,
    replace,
    substr,
    substring,
    substring_index,
    translate,
    unix_millis,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace import storage
from millrace.functions.columns import ColumnOrName, Names, col
from millrace.functions.parsing import parse_mixed_date
from millrace.operators.filters import filter_time_range
from millrace.operators.frames import compute_once, create_small_df
from millrace.operators.ordering import top_rows
from millrace.sources.listing import MAX_FILE_AGE, SeenFilesLog, list_files, with_bytes

FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, file_bytes binary"
BYTE_ORDER_MARK = chr(0xFEFF)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files in a folder, including empty ones, with paths relative to it.

    A file too large for a single binary value has null bytes, as does one whose transfer failed.
    """
    binary_files = _scan_binary_files(spark, folder)
    root = storage.qualify_path(spark, folder)
    return _to_files_schema(binary_files, root).union(
        _find_unscanned_files(binary_files, root)
    )


def list_empty_or_oversized_files(
    spark: SparkSession, folder: str, seen_log: SeenFilesLog | None = None
) -> DataFrame:
    """Return only the empty and oversized files, in the same format as :func:`read_folder`.

    If a stream's ``seen_log`` is given, it is used instead of listing the folder again.
    """
    root = storage.qualify_path(spark, folder)
    if seen_log is None:
        return _find_unscanned_files(_scan_binary_files(spark, folder), root)
    is_empty = F.col("length") == 0
    skipped = seen_log.read().where(
        (F.col("folder") == root) & (is_empty | ~_is_within_size_limit(spark))
    )
    content = when(is_empty, lit(b"")).alias("file_bytes")
    return skipped.select("file_path", "modified_at", content)


def list_file_versions(spark: SparkSession, path: str) -> DataFrame:
    """List the full path, size and modification time of matching files, without opening them."""
    return _scan_binary_files(spark, path).select(
        "path", "length", unix_millis("modificationTime").alias("modified")
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    pattern: str = "**",
    seen_log: SeenFilesLog | None = None,
) -> DataFrame:
    """Stream each file matching a glob pattern once, regardless of its age.

    Empty and oversized files are excluded; see :func:`list_empty_or_oversized_files`.
    With a ``seen_log``, executors list the folder once, during this call, and log the new files.
    Without one, Spark monitors the folder itself and keeps every file name in memory.
    """
    if seen_log is not None:
        seen_log.note(
            filter_by_glob(list_files(spark, folder), pattern), files_per_batch
        )
        loaded = with_bytes(
            _filter_within_size_limit(seen_log.stream()).where(F.col("length") > 0)
        )
        return loaded.select("file_path", "modified_at", "file_bytes")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    files = reader.load(
        folder, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return filter_by_glob(
        _to_files_schema(files, storage.qualify_path(spark, folder)), pattern
    )


def filter_by_glob(files: DataFrame, pattern: str) -> DataFrame:
    """Keep files whose path matches a glob pattern with ``*``, ``?``, ``{a,b}`` and ``**``.

    Only ``**`` matches across folders. The pattern's literal prefix is pushed down to the scan.
    """
    tokens = re.split(r"(\*\*|\*|\?|\{[^}]*\})", pattern)

    def to_regex(index: int, token: str) -> str:
        if index % 2 == 0:
            return re.escape(token)
        return (
            _GLOB_TO_REGEX.get(token)
            or f"(?:{'|'.join(map(re.escape, token[1:-1].split(',')))})"
        )

    regex = "".join(to_regex(index, token) for index, token in enumerate(tokens))
    path = F.col("file_path")
    return files.where(path.startswith(tokens[0]) & path.rlike(rf"(?s)\A{regex}\z"))


def select_latest_files(
    files: DataFrame, since: dt.datetime, limit: int, by: Names = ()
) -> DataFrame:
    """Return the latest files modified since a timestamp, overall or per group.

    Files are ranked on metadata alone, and bytes are fetched only for the selected files. The rank
    is returned in ``place``.
    """
    recent = filter_time_range(files, "modified_at", since)
    order = [desc("modified_at"), asc("file_path")]
    latest = top_rows(recent.drop("file_bytes"), order, limit, by)
    return recent.join(latest.select("file_path", "place"), "file_path")


def file_name(path: ColumnOrName = "file_path") -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(col(path), "/", -1)


def file_extension(path: ColumnOrName = "file_path") -> Column:
    """Return the part of a path after its last dot."""
    return substring_index(col(path), ".", -1)


def parse_file_name_date(
    pattern: str = "([0-9]{8})", path: ColumnOrName = "file_path"
) -> Column:
    """Parse the pattern's first capture group in the file name as YYYYMMDD; null if invalid."""
    return parse_mixed_date(regexp_extract(file_name(path), pattern, 1), ["yyyyMMdd"])


def build_manifest(files: DataFrame) -> DataFrame:
    """List each file's name, date, size and modification time.

    For CSV and TSV files, ``row_count`` is the number of lines after the header line.
    """
    content = F.col("file_bytes")
    # Latin-1 maps every byte to one character, so the actual encoding does not matter.
    text = F.decode(content, "ISO-8859-1")
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    lacks_final_newline = ~substring(content, -1, 1).isin(lit(b"\n"), lit(b""))
    line_count = (newline_count + lacks_final_newline.cast("int")).cast("bigint")
    is_delimited = content.isNotNull() & F.col("file_path").rlike(r"\.[ct]sv\z")
    return files.select(
        "file_path",
        file_name().alias("file_name"),
        parse_file_name_date().alias("file_date"),
        length(content).cast("bigint").alias("size_bytes"),
        "modified_at",
        when(is_delimited, greatest(line_count - 1, lit(0))).alias("row_count"),
    )


def record_read_error(files: DataFrame, error: Column) -> DataFrame:
    """Record a read error in ``problem``, unless an earlier step has already set one."""
    existing = [F.col("problem")] if "problem" in files.columns else []
    return files.withColumn("problem", coalesce(*existing, error))


def with_text(files: DataFrame, fallback_encoding: str | None = None) -> DataFrame:
    """Replace the bytes with decoded ``text``, stripping any BOM, and add ``file_encoding``.

    Files that are not valid UTF-8 are decoded with the single-byte ``fallback_encoding``, if given.
    """
    content = F.col("file_bytes")
    is_utf8 = is_valid_utf8(content.cast("string"))
    encoding = when(is_utf8, "utf-8").when(~is_utf8, lit(fallback_encoding))
    has_bom = substring(content, 1, 3) == lit(BYTE_ORDER_MARK.encode())
    without_bom = when(has_bom, substr(content, lit(4))).otherwise(content)
    text = when(F.col("file_encoding") == "utf-8", without_bom.cast("string"))
    if fallback_encoding:
        text = text.otherwise(
            recode(F.decode(content, "ISO-8859-1"), fallback_encoding)
        )
    error = when(content.isNull(), "missing").when(isnull("file_encoding"), "not_utf8")
    validated = record_read_error(compute_once(files, "file_encoding", encoding), error)
    return validated.withColumn("text", text).drop("file_bytes")


def recode(latin1_text: ColumnOrName, encoding: str) -> Column:
    """Re-decode text that was read as Latin-1, using its actual single-byte encoding.

    Spark supports only a few encodings natively; this handles others, such as Windows-1251.
    """
    high_bytes = bytes(range(128, 256))
    decoder = codecs.getincrementaldecoder(encoding)("replace")
    characters = [decoder.decode(bytes([byte])) for byte in high_bytes]
    if any(len(character) != 1 for character in characters):
        raise ValueError(f"{encoding} is not a single-byte encoding")
    return translate(
        col(latin1_text), high_bytes.decode("latin-1"), "".join(characters)
    )


def apply_arrow_udf(
    decoder: Callable[[Any], Any], result_type: str, column: ColumnOrName
) -> Column:
    """Apply a custom decoder to the non-null values of a column as an Arrow UDF."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def decode(values: pa.Array) -> pa.Array:
        decoded = [decoder(item.as_py()) if item.is_valid else None for item in values]
        return pa.array(decoded, arrow_type)

    return arrow_udf(decode, data_type)(col(column))


def _scan_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.load(path, format="binaryFile", recursiveFileLookup=True)


def _is_within_size_limit(spark: SparkSession) -> Column:
    return F.col("length") <= int(
        spark.conf.get("spark.sql.sources.binaryFile.maxLength")
    )


def _filter_within_size_limit(files: DataFrame) -> DataFrame:
    return files.where(_is_within_size_limit(files.sparkSession))


def _find_unscanned_files(files: DataFrame, root: str) -> DataFrame:
    """Return the files that appear in Spark's parallel file listing but not in the scan."""
    spark = files.sparkSession
    # Join the paths into one string to fetch them in a single JVM call instead of one per path.
    uris = (
        spark._jvm.scala.Predef.genericWrapArray(files._jdf.inputFiles())
        .mkString(" ")
        .split()
    )
    scanned = (
        _filter_within_size_limit(files)
        .select("_metadata.file_path")
        .toArrow()[0]
        .to_pylist()
    )
    unscanned = []
    for path in {unquote(uri.replace(":///", ":/")) for uri in uris} - set(
        map(unquote, scanned)
    ):
        size, modified_at = storage.get_size_and_mtime(spark, path)
        unscanned.append(
            (path[len(root) :].lstrip("/"), modified_at, None if size else b"")
        )
    return create_small_df(spark, unscanned, FILES_SCHEMA)


def _to_files_schema(binary_files: DataFrame, folder: str) -> DataFrame:
    # Path and modification time come from the listing, so filters on them prune files unopened.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    modified = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return _filter_within_size_limit(binary_files).select(
        substr(path, lit(len(folder.rstrip("/")) + 2)).alias("file_path"),
        convert_timezone(None, lit("UTC"), modified).alias("modified_at"),
        F.col("content").alias("file_bytes"),
    )
