"""Decompress files and extract ZIP archives, so that any file reader can parse their contents."""

import bz2
import gzip
import io
import lzma
import zipfile
import zlib
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from millrace.operators.frames import compute_once
from millrace.sources.files import file_extension, apply_arrow_udf, record_read_error

# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported input.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)

_CODECS = {"gz": gzip.decompress, "bz2": bz2.decompress}


def decompress(files: DataFrame) -> DataFrame:
    """Decompress the bytes of ``.gz`` and ``.bz2`` files; other files bypass the Python UDF."""
    content = col("file_bytes")
    is_compressed = file_extension().isin(*_CODECS)
    request = struct(file_extension().alias("codec"), content.alias("content"))
    decompressed = apply_arrow_udf(
        _decompress, "binary", when(content.isNotNull(), request)
    )
    decompressed_df = compute_once(files.filter(is_compressed), "_plain", decompressed)
    return (
        record_read_error(
            decompressed_df, when(content.isNotNull() & isnull("_plain"), "damaged")
        )
        .withColumn("file_bytes", col("_plain"))
        .drop("_plain")
        .unionByName(files.filter(~is_compressed), allowMissingColumns=True)
    )


def unzip(
    files: DataFrame, member: str | None = None, *, or_first: bool = True
) -> DataFrame:
    """Replace each archive's bytes with those of one member, and add its ``member_name``.

    If ``member`` is not found and ``or_first`` is set, fall back to the archive's first file.
    """
    extracted = apply_arrow_udf(
        partial(_extract_member, member=member, or_first=or_first),
        "struct<name:string,content:binary,problem:string>",
        "file_bytes",
    )
    member_struct = col("_member")
    return (
        record_read_error(
            compute_once(files, "_member", extracted), member_struct["problem"]
        )
        .withColumns(
            {
                "member_name": member_struct["name"],
                "file_bytes": member_struct["content"],
            }
        )
        .drop("_member")
    )


def _decompress(request: dict) -> bytes | None:
    try:
        return _CODECS[request["codec"]](request["content"])
    except CORRUPT_ARCHIVE_ERRORS:
        return None


def _extract_member(content: bytes, member: str | None, or_first: bool) -> dict:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            names = [
                entry.filename for entry in archive.infolist() if not entry.is_dir()
            ]
            if member not in names:
                if not (names and or_first):
                    return {"problem": "no_member"}
                member = names[0]
            return {"name": member, "content": archive.read(member)}
    except CORRUPT_ARCHIVE_ERRORS:
        return {"problem": "damaged"}
