"""List, track and read a folder's files on executors, without collecting paths on the driver.

Spark's built-in file sources collect every file's status each time they list a folder, and a stream
does so several times per run. Here a listing is an ordinary DataFrame with the ``folder`` and each
file's relative ``file_path``, ``modified_at`` and ``length``.
"""

import datetime as dt
import math
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.pandas.types import to_arrow_schema

from millrace import storage
from millrace.operators.frames import as_schema, create_empty_df, create_small_df

LISTING_SCHEMA = (
    "folder string, file_path string, modified_at timestamp_ntz, length bigint"
)
# Streams ignore files older than this; Spark's default of one week would drop late-arriving files.
MAX_FILE_AGE = "36500d"

# Names that Spark's file sources ignore: marker files and in-progress transfers.
_HIDDEN_FILE_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_NAMES_AT_ONCE = 10_000
_BYTES_AT_ONCE = 8 << 20


def tasks_can_list(spark: SparkSession, folder: str) -> bool:
    """Check if tasks can access a folder via Arrow, which has fewer file systems than Spark."""
    root = storage.qualify_path(spark, folder)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_directory = False
        with suppress(OSError, pa.ArrowException):
            arrow_fs, base = _resolve_filesystem(root)
            is_directory = arrow_fs.get_file_info(base).type == fs.FileType.Directory
        return (batch for batch in batches if is_directory)

    return not spark.range(1, numPartitions=1).mapInArrow(probe, "id bigint").isEmpty()


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files under a folder breadth-first, distributing each level's folders across tasks."""
    root = storage.qualify_path(spark, folder)
    schema = to_arrow_schema(as_schema(LISTING_SCHEMA))

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base = _resolve_filesystem(root)
        prefixes = (
            prefix for batch in batches for prefix in batch["file_path"].to_pylist()
        )
        rows = (
            (root, *entry)
            for prefix in prefixes
            for entry in _list_entries(arrow_fs, base, prefix)
        )
        while chunk := list(islice(rows, _NAMES_AT_ONCE)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    files = create_empty_df(spark, LISTING_SCHEMA)
    folders = create_small_df(spark, [("",)], "file_path string")
    folder_count = 1
    while folder_count:
        repartitioned = folders.repartition(min(folder_count, _num_tasks(spark)))
        entries = storage.materialize(
            repartitioned.mapInArrow(list_children, LISTING_SCHEMA)
        )
        files = files.union(entries.where(isnotnull("length")))
        folders = entries.where(isnull("length")).select("file_path")
        folder_count = folders.count()
    return files


def with_bytes(listed: DataFrame) -> DataFrame:
    """Read the listed files into ``file_bytes``, which is null if a file no longer exists."""

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folders, paths = batch["folder"].to_pylist(), batch["file_path"].to_pylist()
            filesystems = {
                folder: _resolve_filesystem(folder) for folder in set(folders)
            }
            contents, size = [], 0
            for end, (folder, path) in enumerate(zip(folders, paths), 1):
                contents.append(_content(*filesystems[folder], path))
                size += len(contents[-1] or b"")
                if (
                    end == len(batch)
                    or size + batch["length"][end].as_py() > _BYTES_AT_ONCE
                ):
                    chunk = batch[end - len(contents) : end]
                    yield chunk.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, size = [], 0

    repartitioned = listed.repartition(_num_tasks(listed.sparkSession))
    return repartitioned.mapInArrow(read_files, f"{LISTING_SCHEMA}, file_bytes binary")


class SeenFilesLog:
    """Log of the files a stream has seen, stored as one Parquet manifest per micro-batch.

    Each file is in exactly one manifest, and each manifest is written atomically, so files that an
    interrupted run did not log are picked up by the next run. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        if not storage.exists(spark, root):
            storage.create_marker(spark, f"{root}/_LEDGER")

    def note(self, listed: DataFrame, files_per_batch: int) -> None:
        """Append the listed files that are not yet in the log."""
        # A concurrent writer would pick the same version and fail instead of logging duplicates.
        version = len(storage.list_dir(self.spark, self.root))
        # Force a sort-merge join: paths compress so well that Spark would broadcast millions.
        new_files = listed.join(
            self.read().hint("merge"), ["folder", "file_path"], "left_anti"
        )
        if file_count := new_files.count():
            manifests = new_files.repartition(math.ceil(file_count / files_per_batch))
            writer = manifests.write.option("maxRecordsPerFile", files_per_batch)
            writer.parquet(f"{self.root}/{version:09d}")

    def read(self) -> DataFrame:
        """Return all logged files, with their metadata from when they were first seen."""
        return self.spark.read.schema(LISTING_SCHEMA).parquet(
            self.root, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Stream the logged files, one manifest per micro-batch."""
        # Manifest file names are unique, so the stream still recognises them if the log is moved.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=1, maxFileAge=MAX_FILE_AGE, fileNameOnly=True
        )
        return reader.schema(LISTING_SCHEMA).parquet(
            self.root, recursiveFileLookup=True
        )


def _num_tasks(spark: SparkSession) -> int:
    return 2 * spark.sparkContext.defaultParallelism


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(root, safe="/:@"))


def _list_entries(arrow_fs: fs.FileSystem, base: str, prefix: str) -> Iterator[tuple]:
    """Yield each entry's path, modification time and length; subfolders have only a path."""
    selector = fs.FileSelector(
        f"{base}/{prefix}".rstrip("/"), allow_not_found=bool(prefix)
    )
    for entry in arrow_fs.get_file_info(selector):
        # Skip names that are not valid UTF-8, as Spark does.
        with suppress(UnicodeDecodeError):
            if _HIDDEN_FILE_PATTERN.fullmatch(entry.base_name):
                continue
            if entry.type == fs.FileType.Directory:
                yield f"{prefix}{entry.base_name}/", None, None
            elif entry.is_file:
                since_epoch = dt.timedelta(milliseconds=entry.mtime_ns // 10**6)
                yield prefix + entry.base_name, dt.datetime(
                    1970, 1, 1
                ) + since_epoch, entry.size


def _content(arrow_fs: fs.FileSystem, base: str, path: str) -> bytes | None:
    try:
        with arrow_fs.open_input_file(f"{base}/{path}") as file:
            return file.read()
    except FileNotFoundError:
        return None
