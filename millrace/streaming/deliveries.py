"""Incrementally ingest courier delivery logs from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from millrace.plans.files.deliveries import (
    DELIVERY_SCHEMA,
    UNCOMPRESSED_LOGS_GLOB,
    parse_deliveries,
)
from millrace.session import run_concurrently
from millrace.sinks.store import Load, LoadStore
from millrace.sources.delimited import read_delimited
from millrace.sources.files import (
    parse_file_name_date,
    filter_by_glob,
    stream_folder,
    list_empty_or_oversized_files,
)
from millrace.sources.listing import SeenFilesLog, tasks_can_list
from millrace.storage import checkpoint, exists
from millrace.streaming.batches import (
    FILES_PER_BATCH,
    process_available_batches,
    has_stream_started,
)


def stream_delivery_files(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the records of each new log in the landing directory, and track skipped files.

    Returns the table's record count and source file count per file date and status.
    """
    store = LoadStore(spark, f"{output_dir}/delivery_logs")
    seen_files_log = _get_file_ledger(store, inbox)

    def append_batch(files: DataFrame, load: Load) -> None:
        # Read small files once and rebalance them into few partitions to limit output file count.
        contents = read_delimited(checkpoint(files.hint("rebalance")))
        run_concurrently(
            spark,
            lambda: load.write("deliveries", parse_deliveries(contents)),
            lambda: load.write("skipped_files", contents.skipped_files()),
        )

    process_available_batches(
        stream_folder(
            spark, inbox, files_per_batch, UNCOMPRESSED_LOGS_GLOB, seen_files_log
        ),
        store,
        append_batch,
    )
    reported_files = store.read_all("skipped_files", "file_path string")
    unread_files = filter_by_glob(
        list_empty_or_oversized_files(spark, inbox, seen_files_log),
        UNCOMPRESSED_LOGS_GLOB,
    )
    unreported_files = unread_files.join(reported_files, "file_path", "left_anti")
    if not unreported_files.isEmpty():
        with store.new_load() as load:
            append_batch(unreported_files, load)
    deliveries = store.read_all("deliveries", f"source_file string, {DELIVERY_SCHEMA}")
    file_date = parse_file_name_date(r"([0-9]{8})\.csv\z", "source_file").alias(
        "file_date"
    )
    return deliveries.groupBy(file_date, "status").agg(
        count("*").alias("record_count"),
        count_distinct("source_file").alias("file_count"),
    )


def _get_file_ledger(store: LoadStore, inbox: str) -> SeenFilesLog | None:
    """Return the seen-files log, or None if only Spark can list the inbox or already tracks it.

    The choice made on the first run is permanent, because Spark's file source log and the
    seen-files log do not share state.
    """
    spark = store.spark
    log_dir = f"{store.root}/seen_files"
    if exists(spark, log_dir) or (
        not has_stream_started(store) and tasks_can_list(spark, inbox)
    ):
        return SeenFilesLog(spark, log_dir)
    return None
