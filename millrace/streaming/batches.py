"""Write a stream to a store, with one atomic load per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions.columns import Names, any_of, as_list, col, cols
from millrace.operators.frames import Schema
from millrace.sinks.store import Load, LoadStore
from millrace.sources.listing import MAX_FILE_AGE

FILES_PER_BATCH = 100_000

_CHECKPOINT_DIR = "_progress"


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: Schema, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, regardless of modification time."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(schema).parquet(input_dir)


def process_available_batches(
    stream: DataFrame, store: LoadStore, batch_fn: Callable[[DataFrame, Load], object]
) -> None:
    """Call ``batch_fn`` on each micro-batch available since the last run, then stop.

    Spark replays interrupted batches. Loads are named by query and batch ID to make this
    idempotent: a committed load is skipped and an uncommitted one is rerun from scratch.
    """

    def load_batch_once(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_name = f"{query_id}-{batch_id}"
        if not store.find(load_name):
            with store.new_load(load_name) as load:
                batch_fn(batch, load)

    writer = stream.writeStream.foreachBatch(load_batch_once).trigger(availableNow=True)
    writer.start(
        checkpointLocation=f"{store.root}/{_CHECKPOINT_DIR}"
    ).awaitTermination()


def has_stream_started(store: LoadStore) -> bool:
    """Return whether the store already has a streaming checkpoint."""
    return storage.exists(store.spark, f"{store.root}/{_CHECKPOINT_DIR}")


def deduplicate_against_stored(
    batch: DataFrame, stored: DataFrame, keys: Names, date_col: str, month_col: str
) -> DataFrame:
    """Return the distinct batch rows whose key is not stored yet.

    Duplicates share the same ``date_col`` value, so the lookup is pruned to the batch's date range
    within each ``month_col`` partition.
    """
    date_ranges = (
        batch.groupBy(col(month_col))
        .agg(F.min(col(date_col)), F.max(col(date_col)))
        .collect()
    )
    stored_in_range = stored.filter(
        any_of(
            (col(month_col) == month) & col(date_col).between(start, end)
            for month, start, end in date_ranges
        )
    )
    # Force a sort-merge join: stored keys compress so well that Spark would broadcast millions.
    existing_keys = stored_in_range.select(*cols(keys)).hint("merge")
    return (
        batch.distinct()
        .join(existing_keys, as_list(keys), "left_anti")
        .select(*cols(batch.columns))
    )
