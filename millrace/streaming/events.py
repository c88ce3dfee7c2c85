"""Incrementally aggregate daily counts from the web event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit

from millrace.functions.dates import to_calendar_date, month_label
from millrace.functions.numbers import nan_to_null, total
from millrace.plans.tables import SCHEMAS
from millrace.sinks.store import Load, LoadStore
from millrace.streaming.batches import (
    FILES_PER_BATCH,
    process_available_batches,
    deduplicate_against_stored,
    read_parquet_stream,
)

COUNTS_SCHEMA = (
    "event_day date, event_type string, event_count bigint, total_amount double"
)


def stream_daily_event_counts(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update and return the count and total amount of deduplicated events by day and type."""
    store = LoadStore(spark, f"{output_dir}/event_counts")
    events = read_parquet_stream(spark, inbox, SCHEMAS["web_events"], files_per_batch)
    dated_events = events.filter(isnotnull("event_timestamp")).select(
        *["event_id", "event_type", nan_to_null("amount").alias("amount")],
        to_calendar_date("event_timestamp").alias("event_day"),
        month_label("event_timestamp").alias("event_month"),
    )

    def update_counts(batch: DataFrame, load: Load) -> None:
        stored_events = store.read_all("counted", dated_events.schema)
        new_events = deduplicate_against_stored(
            batch, stored_events, "event_id", "event_day", "event_month"
        )
        load.write("counted", new_events, "event_month")
        increments = store.read("counted", [load], dated_events.schema).select(
            "event_day", "event_type", lit(1), "amount"
        )
        combined = store.read_latest("counts", COUNTS_SCHEMA).union(increments)
        counts = combined.groupBy("event_day", "event_type").agg(
            F.sum("event_count").alias("event_count"),
            total("total_amount").alias("total_amount"),
        )
        load.write("counts", counts)

    process_available_batches(dated_events, store, update_counts)
    return store.read_latest("counts", COUNTS_SCHEMA)
