"""Incrementally update tables from the stream of order change records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from millrace.functions.dates import to_calendar_date, month_label
from millrace.functions.numbers import sum_money
from millrace.operators.filters import filter_to_range_of
from millrace.operators.joins import having_key
from millrace.operators.merge import compact_versions
from millrace.plans.rules import order_checks
from millrace.plans.tables import DEDUP_KEYS, SCHEMAS
from millrace.session import run_concurrently
from millrace.sinks.change_log import ChangeLog
from millrace.sinks.store import Load, LoadStore
from millrace.storage import checkpoint
from millrace.streaming.batches import (
    FILES_PER_BATCH,
    process_available_batches,
    deduplicate_against_stored,
    read_parquet_stream,
)

# Columns that retain the values from an order's earliest record.
ORIGINAL_COLUMNS = ("customer_id", "created_at")
ACCEPTED = "accepted"


def stream_orders_upsert(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert a stream of order updates into a table with one row per order, and return the table.

    A late-arriving record never overwrites a newer one. Each micro-batch merges and writes only
    the orders it contains.
    """
    table = ChangeLog(
        LoadStore(spark, f"{output_dir}/current_orders"), "orders", "order_id"
    )
    source = read_parquet_stream(
        spark, inbox, SCHEMAS["shop_orders"], files_per_batch
    ).drop("visible_at")
    updates = source.withColumn("first_updated_at", col("updated_at"))

    def upsert_batch(batch: DataFrame, load: Load) -> None:
        if load.number:
            stored_in_range = filter_to_range_of(
                table.read(updates.schema), batch, "order_id"
            )
            batch = batch.union(having_key(stored_in_range, batch, "order_id"))
        orders = compact_versions(
            batch, "order_id", "updated_at", ORIGINAL_COLUMNS, "first_updated_at"
        )
        table.write(load, orders)

    process_available_batches(updates, table.store, upsert_batch)
    return table.read(updates.schema).select(source.columns)


def stream_order_quarantine(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate order records and append each to the clean table or the dated quarantine table.

    Returns row counts and total amounts across both tables by arrival date and validation outcome.
    """
    store = LoadStore(spark, f"{output_dir}/judged_orders")
    source = read_parquet_stream(spark, inbox, SCHEMAS["shop_orders"], files_per_batch)
    validated = source.withColumns(
        {
            "outcome": _validation_outcome(),
            "run_date": to_calendar_date("visible_at"),
            "run_month": month_label("visible_at"),
        }
    )
    is_accepted = col("outcome") == ACCEPTED

    def read_stored_records() -> DataFrame:
        clean = store.read_all("clean", validated.drop("outcome").schema)
        quarantine = store.read_all("quarantine", validated.schema)
        return quarantine.unionByName(clean.withColumn("outcome", lit(ACCEPTED)))

    def route_batch(batch: DataFrame, load: Load) -> None:
        dedup_keys = DEDUP_KEYS["shop_orders"]
        new_rows = checkpoint(
            deduplicate_against_stored(
                batch, read_stored_records(), dedup_keys, "run_date", "run_month"
            )
        )
        run_concurrently(
            spark,
            lambda: load.write(
                "clean", new_rows.filter(is_accepted).drop("outcome"), "run_month"
            ),
            lambda: load.write(
                "quarantine", new_rows.filter(~is_accepted), "run_month"
            ),
        )

    process_available_batches(validated, store, route_batch)
    grouped = read_stored_records().groupBy("run_date", "outcome")
    return grouped.agg(
        count("*").alias("row_count"), sum_money("total_amount").alias("amount_sum")
    )


def _validation_outcome() -> Column:
    checks = order_checks()
    return (
        when(~checks["valid_amount"], "bad_amount")
        .when(~checks["valid_status"], "bad_status")
        .otherwise(ACCEPTED)
    )
