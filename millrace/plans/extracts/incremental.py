"""Incrementally extract orders and payments, using one stored watermark per source.

Each run reads its source as of the run time, so past runs can be backfilled. Run times that have
already been processed are skipped.
"""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, lit, octet_length

from millrace.functions import json_values as js
from millrace.operators.duplicates import get_latest_records, get_latest_records_where
from millrace.operators.filters import filter_time_range
from millrace.operators.joins import anti_join
from millrace.plans.tables import read_payloads, read_table
from millrace.sinks.exports import export_json, export_parquet
from millrace.sources.database import DatabaseTable
from millrace.sources.documents import collection_size, parse_json_objects
from millrace.sources.incremental import IncrementalExtract
from millrace.storage import checkpoint, resolve_output_dir

# Default run times to backfill.
RUN_TIMES = (
    dt.datetime(2024, 12, 31, 20),
    dt.datetime(2025, 3, 31, 20),
    dt.datetime(2025, 6, 30, 20),
)


def orders_watermark_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    source: DatabaseTable | None = None,
    run_times: Sequence[dt.datetime] = RUN_TIMES,
    output_dir: str | None = None,
) -> DataFrame:
    """For each run, append the non-cancelled orders created since the watermark.

    With a live ``source``, the watermark filter is pushed down to the database.
    """
    extract = _extract_orders(
        spark, data_dir, run_times, _incremental_folder(spark, output_dir), source
    )
    # Safe to broadcast: there is one watermark per completed run, regardless of order volume.
    return extract.rows().join(
        broadcast(extract.runs().select("run_no", "new_mark")), "run_no"
    )


def missed_orders_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    run_times: Sequence[dt.datetime] = RUN_TIMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Export late-arriving orders behind the watermark, which no incremental run will extract."""
    output_path = _incremental_folder(spark, output_dir)
    extracted = _extract_orders(spark, data_dir, run_times, output_path).rows()
    all_orders = _read_orders_as_of(spark, data_dir, None, max(run_times), lit(True))
    missed_orders = anti_join(all_orders, extracted, "order_id")
    return export_parquet(
        missed_orders, f"{output_path}/missed_orders", max(run_times).date()
    ).read()


def payments_watermark_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    run_times: Sequence[dt.datetime] = RUN_TIMES,
    output_dir: str | None = None,
) -> DataFrame:
    """Append the payments updated since each run's watermark, then report the collection size."""
    output_path = _incremental_folder(spark, output_dir)
    versions = checkpoint(parse_payments(read_payloads(spark, data_dir, "payments")))
    extract = IncrementalExtract(spark, output_path, "payments", "updated_at")

    def get_payments_as_of(time: dt.datetime) -> DataFrame:
        return get_latest_records(
            filter_time_range(versions, "received_at", end=time), "doc_id", "payload_id"
        )

    for run_time in run_times:
        documents = get_payments_as_of(run_time).drop(
            "payload_id", "received_at", "bytes"
        )
        extract.run(documents, run_time.isoformat())
    size_report = collection_size(get_payments_as_of(max(run_times)), col("bytes"))
    export_json(size_report, f"{output_path}/payments_size", max(run_times).date())
    return extract.rows()


def parse_payments(payloads: DataFrame) -> DataFrame:
    """Parse each staged version of a payment document into a typed row, with its size in bytes."""
    parsed = parse_json_objects(payloads).select(
        js.get_extended_json_string("document", "$._id", "oid").alias("doc_id"),
        js.json_text("document", "$.payment_id").alias("payment_id"),
        js.json_integer("document", "$.order_id").alias("order_id"),
        js.get_extended_json_decimal("document", "$.amount", 12, 2).alias("amount"),
        js.get_extended_json_timestamp("document", "$.payment_date").alias(
            "payment_date"
        ),
        js.json_text("document", "$.status").alias("status"),
        js.get_extended_json_timestamp("document", "$.updated_at").alias("updated_at"),
        *["payload_id", "received_at"],
        octet_length("body").alias("bytes"),
    )
    return parsed.filter(isnotnull("doc_id"))


def _read_orders_as_of(
    spark: SparkSession,
    data_dir: str,
    source: DatabaseTable | None,
    time: dt.datetime,
    wanted: Column,
) -> DataFrame:
    """Return the non-cancelled orders matching the ``wanted`` predicate, as visible at ``time``."""
    columns = ["order_id", "customer_id", "order_date", "total_amount", "created_at"]
    orders = read_table(spark, data_dir, "shop_orders", source)
    is_not_cancelled = col("status") != "cancelled"
    if source:
        return (
            filter_time_range(orders, "updated_at", end=time)
            .filter(wanted & is_not_cancelled)
            .select(*columns)
        )
    visible_orders = filter_time_range(orders, "visible_at", end=time)
    versions = visible_orders.select(
        *columns, "updated_at", is_not_cancelled.alias("stands")
    )
    return (
        get_latest_records_where(versions, "order_id", "updated_at", wanted)
        .filter("stands")
        .select(*columns)
    )


def _extract_orders(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[dt.datetime],
    output_path: str,
    source: DatabaseTable | None = None,
) -> IncrementalExtract:
    extract = IncrementalExtract(spark, output_path, "orders", "created_at")
    for run_time in run_times:
        extract.run(
            partial(_read_orders_as_of, spark, data_dir, source, run_time),
            run_time.isoformat(),
        )
    return extract


def _incremental_folder(spark: SparkSession, output_dir: str | None) -> str:
    return f"{resolve_output_dir(spark, output_dir)}/incremental"
