"""Bulk loads for staged customer snapshots, the order file, and new customers keyed by email."""

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct

from millrace.functions.dates import month_label
from millrace.functions.numbers import to_money
from millrace.functions.parsing import parse_date
from millrace.functions.predicates import all_not_null
from millrace.operators.frames import conform_to_schema, create_small_df
from millrace.operators.merge import classify_inserts, detect_changes
from millrace.plans.rules import full_name
from millrace.plans.tables import (
    RUN_DATE,
    current_customers,
    read_flat_file,
    read_table,
)
from millrace.session import run_concurrently
from millrace.sinks.database import overwrite_staging
from millrace.sinks.store import Load, LoadStore
from millrace.sources.csv_input import CsvInput
from millrace.sources.database import DatabaseTable
from millrace.sources.files import list_file_versions
from millrace.storage import checkpoint, resolve_output_dir
from millrace.warehouse.dimensions import SnapshotDimension
from millrace.warehouse.keys import assign_surrogate_keys
from millrace.warehouse.versions import VersioningSpec, get_snapshot_at

SNAPSHOT_VERSIONING = VersioningSpec(
    key="customer_id",
    surrogate_key="version_id",
    tracked=("customer_name", "email", "phone", "address", "city", "country"),
    time="last_updated",
    order_by="last_updated",
)
# Default quarterly load times to backfill.
LOAD_TIMES = (
    dt.datetime(2024, 10, 1),
    dt.datetime(2025, 1, 1),
    dt.datetime(2025, 4, 1),
    dt.datetime(2025, 7, 1),
)

FACT_SCHEMA = """fact_id bigint, line_no bigint, customer_id bigint, order_date date,
    order_amount decimal(12,2), product_id bigint, quantity bigint, status string,
    order_month string"""
LOAD_LOG_SCHEMA = """table_name string, records_loaded bigint, records_rejected bigint,
    load_duration_seconds double, records_per_second double, load_timestamp timestamp_ntz"""
CUSTOMER_TABLE_SCHEMA = """customer_id bigint, email string, full_name string, phone string,
    city string, registration_date timestamp_ntz"""


class OverlappingInputError(RuntimeError):
    """Input overlaps a previous load: loading would duplicate rows, skipping would lose some."""


def warehouse_customer_load(
    spark: SparkSession,
    data_dir: str,
    *,
    load_times: Sequence[dt.datetime] = LOAD_TIMES,
    staging: DatabaseTable | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage a customer snapshot per load time and merge it into a dimension versioned by load time.

    If a ``staging`` database table is given, it is overwritten with the last snapshot.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/customer_snapshots"
    dimension = SnapshotDimension(spark, path, SNAPSHOT_VERSIONING)
    snapshots = _read_snapshots(spark, data_dir)
    for load_time in load_times:
        dimension.load(snapshots, load_time)
    if staging:
        overwrite_staging(dimension.staging(), staging)
    return dimension.read()


def customer_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    since: dt.datetime = LOAD_TIMES[-2],
    as_of: dt.datetime = LOAD_TIMES[-1],
) -> DataFrame:
    """Preview a load by diffing two snapshots for new or changed customers and changed columns."""
    snapshots = _read_snapshots(spark, data_dir)
    previous, current = (
        get_snapshot_at(snapshots, SNAPSHOT_VERSIONING, timestamp)
        for timestamp in (since, as_of)
    )
    changes = detect_changes(
        current, previous, SNAPSHOT_VERSIONING.key, SNAPSHOT_VERSIONING.tracked
    )
    return changes.select(SNAPSHOT_VERSIONING.key, "action", "changed_columns")


def warehouse_order_load(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: CsvInput | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
    batch_id: str | None = None,
) -> DataFrame:
    """Append the order file's complete rows to a month-partitioned fact table and log the load.

    Facts, rejected rows and the log entry are committed atomically. Input files are identified by
    full path, size and modification time, so retries are idempotent however the path is written.
    An input that was partially loaded, or has changed since it was loaded for the same run date,
    raises :class:`OverlappingInputError`. Passing a ``batch_id`` bypasses these file checks: each
    ID is loaded exactly once.
    """
    store = LoadStore(spark, f"{resolve_output_dir(spark, output_dir)}/order_file")
    files = list_file_versions(
        spark, csv.path if csv else f"{data_dir}/orders_raw.parquet"
    )
    files = files.withColumn("run_date", lit(run_date))
    if not (store.find(batch_id) if batch_id else _is_loaded(files, store)):
        with store.new_load(batch_id) as load:
            _append_orders(
                read_flat_file(spark, data_dir, "orders_raw", csv), files, load
            )
    return store.read_all("facts", FACT_SCHEMA)


def customers_insert_if_absent(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: CsvInput | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert customer file rows with new emails into the customer table; return each row's action.

    On the first run, the table is seeded from the shop database.
    """
    store = LoadStore(spark, f"{resolve_output_dir(spark, output_dir)}/customer_table")
    if not store.loads():
        seed_customers = current_customers(spark, data_dir).withColumn(
            "full_name", full_name()
        )
        with store.new_load() as load:
            _append_customers(seed_customers, load)
    target = store.read_all("customers", CUSTOMER_TABLE_SCHEMA)
    batch = read_flat_file(spark, data_dir, "customers_raw", csv)
    actions = checkpoint(classify_inserts(target, batch, "email", "line_no"))
    with store.new_load() as load:
        _append_customers(
            actions.filter(col("action") == "inserted"), load, actions.count()
        )
    return actions.select("line_no", "customer_id", "email", "action")


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshots = read_table(spark, data_dir, "shop_customers").withColumn(
        "customer_name", full_name()
    )
    return snapshots.select(
        SNAPSHOT_VERSIONING.key, *SNAPSHOT_VERSIONING.tracked, SNAPSHOT_VERSIONING.time
    )


def _append_customers(
    customers: DataFrame, load: Load, attempted_count: int | None = None
) -> None:
    inserted_count = load.write(
        "customers", conform_to_schema(customers, CUSTOMER_TABLE_SCHEMA)
    )["rows"]
    report_rows = [
        (
            load.number,
            inserted_count if attempted_count is None else attempted_count,
            inserted_count,
        )
    ]
    schema = "load_no int, attempted bigint, inserted bigint"
    load.write("report", create_small_df(customers.sparkSession, report_rows, schema))


def _is_loaded(files: DataFrame, store: LoadStore) -> bool:
    if not store.loads():
        return False
    loaded_files = store.read_all("files", files.schema).select(
        "path", struct("*").alias("earlier")
    )
    column_matches = {name: col(name) == col("earlier")[name] for name in files.columns}
    file_status = (
        files.join(loaded_files, "path", "left")
        .groupBy("path")
        .agg(
            bool_or(column_matches["length"] & column_matches["modified"]).alias(
                "loaded"
            ),
            bool_or(column_matches["run_date"]).alias("known"),
        )
    )
    counts = file_status.agg(count("*"), count_if("loaded"), count_if("known"))
    file_count, loaded_count, same_run_date_count = counts.first()
    if loaded_count < file_count and (loaded_count or same_run_date_count):
        raise OverlappingInputError(
            f"{file_count - loaded_count} of the input's {file_count} files are new or have changed since it was "
            f"loaded into {store.root}; load only the new files, or pass a new batch_id"
        )
    return loaded_count == file_count


def _append_orders(orders: DataFrame, files: DataFrame, load: Load) -> None:
    spark = orders.sparkSession
    start_time = time.monotonic()
    order_date = parse_date("order_date")
    amount = to_money("amount", 12)
    is_complete = all_not_null(
        ["customer_id", order_date, amount, "product_id", "quantity", "status"]
    )
    facts = orders.filter(is_complete).select(
        *[
            "line_no",
            "customer_id",
            order_date.alias("order_date"),
            amount.alias("order_amount"),
        ],
        *[
            "product_id",
            "quantity",
            "status",
            month_label(order_date).alias("order_month"),
        ],
    )
    loaded_count, rejected_count, _ = run_concurrently(
        spark,
        lambda: load.write(
            "facts", assign_surrogate_keys(facts, "fact_id", load), "order_month"
        )["rows"],
        lambda: load.write("rejected", orders.filter(~is_complete))["rows"],
        lambda: load.write("files", files),
    )
    elapsed_seconds = time.monotonic() - start_time
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    log_entry = (
        "facts",
        loaded_count,
        rejected_count,
        elapsed_seconds,
        loaded_count / elapsed_seconds,
        now,
    )
    load.write("load_log", create_small_df(spark, [log_entry], LOAD_LOG_SCHEMA))
