"""Schemas and readers for the shop's source tables, plus derived views shared across jobs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from millrace.functions.dates import to_calendar_date
from millrace.functions.predicates import in_period
from millrace.operators.duplicates import deduplicate, get_latest_records
from millrace.operators.filters import filter_to_range_of
from millrace.operators.frames import conform_to_schema, nans_to_nulls
from millrace.operators.joins import having_key, lookup_join
from millrace.sources.csv_input import CsvInput, read_csv
from millrace.sources.database import DatabaseTable, read_database
from millrace.sources.files import FILES_SCHEMA, filter_by_glob, read_folder

# Default run date for jobs, and the timestamp marking the end of that day.
RUN_DATE = dt.date(2025, 6, 30)
AS_OF = dt.datetime(2025, 7, 1)

# Inclusive (start, end) dates; None leaves that end unbounded.
DateRange = tuple[dt.date | None, dt.date | None]
ALL_DATES: DateRange = (None, None)

SCHEMAS = {
    "customers_raw": """line_no bigint, customer_id bigint, email string, full_name string,
        age double, city string, gender string, phone string, registration_date date""",
    "orders_raw": """line_no bigint, order_id bigint, customer_id bigint, product_id bigint,
        quantity bigint, price double, amount double, status string, order_date string,
        delivery_date string""",
    "products_raw": """line_no bigint, product_id bigint, product_name string, price double,
        category string, stock bigint, supplier_id string, catalog_date date""",
    "sales_raw": """line_no bigint, transaction_id string, customer_name string,
        product_name string, quantity bigint, price double, sale_date date, payment_method string,
        email string""",
    "crm_customers": """row_no bigint, customer_id string, first_name string, last_name string,
        email string, phone string, registration_date string, last_purchase_date string,
        total_purchases string, total_amount_spent string, age string, city string,
        country string, created_at timestamp_ntz""",
    "shop_customers": """customer_id bigint, first_name string, last_name string, email string,
        phone string, address string, city string, country string, customer_segment string,
        is_active boolean, registration_date timestamp_ntz, last_updated timestamp_ntz""",
    "shop_orders": """order_id bigint, customer_id bigint, order_date timestamp_ntz,
        total_amount decimal(10,2), status string, payment_method string, shipping_address string,
        created_at timestamp_ntz, updated_at timestamp_ntz, visible_at timestamp_ntz""",
    "order_items": """item_id bigint, order_id bigint, product_id bigint, quantity int,
        unit_price decimal(10,2), total_price decimal(10,2)""",
    "web_events": """event_id string, user_id bigint, event_type string, event_date string,
        event_timestamp timestamp_ntz, page string, session_id string, amount double,
        status string, metadata struct<browser:string, device:string, country:string>,
        created_at timestamp_ntz""",
    "feedback_docs": """feedback_id string, customer_id bigint, order_id bigint, rating double,
        comment_text string, feedback_date timestamp_ntz, category string,
        verified_purchase boolean, status string, tags array<string>""",
    "landed_files": FILES_SCHEMA,
    "raw_payloads": """payload_id bigint, source_name string, pull_id bigint, request_id bigint,
        attempt int, received_at timestamp_ntz,
        request struct<city:string, page_limit:int, page_offset:int, page_no:int,
            page_cursor:string>,
        http_status int, body string""",
}

# Deduplication keys for tables whose rows may be delivered more than once.
DEDUP_KEYS = {
    "shop_customers": ("customer_id", "last_updated"),
    "shop_orders": ("order_id", "updated_at"),
    "order_items": ("item_id",),
    "web_events": ("event_id",),
    "feedback_docs": ("feedback_id",),
}


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    source: DatabaseTable | None = None,
) -> DataFrame:
    """Read a table with its declared schema, from ``source`` if given, otherwise from Parquet."""
    if source is None:
        return spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    df = read_database(spark, source)
    return conform_to_schema(df.toDF(*map(str.lower, df.columns)), SCHEMAS[table_name])


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table without applying its declared schema, for use in schema validation."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_flat_file(
    spark: SparkSession, data_dir: str, table_name: str, csv: CsvInput | None = None
) -> DataFrame:
    """Read a flat-file dataset from its table or from CSV, converting NaN to null."""
    if csv is None:
        return nans_to_nulls(read_table(spark, data_dir, table_name))
    return nans_to_nulls(
        read_csv(spark, csv, SCHEMAS[table_name], position="line_no").rows
    )


def landed_files(
    spark: SparkSession, data_dir: str, pattern: str, landing_dir: str | None = None
) -> DataFrame:
    """Read landed files matching a glob pattern, from their table or from ``landing_dir``."""
    if landing_dir is None:
        return filter_by_glob(read_table(spark, data_dir, "landed_files"), pattern)
    return filter_by_glob(read_folder(spark, landing_dir), pattern)


def read_payloads(spark: SparkSession, data_dir: str, *source_names: str) -> DataFrame:
    """Read the staged records and responses for the given sources."""
    payloads = read_table(spark, data_dir, "raw_payloads")
    return payloads.filter(col("source_name").isin(*source_names))


def read_order_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated order lines, selecting ``item_id`` and the given columns."""
    order_lines = read_table(spark, data_dir, "order_items")
    return order_lines.select(*DEDUP_KEYS["order_items"], *columns).distinct()


def current_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the latest version of each order, with its ID and ``columns`` (default: all)."""
    return _select_latest(
        read_table(spark, data_dir, "shop_orders"), "order_id", "updated_at", columns
    )


def current_customers(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    source: DatabaseTable | None = None,
) -> DataFrame:
    """Read the latest version of each customer, with their ID and ``columns`` (default: all)."""
    versions = read_table(spark, data_dir, "shop_customers", source)
    return _select_latest(versions, "customer_id", "last_updated", columns)


def read_current_products(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read each product's last entry in its latest catalog, with its ID and ``columns``."""
    order_by = ["catalog_date", "line_no"]
    products = read_table(spark, data_dir, "products_raw").filter(
        isnotnull("product_id")
    )
    projected = products.select(*dict.fromkeys(["product_id", *columns, *order_by]))
    return deduplicate(projected, "product_id", order_by, keep="last").select(
        "product_id", *columns
    )


def read_orders_between(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date | None,
    last_day: dt.date | None,
    *columns: str,
    with_undated: bool = False,
    source: DatabaseTable | None = None,
) -> DataFrame:
    """Read the current orders within a date range, either end of which may be unbounded.

    A later version may move an order out of the range, so filtering before deduplication could
    return stale rows. Instead, the range selects candidate orders, and only their versions are
    shuffled. The result contains ``order_id``, ``order_date`` and ``columns`` (default: all).
    """
    versions = read_table(spark, data_dir, "shop_orders", source)
    in_range = in_period("order_date", first_day, last_day)
    is_undated = isnull("order_date")
    date_filter = is_undated | in_range if with_undated else ~is_undated & in_range
    if source:
        # A live table holds only the current version of each order, so filter it directly.
        versions = versions.filter(date_filter)
    elif first_day or last_day:
        versions = having_key(
            versions, versions.filter(date_filter), "order_id", hot_in=versions
        )
    output_columns = ("order_date", *columns) if columns else ()
    return _select_latest(versions, "order_id", "updated_at", output_columns).filter(
        date_filter
    )


def read_dated_orders(
    spark: SparkSession, data_dir: str, *columns: str, days: DateRange = ALL_DATES
) -> DataFrame:
    """Read current orders with a non-null ``order_date`` within ``days``, adding ``order_day``."""
    orders = read_orders_between(spark, data_dir, *days, "order_date", *columns)
    return orders.withColumn("order_day", to_calendar_date("order_date"))


def join_order_lines(
    orders: DataFrame, data_dir: str, *columns: str, few_orders: bool = False
) -> DataFrame:
    """Inner-join deduplicated order lines to the given orders.

    Set ``few_orders`` for a small batch, such as a single day, to read only the lines within its
    ``order_id`` range.
    """
    order_lines = read_table(orders.sparkSession, data_dir, "order_items")
    if few_orders:
        order_lines = filter_to_range_of(order_lines, orders, "order_id")
    distinct_lines = order_lines.select("item_id", "order_id", *columns).distinct()
    return lookup_join(distinct_lines, orders, "order_id", "inner", hot_in=order_lines)


def with_product_columns(
    order_lines: DataFrame, data_dir: str, *columns: str
) -> DataFrame:
    """Enrich order lines with the latest catalog columns, which are null for unknown products."""
    spark = order_lines.sparkSession
    products = read_current_products(spark, data_dir, *columns)
    all_lines = read_table(spark, data_dir, "order_items")
    return lookup_join(order_lines, products, "product_id", hot_in=all_lines)


def _select_latest(
    df: DataFrame, key: str, version_column: str, columns: tuple[str, ...]
) -> DataFrame:
    output_columns = list(dict.fromkeys([key, *columns])) if columns else df.columns
    return get_latest_records(
        df.select(*dict.fromkeys([*output_columns, version_column])),
        key,
        version_column,
    ).select(*output_columns)
