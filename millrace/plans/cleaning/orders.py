"""Clean the order file and feed: duplicates, missing values, outliers and unknown customers."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from millrace.functions.columns import holds
from millrace.functions.parsing import parse_date
from millrace.functions.predicates import in_range, is_allowed
from millrace.functions.text import standardize_text
from millrace.operators.duplicates import mark_duplicates
from millrace.operators.frames import other_columns
from millrace.operators.gaps import fill_gaps
from millrace.operators.joins import having_key, lookup_join
from millrace.operators.missing import Constant, handle_missing
from millrace.operators.outliers import within_deviations, within_fences
from millrace.plans.rules import FILE_STATUSES, ORDER_AMOUNT_RANGE, normalize_contact
from millrace.plans.tables import (
    RUN_DATE,
    current_customers,
    current_orders,
    read_flat_file,
    read_order_lines,
    read_table,
)
from millrace.sinks.exports import export_csv, export_json
from millrace.sources.csv_input import CsvInput
from millrace.storage import checkpoint, resolve_output_dir


def with_parsed_dates(orders: DataFrame) -> DataFrame:
    """Parse the ``order_date`` and ``delivery_date`` strings as dates."""
    return orders.withColumns(
        {name: parse_date(name) for name in ("order_date", "delivery_date")}
    )


def cleaned_orders(
    orders: DataFrame, customers: DataFrame, run_date: dt.date
) -> DataFrame:
    """Impute missing amounts, normalise statuses and flag invalid dates.

    Orders with a negative amount or an unknown customer are dropped.
    """
    filtered = handle_missing(orders, {"amount": "mean"}).filter(
        in_range("amount", 0, allow_null=True)
    )
    status = standardize_text("status", ["strip", "lowercase"])
    order_date = col("order_date")
    delivery_date = col("delivery_date")
    has_valid_dates = (order_date <= run_date) & (
        delivery_date.isNull() | (delivery_date > order_date)
    )
    return with_parsed_dates(
        having_key(filtered, customers, "customer_id", hot_in=orders)
    ).select(
        *["line_no", "order_id", "customer_id", "amount"],
        when(is_allowed(status, FILE_STATUSES), status)
        .otherwise("unknown")
        .alias("status"),
        *["order_date", "delivery_date"],
        holds(has_valid_dates).alias("is_valid"),
    )


def clean_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: CsvInput | None = None,
    customers_csv: CsvInput | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Clean the order file, validate it against the customer file and write the result as CSV."""
    orders = read_flat_file(spark, data_dir, "orders_raw", csv)
    customers = read_flat_file(spark, data_dir, "customers_raw", customers_csv)
    job_dir = f"{resolve_output_dir(spark, output_dir)}/clean_orders"
    return export_csv(
        cleaned_orders(orders, customers, run_date), job_dir, run_date
    ).read()


def clean_order_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Return orders with a valid amount and quantity, enriched with normalised contact details.

    Also writes a report of row counts before and after filtering.
    """
    orders = current_orders(
        spark,
        data_dir,
        "customer_id",
        "order_date",
        "total_amount",
        "status",
        "shipping_address",
    )
    order_lines = read_order_lines(spark, data_dir, "order_id", "quantity")
    quantities = order_lines.groupBy("order_id").agg(
        F.sum("quantity").alias("quantity")
    )
    feed = checkpoint(orders.join(quantities, "order_id", "left"))
    lower_bound, upper_bound = ORDER_AMOUNT_RANGE
    amount = col("total_amount")
    is_valid = holds(
        (amount > lower_bound) & (amount < upper_bound) & (col("quantity") > 0)
    )
    report = feed.agg(
        count("*").alias("rows_before"),
        count_if(is_valid).alias("rows_after"),
        count_if(~is_valid).alias("rows_removed"),
    )
    export_json(
        report, f"{resolve_output_dir(spark, output_dir)}/order_feed/report", run_date
    )

    contact_columns = normalize_contact()
    contacts = current_customers(spark, data_dir, *contact_columns).withColumns(
        contact_columns
    )
    placeholders = {"phone": Constant("Unknown"), "shipping_address": Constant("N/A")}
    order_history = read_table(spark, data_dir, "shop_orders")
    enriched = lookup_join(
        feed.filter(is_valid), contacts, "customer_id", hot_in=order_history
    )
    return handle_missing(enriched, placeholders).select(
        *[
            "order_id",
            "customer_id",
            "order_date",
            "total_amount",
            "quantity",
            "status",
        ],
        *["shipping_address", *contact_columns],
    )


def deduplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the order rows retained by each of four deduplication strategies."""
    orders = read_flat_file(spark, data_dir, "orders_raw")
    first_occurrences = orders.groupBy(other_columns(orders, "line_no")).agg(
        F.min("line_no").alias("line_no")
    )
    order_ids = orders.select("line_no", "order_id")
    flagged = mark_duplicates(
        order_ids, "order_id", "line_no", "keep_first", "keep_last"
    )
    flagged = flagged.withColumn("keep_only", col("keep_first") & col("keep_last"))
    distinct_flags = first_occurrences.select(
        "line_no", lit(True).alias("keep_distinct")
    )
    return flagged.join(distinct_flags, "line_no", "left").fillna(
        {"keep_distinct": False}
    )


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handle missing values in the order file with a per-column drop or imputation strategy."""
    strategies = {
        "customer_id": "drop",
        "amount": "mean",
        "price": "median",
        "status": "mode",
        "quantity": Constant(1),
    }
    orders = read_flat_file(spark, data_dir, "orders_raw")
    return handle_missing(orders.select("line_no", *strategies), strategies)


def ordered_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing order amounts by forward fill, backward fill and linear interpolation."""
    fill_methods = {
        "forward_amount": "forward",
        "backward_amount": "backward",
        "interpolated_amount": "linear",
    }
    amounts = read_flat_file(spark, data_dir, "orders_raw").select("line_no", "amount")
    return fill_gaps(amounts, "amount", "line_no", fill_methods).drop("amount")


def outliers_iqr(
    spark: SparkSession, data_dir: str, *, factor: float = 1.5
) -> DataFrame:
    """Return orders whose amount is within the exact interquartile range (IQR) fences."""
    return within_fences(_read_order_amounts(spark, data_dir), "amount", factor)


def outliers_zscore(
    spark: SparkSession, data_dir: str, *, limit: float = 3.0
) -> DataFrame:
    """Return orders whose amount is within ``limit`` standard deviations of the mean."""
    return within_deviations(_read_order_amounts(spark, data_dir), "amount", limit)


def _read_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flat_file(spark, data_dir, "orders_raw").select(
        "line_no", "order_id", "amount"
    )
