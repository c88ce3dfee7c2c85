"""Clean and enrich the point-of-sale file."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, month

from millrace.functions.numbers import Bins
from millrace.functions.text import strip
from millrace.operators.duplicates import deduplicate
from millrace.operators.filters import filter_range
from millrace.operators.missing import Constant, handle_missing
from millrace.plans.rules import MIN_PRICE
from millrace.plans.tables import RUN_DATE, read_flat_file
from millrace.sinks.exports import export_csv
from millrace.sources.csv_input import CsvInput
from millrace.storage import checkpoint, resolve_output_dir

# Bins for categorising sales by total amount.
SALE_SIZE_BINS = Bins((0, 100, 500, 10000), ("small", "medium", "large"))


def cleaned_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate and clean transactions, adding the total, month and amount category.

    Rows with a missing sale date or an invalid price are dropped.
    """
    null_strategies = {
        "customer_name": Constant("Guest"),
        "price": "median",
        "sale_date": "drop",
    }
    filled = handle_missing(
        checkpoint(deduplicate(sales, "transaction_id", "line_no")), null_strategies
    )
    total = col("price") * col("quantity")
    columns = {
        "customer_name": strip("customer_name"),
        "product_name": lower("product_name"),
        "total": total,
        "sale_month": month("sale_date"),
        "amount_category": SALE_SIZE_BINS.label(total),
    }
    return (
        filter_range(filled, "price", lower=MIN_PRICE)
        .withColumns(columns)
        .drop("line_no")
    )


def clean_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: CsvInput | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Clean and enrich the point-of-sale file and write one row per transaction as CSV."""
    sales = cleaned_sales(read_flat_file(spark, data_dir, "sales_raw", csv))
    return export_csv(
        sales, f"{resolve_output_dir(spark, output_dir)}/clean_sales", run_date
    ).read()
