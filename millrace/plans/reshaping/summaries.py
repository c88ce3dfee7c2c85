"""Aggregate the order file by month and by product."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from millrace.functions.numbers import is_finite, round_half_even
from millrace.operators.aggregation import (
    Aggregation,
    aggregate,
    trimmed_mean_aggregation,
)
from millrace.operators.frames import Calculation, with_calculation
from millrace.plans.reshaping.features import with_order_features
from millrace.plans.tables import RUN_DATE, read_flat_file
from millrace.sinks.exports import export_csv
from millrace.sources.csv_input import CsvInput
from millrace.storage import resolve_output_dir

TRIMMED_MEAN = trimmed_mean_aggregation(percent=10)


def monthly_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: CsvInput | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Export each calendar month's order count, units, mean price and line totals as CSV."""
    orders = with_order_features(read_flat_file(spark, data_dir, "orders_raw", csv))
    aggregations = {
        "order_id": "count",
        "quantity": "sum",
        "price": "mean",
        "total_check": "sum",
    }
    summary = aggregate(orders, ["order_year", "order_month"], aggregations)
    return export_csv(
        summary, f"{resolve_output_dir(spark, output_dir)}/monthly_orders", run_date
    ).read()


def discount_basis_points(orders: DataFrame) -> Column:
    """Return the discount from the list price, rounded to whole basis points."""
    list_total = orders["price"] * orders["quantity"]
    return round_half_even(
        try_divide(list_total - orders["amount"], list_total) * 10000, places=0
    )


def custom_discount_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    calculation: Calculation = discount_basis_points,
    aggregation: Aggregation = TRIMMED_MEAN,
) -> DataFrame:
    """Return each product's row count, maximum discount and trimmed mean discount.

    Pass ``calculation`` to override the discount formula, or ``aggregation`` to replace the
    trimmed mean.
    """
    orders = read_flat_file(spark, data_dir, "orders_raw")
    has_list_price = is_finite("price") & (col("price") * col("quantity") != 0)
    valid_orders = orders.filter(has_list_price & is_finite("amount"))
    discounts = with_calculation(valid_orders, "discount", calculation)
    aggregations = {"line_no": "count", "discount": ["max", aggregation]}
    summary = aggregate(discounts, "product_id", aggregations)
    return summary.toDF(
        "product_id", "order_rows", "max_discount_bp", "trimmed_discount_bp"
    )
