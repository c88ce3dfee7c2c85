"""Compute exact profiles of the order file and approximate profiles of the largest tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.aggregation import describe, value_counts
from millrace.operators.sketches import approx_iqr_outliers
from millrace.plans.rules import AMOUNT_BINS, QUANTITY_BINS
from millrace.plans.tables import read_table
from millrace.quality.profile import estimate_profile, profile_columns


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order file column: nulls, distinct counts, statistics and frequent strings."""
    return profile_columns(read_table(spark, data_dir, "orders_raw").drop("line_no"))


def descriptive_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the order file's quantities, prices and amounts."""
    return describe(
        read_table(spark, data_dir, "orders_raw"), ["quantity", "price", "amount"]
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order file's rows per status, amount bin and quantity bin."""
    bins_by_column = {"status": None, "amount": AMOUNT_BINS, "quantity": QUANTITY_BINS}
    return value_counts(read_table(spark, data_dir, "orders_raw"), bins_by_column)


def approx_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile web events in a single pass, with approximate distinct counts for every field."""
    return estimate_profile(read_table(spark, data_dir, "web_events"))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line total quartiles per product and count the lines outside the IQR fences."""
    order_lines = read_table(spark, data_dir, "order_items")
    line_totals = order_lines.select("item_id", "product_id", "total_price")
    return approx_iqr_outliers(
        line_totals, "product_id", "total_price", distinct=True
    ).withColumnsRenamed({"row_count": "line_count", "outliers": "outlier_lines"})
