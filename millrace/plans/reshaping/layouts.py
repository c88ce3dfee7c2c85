"""Reshape orders into wide, long and nested formats."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from millrace.functions.numbers import to_money
from millrace.operators.frames import other_columns
from millrace.operators.joins import nest_join, nest_join_in_parts
from millrace.operators.reshape import pivot, unpivot
from millrace.plans.rules import FILE_STATUSES
from millrace.plans.tables import (
    current_orders,
    read_flat_file,
    read_order_lines,
    with_product_columns,
)


def orders_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot orders to one row per product, with the sum, mean and count of amounts per status."""
    orders = read_flat_file(spark, data_dir, "orders_raw").withColumn(
        "amount", to_money("amount", 14)
    )
    return pivot(
        orders,
        "product_id",
        "status",
        "amount",
        ["sum", "mean", "count"],
        FILE_STATUSES,
    )


def order_measures_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each order row's quantity, price and amount into one row per measure."""
    orders = read_flat_file(spark, data_dir, "orders_raw")
    measures = ["quantity", "price", "amount"]
    return unpivot(orders, ["line_no", "order_id"], measures, value="measure_value")


def orders_with_nested_lines(
    spark: SparkSession, data_dir: str, *, part_size: int | None = None
) -> DataFrame:
    """Build one document per order with its lines nested and enriched from the latest catalog.

    If ``part_size`` is set, orders with more lines than that are split into numbered parts.
    """
    order_lines = read_order_lines(
        spark, data_dir, "order_id", "product_id", "quantity", "total_price"
    )
    enriched_lines = with_product_columns(
        order_lines, data_dir, "product_name", "category"
    )
    fields = [
        "item_id",
        "product_id",
        "product_name",
        "category",
        "quantity",
        "total_price",
    ]
    orders = current_orders(spark, data_dir, "customer_id")
    join_fn = (
        partial(nest_join_in_parts, part_size=part_size) if part_size else nest_join
    )
    nested = join_fn(orders, enriched_lines, "order_id", "order_lines", fields)
    line_count = size("order_lines").alias("line_count")
    return nested.select(
        *other_columns(nested, "order_lines"), line_count, "order_lines"
    )
