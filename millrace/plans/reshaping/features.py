"""Add derived and encoded columns to the order and customer files."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, year

from millrace.functions.columns import holds
from millrace.operators import reshape
from millrace.operators.outliers import scale_column
from millrace.plans.cleaning.orders import with_parsed_dates
from millrace.plans.rules import AMOUNT_BINS, QUANTITY_BINS
from millrace.plans.tables import RUN_DATE, read_flat_file
from millrace.sinks.exports import export_csv
from millrace.sources.csv_input import CsvInput
from millrace.storage import resolve_output_dir

# Orders above this amount are flagged as large.
LARGE_ORDER_THRESHOLD = 1000


def with_order_features(orders: DataFrame) -> DataFrame:
    """Parse dates and add the line total, year, month, large-order flag and size bins."""
    return with_parsed_dates(orders).withColumns(
        {
            "total_check": col("quantity") * col("price"),
            "order_year": year("order_date"),
            "order_month": month("order_date"),
            "is_large_order": holds(col("amount") > LARGE_ORDER_THRESHOLD),
            "amount_category": AMOUNT_BINS.label("amount"),
            "quantity_category": QUANTITY_BINS.label("quantity"),
        }
    )


def transform_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: CsvInput | None = None,
    finite_only: bool = False,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Export orders as CSV with derived columns and the amount min-max scaled to [0, 1].

    A single infinite amount collapses all other scaled values unless ``finite_only`` is set.
    """
    orders = with_order_features(read_flat_file(spark, data_dir, "orders_raw", csv))
    scaled = scale_column(
        orders, "amount", "minmax", "amount_scaled", finite_only=finite_only
    )
    export_dir = f"{resolve_output_dir(spark, output_dir)}/transformed_orders"
    return export_csv(scaled.drop("amount"), export_dir, run_date).read()


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each customer's city and gender, and one-hot encode the gender."""
    customers = read_flat_file(spark, data_dir, "customers_raw")
    encoded = reshape.encode_categories(customers, ["city", "gender"], one_hot="gender")
    return encoded.select("line_no", "city_code", "gender_code", "gender_one_hot")
