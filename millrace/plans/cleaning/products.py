"""Clean the product catalog."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from millrace.functions.numbers import clamp
from millrace.functions.predicates import in_range
from millrace.functions.text import replace_values, standardize_text
from millrace.operators.duplicates import deduplicate
from millrace.operators.gaps import fill_gaps
from millrace.operators.missing import Constant, fill_group_median, handle_missing
from millrace.plans.rules import MIN_PRICE
from millrace.plans.tables import RUN_DATE, read_flat_file
from millrace.sinks.exports import export_csv
from millrace.sources.csv_input import CsvInput
from millrace.storage import checkpoint, resolve_output_dir

# Maps category name variants to canonical names.
CATEGORY_MAPPING = {
    "electronics": "Electronics",
    "ELECTRONICS": "Electronics",
    "электроника": "Electronics",
    "home": "Home",
    "HOME": "Home",
    "office": "Office",
    "sports": "Sports",
}


def cleaned_products(products: DataFrame) -> DataFrame:
    """Keep the first row per product, drop rows with invalid prices and clean the rest.

    Categories are normalised before missing prices are imputed with the category median, so that
    all variants of a category share one median.
    """
    columns = [
        "product_id",
        "product_name",
        "price",
        "category",
        "stock",
        "supplier_id",
    ]
    deduplicated = deduplicate(
        products.select("line_no", *columns), "product_id", "line_no"
    )
    normalized_columns = {
        "product_name": standardize_text("product_name", ["strip", "title"]),
        "category": replace_values("category", CATEGORY_MAPPING),
        "stock": clamp("stock", lower=0),
    }
    normalized = deduplicated.filter(
        in_range("price", MIN_PRICE, allow_null=True)
    ).withColumns(normalized_columns)
    imputed = fill_group_median(checkpoint(normalized), "price", "category")
    return handle_missing(imputed, {"category": Constant("Uncategorized")}).select(
        *columns
    )


def clean_products(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: CsvInput | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Clean the product catalog and write one row per product as CSV."""
    products = cleaned_products(read_flat_file(spark, data_dir, "products_raw", csv))
    job_dir = f"{resolve_output_dir(spark, output_dir)}/clean_products"
    return export_csv(products, job_dir, run_date).read()


def fill_catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing catalog prices with each product's last listed price."""
    entries = read_flat_file(spark, data_dir, "products_raw").filter(
        isnotnull("product_id")
    )
    prices = entries.select(
        "line_no", "product_id", "catalog_date", col("price").alias("listed")
    )
    order_by = ["catalog_date", "line_no"]
    filled = fill_gaps(
        prices, "listed", order_by, {"price": "forward"}, by="product_id"
    )
    return filled.withColumn("is_filled", isnull("listed") & isnotnull("price")).drop(
        "listed"
    )
