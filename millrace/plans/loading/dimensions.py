"""Load the star schema's dimensions and report on customer changes."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from millrace.functions.dates import date_key, time_key
from millrace.functions.numbers import to_money
from millrace.plans.tables import current_orders, read_table
from millrace.storage import resolve_output_dir
from millrace.warehouse.calendar import (
    insert_missing_rows,
    build_date_dimension,
    build_time_dimension,
)
from millrace.warehouse.dimensions import DailyDimension
from millrace.warehouse.versions import (
    VersioningSpec,
    count_changes,
    filter_changed_histories,
    get_latest_daily_states,
    build_versions,
)

# Dimension columns and SCD Type 2 specs. A change to a tracked column creates a new version.
CUSTOMER_COLUMNS = (
    *("customer_id", "first_name", "last_name", "email", "phone", "city", "country"),
    *("customer_segment", "last_updated"),
)
CUSTOMER_VERSIONING = VersioningSpec(
    key="customer_id",
    surrogate_key="customer_key",
    tracked=("city", "country", "email", "phone"),
    time="last_updated",
    order_by="last_updated",
)
PRODUCT_VERSIONING = VersioningSpec(
    key="product_id",
    surrogate_key="product_key",
    tracked=("product_name", "category", "price"),
    time="catalog_date",
    order_by="line_no",
)

# Inclusive bounds of the date dimension.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def read_customer_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read customer snapshots, selecting the customer dimension's columns."""
    return read_table(spark, data_dir, "shop_customers").select(*CUSTOMER_COLUMNS)


def read_product_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read catalog entries, selecting the product dimension's columns."""
    return read_table(spark, data_dir, "products_raw").select(
        *["product_id", "product_name", "category"],
        to_money("price", 10).alias("price"),
        *["catalog_date", "line_no"],
    )


def read_daily_customer_snapshots(
    spark: SparkSession, data_dir: str, *untracked_cols: str
) -> DataFrame:
    """Return each customer's latest daily snapshot with tracked columns and ``untracked_cols``."""
    columns = [
        CUSTOMER_VERSIONING.key,
        CUSTOMER_VERSIONING.time,
        *CUSTOMER_VERSIONING.tracked,
        *untracked_cols,
    ]
    return get_latest_daily_states(
        read_customer_snapshots(spark, data_dir).select(*columns), CUSTOMER_VERSIONING
    )


def build_customer_versions(
    spark: SparkSession, data_dir: str, *untracked_cols: str
) -> DataFrame:
    """Build customer versions without storing them, for reports that need no surrogate keys."""
    return build_versions(
        read_daily_customer_snapshots(spark, data_dir, *untracked_cols),
        CUSTOMER_VERSIONING,
    )


def open_customer_dimension(spark: SparkSession, warehouse_dir: str) -> DailyDimension:
    """Open the customer dimension under ``warehouse_dir``."""
    return DailyDimension(spark, f"{warehouse_dir}/dim_customers", CUSTOMER_VERSIONING)


def open_product_dimension(spark: SparkSession, warehouse_dir: str) -> DailyDimension:
    """Open the product dimension under ``warehouse_dir``."""
    return DailyDimension(spark, f"{warehouse_dir}/dim_products", PRODUCT_VERSIONING)


def dim_customers_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge customer snapshots into the dimension, versioning location and contact changes."""
    dimension = open_customer_dimension(spark, resolve_output_dir(spark, output_dir))
    dimension.load(read_customer_snapshots(spark, data_dir))
    return dimension.read()


def dim_products_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge catalogs into the product dimension, versioning name, category and price changes."""
    dimension = open_product_dimension(spark, resolve_output_dir(spark, output_dir))
    dimension.load(read_product_snapshots(spark, data_dir))
    return dimension.read()


def dim_date_load(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: dt.date = CALENDAR_START,
    last_day: dt.date = CALENDAR_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Insert missing dates into the date dimension and return it with order counts."""
    path = f"{resolve_output_dir(spark, output_dir)}/dim_date"
    dim_date = insert_missing_rows(
        build_date_dimension(spark, first_day, last_day), path, "date_key"
    )
    return _with_order_count(dim_date, data_dir, "date_key", date_key("order_date"))


def dim_time_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Insert missing minutes into the time-of-day dimension and return it with order counts."""
    path = f"{resolve_output_dir(spark, output_dir)}/dim_time"
    dim_time = insert_missing_rows(build_time_dimension(spark), path, "time_key")
    return _with_order_count(dim_time, data_dir, "time_key", time_key("order_date"))


def dimension_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, changed and unchanged customers in each day's batch."""
    return count_changes(
        read_daily_customer_snapshots(spark, data_dir), CUSTOMER_VERSIONING
    )


def dimension_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each changed customer, flagging the latest two versions."""
    return filter_changed_histories(
        build_customer_versions(spark, data_dir), CUSTOMER_VERSIONING.key
    ).select(
        *["customer_id", "effective_date", "expiration_date", "city"],
        *["version_status", "is_latest_closed"],
    )


def _with_order_count(
    dimension: DataFrame, data_dir: str, join_key: str, key_expr: Column
) -> DataFrame:
    orders = current_orders(dimension.sparkSession, data_dir, "order_date")
    counts = orders.groupBy(key_expr.alias(join_key)).agg(
        count("*").alias("order_count")
    )
    return dimension.join(counts, join_key, "left").fillna({"order_count": 0})
