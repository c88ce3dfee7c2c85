"""Reports on revenue, customers and stock.

Order lines are aggregated per order before joining to customers. Each order has one customer and
one date, so order counts are additive and no report needs a distinct count per city or country.
When given a ``warehouse_dir``, a report reads only the warehouse tables stored there.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
)

from millrace.functions.dates import date_key_to_date, month_label
from millrace.functions.numbers import sum_money, safe_divide
from millrace.functions.text import null_if_in
from millrace.operators.filters import filter_time_range
from millrace.operators.joins import as_of_day_merge, having_key, valid_at_join
from millrace.operators.ordering import top_rows, with_running_total
from millrace.operators.unions import union_by_name
from millrace.plans.loading.bulk import warehouse_customer_load
from millrace.plans.loading.dimensions import (
    CUSTOMER_VERSIONING,
    open_customer_dimension,
    build_customer_versions,
)
from millrace.plans.loading.facts import ORDER_FACT_SCHEMA, open_order_fact_table
from millrace.plans.rules import full_name
from millrace.plans.tables import (
    ALL_DATES,
    current_customers,
    current_orders,
    read_current_products,
    read_dated_orders,
    join_order_lines,
    read_table,
    with_product_columns,
)
from millrace.storage import checkpoint


def revenue_by_city(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2025,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Aggregate a year's orders and revenue by the customer's city as of the order date."""
    sales = aggregate_sales_by_customer_version(
        spark, data_dir, warehouse_dir, "city", year
    )
    return sales.groupBy(_city()).agg(
        F.sum("orders").alias("total_orders"),
        sum_money("revenue").alias("total_revenue"),
        safe_divide(F.sum("revenue"), F.sum("lines")).alias("avg_order_value"),
    )


def segment_revenue(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Count customers and sum revenue by the customer's segment as of the order date."""
    sales = aggregate_sales_by_customer_version(
        spark, data_dir, warehouse_dir, "customer_segment"
    )
    return sales.groupBy("customer_segment").agg(
        count_distinct("customer_id").alias("customers"),
        sum_money("revenue").alias("revenue"),
    )


def revenue_as_loaded(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly orders by the customer country recorded in the warehouse at order time.

    This reproduces what a report run at the time would have shown. ``was_loaded`` is false for
    orders whose customer had not been loaded yet.
    """
    customers = warehouse_customer_load(spark, data_dir, output_dir=output_dir)
    versions = customers.select("customer_id", "country", "valid_from", "valid_to")
    orders = read_dated_orders(spark, data_dir, "customer_id", "total_amount")
    month = month_label("order_date")
    was_loaded = isnotnull("valid_from")
    order_snapshots = read_table(spark, data_dir, "shop_orders")
    return (
        valid_at_join(
            orders, versions, "customer_id", "order_date", hot_in=order_snapshots
        )
        .groupBy(month.alias("order_month"), was_loaded.alias("was_loaded"), "country")
        .agg(
            count("*").alias("order_count"), sum_money("total_amount").alias("revenue")
        )
    )


def top_cities(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 10,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank cities by revenue, counting only orders linked to a current customer version."""
    sales = aggregate_sales_by_customer_version(
        spark, data_dir, warehouse_dir, "city"
    ).filter("is_current")
    city_sales = sales.groupBy(_city()).agg(
        F.sum("orders").alias("order_count"), sum_money("revenue").alias("revenue")
    )
    ranked = top_rows(city_sales, [desc("revenue"), asc_nulls_last("city")], limit)
    return ranked.select("place", *city_sales.columns)


def sales_leaderboards(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Rank the top customers and products, and all categories and countries, by revenue."""
    orders = read_dated_orders(spark, data_dir, "customer_id").select(
        "order_id", "customer_id"
    )
    lines = checkpoint(
        join_order_lines(orders, data_dir, "product_id", "total_price").drop("item_id")
    )

    def aggregate_sales(df: DataFrame, group_col: str) -> DataFrame:
        return df.groupBy(group_col).agg(
            sum_money("total_price").alias("revenue"),
            count_distinct("order_id").alias("order_count"),
        )

    def to_leaderboard(sales: DataFrame, name: str, key_col: str) -> DataFrame:
        return sales.toDF(key_col, "revenue", "order_count").withColumn(
            "board", lit(name)
        )

    revenue_desc = desc("revenue")
    # Counting distinct orders per product is expensive, so do it only for the top products.
    product_revenue = lines.groupBy("product_id").agg(
        F.sum("total_price").alias("revenue")
    )
    top_products = broadcast(
        product_revenue.orderBy(revenue_desc, "product_id").limit(limit)
    )
    product_sales = aggregate_sales(
        lines.join(top_products, "product_id", "left_semi"), "product_id"
    )
    customer_sales = aggregate_sales(lines, "customer_id")
    category_sales = aggregate_sales(
        with_product_columns(lines, data_dir, "category"), "category"
    )
    country_sales = (
        customer_sales.join(
            current_customers(spark, data_dir, "country"), "customer_id", "left"
        )
        .groupBy("country")
        .agg(sum_money("revenue"), F.sum("order_count"))
    )
    top_n_rankings = [
        top_rows(
            to_leaderboard(sales, name, "entity_id"), [revenue_desc, "entity_id"], limit
        )
        for name, sales in {
            "customer": customer_sales,
            "product": product_sales,
        }.items()
    ]
    labelled_sales = to_leaderboard(category_sales, "category", "label").union(
        to_leaderboard(country_sales, "country", "label")
    )
    full_rankings = with_running_total(
        labelled_sales.withColumn("one", lit(1)),
        weight="one",
        order_by=[revenue_desc, asc_nulls_last("label")],
        by="board",
    ).withColumn("place", (col("below") + 1).cast("int"))
    columns = ["board", "place", "entity_id", "label", "revenue", "order_count"]
    return union_by_name([*top_n_rankings, full_rankings]).select(*columns)


def customer_order_totals(
    spark: SparkSession, data_dir: str, *, min_orders: int = 0
) -> DataFrame:
    """Count and sum each customer's orders, including customers with no orders by default."""
    totals = (
        current_orders(spark, data_dir, "customer_id", "total_amount")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"), F.sum("total_amount").alias("total_amount")
        )
    )
    customers = current_customers(spark, data_dir, "email", "first_name", "last_name")
    customer_details = customers.select(
        "customer_id", "email", full_name().alias("full_name")
    )
    customer_totals = customer_details.join(totals, "customer_id", "left").fillna(
        {"order_count": 0}
    )
    return customer_totals.filter(col("order_count") >= min_orders)


def low_stock_alert(
    spark: SparkSession, data_dir: str, *, threshold: int = 10
) -> DataFrame:
    """List the products whose latest catalog entry shows stock below the threshold."""
    columns = ["product_name", "category", "supplier_id", "stock", "catalog_date"]
    return read_current_products(spark, data_dir, *columns).filter(
        col("stock") < threshold
    )


def aggregate_sales_by_customer_version(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    attribute: str,
    year: int | None = None,
) -> DataFrame:
    """Sum ``orders``, ``lines`` and ``revenue`` per customer and ``order_day``.

    Each row includes ``attribute`` and ``is_current`` from the customer version in effect on that
    day; sales with no matching version are dropped. If ``year`` is given, only that year is
    included. Reads the star schema in ``warehouse_dir`` if given, otherwise the source tables.
    """
    if warehouse_dir:
        facts = open_order_fact_table(spark, warehouse_dir).read(ORDER_FACT_SCHEMA)
        if year:
            facts = facts.filter(
                col("order_month").between(f"{year:04}-01", f"{year:04}-12")
            )
        lines = facts.withColumn("order_day", date_key_to_date("date_key"))
        orders = _aggregate_by_order(lines, "total_amount", "customer_key", "order_day")
        versions = open_customer_dimension(spark, warehouse_dir).read()
        versions = versions.select(
            "customer_key", "customer_id", attribute, "is_current"
        )
        return _aggregate_by_customer_day(orders, "customer_key").join(
            versions, "customer_key"
        )

    date_range = (dt.date(year, 1, 1), dt.date(year, 12, 31)) if year else ALL_DATES
    lines = read_table(spark, data_dir, "order_items").select(
        "item_id", "order_id", "total_price"
    )
    if year:
        orders_in_year = filter_time_range(
            read_table(spark, data_dir, "shop_orders"), "order_date", *date_range
        )
        lines = having_key(lines, orders_in_year, "order_id", hot_in=lines)
    orders = read_dated_orders(spark, data_dir, "customer_id", days=date_range)
    orders = orders.join(
        _aggregate_by_order(lines.distinct(), "total_price"), "order_id"
    )
    untracked_cols = [] if attribute in CUSTOMER_VERSIONING.tracked else [attribute]
    versions = build_customer_versions(spark, data_dir, *untracked_cols)
    versions = versions.select("customer_id", "effective_date", attribute, "is_current")
    sales = _aggregate_by_customer_day(orders, "customer_id")
    return as_of_day_merge(
        sales, versions, "customer_id", "order_day", "effective_date", "inner"
    )


def _city() -> Column:
    return null_if_in("city").alias("city")


def _aggregate_by_order(
    lines: DataFrame, amount_col: str, *order_cols: str
) -> DataFrame:
    per_order = lines.groupBy("order_id", *order_cols)
    return per_order.agg(count("*").alias("lines"), F.sum(amount_col).alias("revenue"))


def _aggregate_by_customer_day(orders: DataFrame, customer_col: str) -> DataFrame:
    return orders.groupBy(customer_col, "order_day").agg(
        count("*").alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
    )
