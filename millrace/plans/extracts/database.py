"""Extract users, orders and products from the shop database.

If ``source`` is provided, a job reads that live table over JDBC instead of its stored extract.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, isnotnull, lit

from millrace.functions.numbers import sum_money, safe_divide
from millrace.operators.filters import run_sql, filter_time_range
from millrace.operators.frames import create_small_df
from millrace.operators.ordering import top_rows
from millrace.operators.unions import union_by_name
from millrace.plans.tables import (
    DEDUP_KEYS,
    RUN_DATE,
    current_customers,
    read_orders_between,
    read_table,
)
from millrace.quality.metrics import profile_nulls
from millrace.session import run_concurrently
from millrace.sinks.exports import export_csv, export_json
from millrace.sources.database import DatabaseTable, extract, read_database
from millrace.storage import checkpoint, resolve_output_dir

# Default extract: delivered orders with a total above 100 in the first half of 2025.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "total_amount",
    "payment_method",
)
ORDER_CONDITION = "status = :status AND total_amount > :min_amount AND order_date >= :start AND order_date < :end"
ORDER_PARAMETERS = MappingProxyType(
    {
        "status": "delivered",
        "min_amount": 100,
        "start": dt.datetime(2025, 1, 1),
        "end": dt.datetime(2025, 7, 1),
    }
)

REPEAT_CUSTOMERS_QUERY = """
SELECT customer_id, email, order_count, total_amount
FROM {customers}
JOIN (
    SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_amount
    FROM {orders}
    GROUP BY customer_id
    HAVING order_count > :min_orders
) USING (customer_id)
WHERE is_active
"""
REPEAT_CUSTOMERS_PARAMETERS = MappingProxyType({"min_orders": 5})


def read_active_customers(
    spark: SparkSession, data_dir: str, source: DatabaseTable | None = None
) -> DataFrame:
    """Return the customers whose latest record is active."""
    return current_customers(spark, data_dir, source=source).filter("is_active")


def active_users_export(
    spark: SparkSession,
    data_dir: str,
    *,
    source: DatabaseTable | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Export the active users as CSV under the run date, and verify the export."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/active_users"
    return export_csv(
        read_active_customers(spark, data_dir, source), output_path, run_date
    ).verify()


def daily_extract_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    source: DatabaseTable | None = None,
    catalog_source: DatabaseTable | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Export one day's orders and the past week's products as CSV, with a JSON summary."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/daily_extract"
    daily_orders = read_orders_between(
        spark, data_dir, run_date, run_date, source=source
    )
    catalog = read_table(spark, data_dir, "products_raw", catalog_source)
    recent_products = filter_time_range(
        catalog, "catalog_date", run_date - dt.timedelta(days=7), run_date
    )
    orders_export, products_export = run_concurrently(
        spark,
        lambda: export_csv(daily_orders, f"{output_path}/orders", run_date),
        lambda: export_csv(recent_products, f"{output_path}/products", run_date),
    )
    order_totals = orders_export.read().agg(
        lit("orders").alias("section"),
        lit("all").alias("category"),
        count("*").alias("records"),
        sum_money("total_amount").alias("total_amount"),
        safe_divide(F.sum("total_amount"), count("*")).alias("avg_amount"),
    )
    row_counts = create_small_df(
        spark,
        [
            ("products", "all", products_export.rows),
            ("total", "all", orders_export.rows + products_export.rows),
        ],
        "section string, category string, records bigint",
    )
    category_counts = (
        recent_products.filter(isnotnull("category"))
        .groupBy(lit("category").alias("section"), "category")
        .agg(count("*").alias("records"))
    )
    summary = union_by_name([order_totals, row_counts, category_counts])
    return export_json(summary, f"{output_path}/summary", run_date).read()


def database_query_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    source: DatabaseTable | None = None,
    columns: Sequence[str] = ORDER_COLUMNS,
    condition: str = ORDER_CONDITION,
    parameters: Mapping[str, Any] = ORDER_PARAMETERS,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Extract the given columns using a parameterised SQL filter; report row and null counts.

    The ``source`` table is read once over JDBC, with column pruning and predicate pushdown.
    Without a source, the latest version of each stored order is used.
    """
    source_df = (
        read_database(spark, source)
        if source
        else _read_latest_for_sql(spark, data_dir, "shop_orders")
    )
    extracted = checkpoint(extract(source_df, columns, condition, parameters))
    export_json(
        profile_nulls(extracted),
        f"{resolve_output_dir(spark, output_dir)}/extract_report",
        run_date,
    )
    return extracted


def sql_report(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str = REPEAT_CUSTOMERS_QUERY,
    parameters: Mapping[str, Any] = REPEAT_CUSTOMERS_PARAMETERS,
) -> DataFrame:
    """Run a SQL query against the shop's current {customers}, {orders} and {lines}.

    Values are bound as ``:name`` parameters. The default query lists active repeat customers.
    """
    return run_sql(
        query,
        parameters,
        customers=_read_latest_for_sql(spark, data_dir, "shop_customers"),
        orders=_read_latest_for_sql(spark, data_dir, "shop_orders"),
        lines=read_table(spark, data_dir, "order_items").distinct(),
    )


def _read_latest_for_sql(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Return the latest record per key, using a plan that lets Spark prune unused columns."""
    key, version_column = DEDUP_KEYS[table_name]
    return top_rows(
        read_table(spark, data_dir, table_name), desc(version_column), 1, by=key
    ).drop("place")
