"""Load the full warehouse and publish the dashboard from its stored tables."""

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, floor, inline, lit

from millrace.functions.columns import alias_columns, make_struct
from millrace.functions.dates import month_label
from millrace.functions.numbers import sum_money, total
from millrace.functions.text import null_if_in
from millrace.operators.joins import lookup_join
from millrace.operators.unions import union_by_name
from millrace.plans.loading.dimensions import open_product_dimension
from millrace.plans.loading.facts import (
    ORDER_FACT_SCHEMA,
    fact_feedback_load,
    fact_orders_load,
    open_feedback_fact_table,
    open_order_fact_table,
)
from millrace.plans.marts.dashboards import (
    revenue_by_city,
    aggregate_sales_by_customer_version,
    segment_revenue,
    top_cities,
)
from millrace.plans.marts.kpis import daily_mart_refresh
from millrace.plans.marts.orders import open_daily_mart, trailing_kpis
from millrace.plans.tables import RUN_DATE
from millrace.session import run_concurrently
from millrace.sinks.exports import export_parquet
from millrace.storage import resolve_output_dir
from millrace.warehouse.mart import DATE_COLUMN

# Additive mart metrics that the overview panel sums directly.
OVERVIEW_METRICS = (
    "total_orders",
    "total_products_sold",
    "total_page_views",
    "total_deliveries",
    "new_customers",
)


def warehouse_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    report_only: bool = False,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Load the star schema and the daily mart, then publish monthly panels and four reports.

    The date range limits which order facts and mart rows are loaded. All published data is read
    from the stored tables, so with ``report_only`` the source tables are never read.
    """
    warehouse_dir = resolve_output_dir(spark, output_dir)
    load_options = {
        "first_day": first_day,
        "last_day": last_day,
        "output_dir": warehouse_dir,
    }

    def load_star_schema() -> None:
        fact_orders_load(spark, data_dir, run_date=run_date, **load_options)
        fact_feedback_load(spark, data_dir, output_dir=warehouse_dir)

    if not report_only:
        load_mart = partial(
            daily_mart_refresh, spark, data_dir, landing_dir=landing_dir, **load_options
        )
        run_concurrently(spark, load_star_schema, load_mart)
    as_of = dt.datetime.combine(run_date + dt.timedelta(days=1), dt.time())
    reports = {
        "panels": build_monthly_panels(spark, warehouse_dir),
        "revenue_by_city": revenue_by_city(
            spark, "", year=run_date.year, warehouse_dir=warehouse_dir
        ),
        "top_cities": top_cities(spark, "", warehouse_dir=warehouse_dir),
        "segment_revenue": segment_revenue(spark, "", warehouse_dir=warehouse_dir),
        "trailing_kpis": trailing_kpis(
            spark, "", as_of=as_of, warehouse_dir=warehouse_dir
        ),
    }
    export_tasks = [
        partial(export_parquet, report, f"{warehouse_dir}/dashboard/{name}", run_date)
        for name, report in reports.items()
    ]
    return run_concurrently(spark, *export_tasks)[0].read()


def build_monthly_panels(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Aggregate the warehouse by month: sales by country and category, ratings and an overview."""
    sales = aggregate_sales_by_customer_version(spark, "", warehouse_dir, "country")
    country_panel = _group_for_panel(
        sales, "country", month_label("order_day"), null_if_in("country")
    ).agg(F.sum("orders").alias("tally"), sum_money("revenue").alias("revenue"))

    facts = open_order_fact_table(spark, warehouse_dir).read(ORDER_FACT_SCHEMA)
    facts = facts.select("order_month", "order_id", "product_key", "total_amount")
    products = (
        open_product_dimension(spark, warehouse_dir)
        .read()
        .select("product_key", "category")
    )
    enriched_facts = lookup_join(facts, products, "product_key", "inner", hot_in=facts)
    category_panel = _group_for_panel(
        enriched_facts, "category", col("order_month"), null_if_in("category")
    ).agg(
        count_distinct("order_id").alias("tally"),
        sum_money("total_amount").alias("revenue"),
    )

    reviews = open_feedback_fact_table(spark, warehouse_dir).read(
        "rating decimal(3,2), feedback_month string"
    )
    rating_bucket = floor("rating").cast("string")
    rating_panel = _group_for_panel(
        reviews.dropna(), "rating", col("feedback_month"), rating_bucket
    )
    rating_panel = rating_panel.agg(F.count("*").alias("tally"))
    overview_panel = _build_overview_panel(open_daily_mart(spark, warehouse_dir).read())
    return union_by_name([country_panel, category_panel, rating_panel, overview_panel])


def _group_for_panel(
    df: DataFrame, panel_name: str, month: Column, label: Column
) -> GroupedData:
    return df.groupBy(
        *alias_columns(
            {"report_month": month, "panel": lit(panel_name), "label": label}
        )
    )


def _build_overview_panel(mart: DataFrame) -> DataFrame:
    counts = {name: total(name) for name in OVERVIEW_METRICS}
    counts["returning_customers"] = total("unique_customers") - total("new_customers")
    revenues = {"total_orders": sum_money("total_revenue")}
    metric_structs = [
        make_struct(
            panel="overview", label=name, tally=count, revenue=revenues.get(name)
        )
        for name, count in counts.items()
    ]
    by_month = mart.groupBy(month_label(DATE_COLUMN).alias("report_month"))
    monthly_totals = by_month.agg(array(*metric_structs).alias("figures"))
    return monthly_totals.select("report_month", inline("figures"))
