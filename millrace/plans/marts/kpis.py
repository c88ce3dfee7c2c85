"""Product, web and delivery metrics for the daily mart."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    struct,
    when,
)

from millrace.functions.dates import to_calendar_date, minutes_between
from millrace.functions.numbers import rounded_ratio, total
from millrace.functions.predicates import in_period
from millrace.operators.filters import filter_time_range
from millrace.operators.joins import as_of_day_merge
from millrace.plans.files.deliveries import delivery_logs, parse_deliveries
from millrace.plans.loading.dimensions import PRODUCT_VERSIONING, read_product_snapshots
from millrace.plans.marts.orders import (
    open_daily_mart,
    select_valid_ratings,
    get_first_order_dates_since,
    compute_order_metrics,
)
from millrace.plans.tables import (
    ALL_DATES,
    DateRange,
    read_dated_orders,
    join_order_lines,
    read_table,
)
from millrace.storage import resolve_output_dir, materialize
from millrace.warehouse.mart import AUDIT_COLUMNS, DATE_COLUMN
from millrace.warehouse.versions import get_latest_daily_states


def daily_product_kpis(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily units sold and the top category and product by revenue into the mart.

    Product names come from the catalog as of the order date.
    """
    return _upsert_metrics(
        compute_product_metrics(read_dated_orders(spark, data_dir), data_dir),
        output_dir,
    )


def daily_web_kpis(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily page views, unique visitors and conversion rate into the mart."""
    return _upsert_metrics(compute_web_metrics(spark, data_dir), output_dir)


def daily_delivery_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert the daily delivery count, average pickup-to-delivery minutes and success rate."""
    return _upsert_metrics(
        compute_delivery_metrics(spark, data_dir, landing_dir), output_dir
    )


def daily_mart_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the order, product, web and delivery metrics together and return the full mart.

    Dates outside the range are left unchanged. A source's metrics are null on dates for which it
    has no data.
    """
    date_range = first_day, last_day
    orders = read_dated_orders(
        spark, data_dir, "customer_id", "total_amount", "status", days=date_range
    )
    orders = materialize(orders.withColumn(DATE_COLUMN, col("order_day")))
    reviews = filter_time_range(
        read_table(spark, data_dir, "feedback_docs"), "feedback_date", *date_range
    )
    first_order_dates = get_first_order_dates_since(orders, data_dir, first_day)
    metric_dfs = [
        compute_order_metrics(orders, first_order_dates, select_valid_ratings(reviews)),
        compute_product_metrics(orders, data_dir, few_orders=any(date_range)),
        compute_web_metrics(spark, data_dir, date_range),
        compute_delivery_metrics(spark, data_dir, landing_dir, date_range),
    ]
    mart = open_daily_mart(spark, resolve_output_dir(spark, output_dir))
    mart.restate(metric_dfs, *date_range)
    return mart.read().drop(*AUDIT_COLUMNS)


def compute_product_metrics(
    orders: DataFrame, data_dir: str, *, few_orders: bool = False
) -> DataFrame:
    """Compute the mart's product metrics for each ``order_day`` in ``orders``."""
    spark = orders.sparkSession
    order_dates = orders.select("order_id", "order_day")
    line_columns = ["product_id", "quantity", "total_price"]
    order_lines = join_order_lines(
        order_dates, data_dir, *line_columns, few_orders=few_orders
    )
    daily_sales = order_lines.groupBy(
        "product_id", col("order_day").alias(DATE_COLUMN)
    ).agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
    catalog = get_latest_daily_states(
        read_product_snapshots(spark, data_dir), PRODUCT_VERSIONING
    ).select("product_id", "effective_date", "category", "product_name")
    enriched_sales = as_of_day_merge(
        daily_sales, catalog, "product_id", DATE_COLUMN, "effective_date"
    )
    grouping_sets = [
        [DATE_COLUMN],
        [DATE_COLUMN, "category"],
        [DATE_COLUMN, "product_name"],
    ]
    totals = enriched_sales.groupingSets(
        grouping_sets, DATE_COLUMN, "category", "product_name"
    ).agg(
        F.sum("revenue").alias("revenue"),
        when(grouping("category") == grouping("product_name"), F.sum("units")).alias(
            "units"
        ),
    )

    def top_by_revenue(column_name: str) -> Column:
        return F.min(
            when(col(column_name) != "", struct(-col("revenue"), column_name))
        )[column_name]

    return totals.groupBy(DATE_COLUMN).agg(
        F.sum("units").alias("total_products_sold"),
        top_by_revenue("category").alias("top_category"),
        top_by_revenue("product_name").alias("top_product"),
    )


def compute_web_metrics(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_DATES
) -> DataFrame:
    """Compute the mart's web metrics for a date range."""
    event_type = col("event_type")
    user_id = col("user_id")
    events = read_table(spark, data_dir, "web_events").filter(
        isnotnull("event_timestamp")
    )
    # Only page views are counted individually, so deduplicate other events per user and date.
    distinct_events = (
        filter_time_range(events, "event_timestamp", *days)
        .select(
            to_calendar_date("event_timestamp").alias(DATE_COLUMN),
            user_id,
            when(event_type == "page_view", col("event_id")).alias("view"),
            (event_type == "purchase").alias("bought"),
        )
        .distinct()
    )
    visitors = distinct_events.groupBy(DATE_COLUMN, user_id).agg(
        count("view").alias("views"), bool_or("bought").alias("bought")
    )
    buyer_count = count_if(user_id.isNotNull() & col("bought"))
    return visitors.groupBy(DATE_COLUMN).agg(
        F.sum("views").alias("total_page_views"),
        count(user_id).alias("unique_visitors"),
        rounded_ratio(buyer_count, count(user_id), 5, 4).alias("conversion_rate"),
    )


def compute_delivery_metrics(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    days: DateRange = ALL_DATES,
) -> DataFrame:
    """Compute the mart's delivery metrics for a range of pickup dates.

    All logs are read, because any of them may contain pickups in the range.
    """
    pickup_time = col("pickup_time")
    delivery_time = col("delivery_time")
    deliveries = (
        parse_deliveries(delivery_logs(spark, data_dir, landing_dir))
        .select("delivery_id", pickup_time, delivery_time, "status")
        .distinct()
        .filter(pickup_time.isNotNull() & in_period(pickup_time, *days))
    )
    minutes = when(
        delivery_time >= pickup_time, minutes_between(pickup_time, delivery_time)
    )
    avg_minutes = rounded_ratio(total(minutes), count(minutes), 10, 0).cast("int")
    delivered_count = count_if(col("status") == "delivered")
    return deliveries.groupBy(to_calendar_date(pickup_time).alias(DATE_COLUMN)).agg(
        count("*").alias("total_deliveries"),
        avg_minutes.alias("avg_delivery_time_minutes"),
        rounded_ratio(delivered_count, count("*"), 5, 4).alias(
            "successful_delivery_rate"
        ),
    )


def _upsert_metrics(metrics: DataFrame, output_dir: str | None) -> DataFrame:
    spark = metrics.sparkSession
    mart = open_daily_mart(spark, resolve_output_dir(spark, output_dir))
    mart.upsert(metrics)
    return mart.read(metrics.columns)
