"""Load order line and review facts with point-in-time dimension key lookups."""

import datetime as dt
import logging
from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, length, lit

from millrace.functions.dates import (
    date_key,
    to_calendar_date,
    date_key_to_date,
    month_label,
    time_key,
)
from millrace.functions.predicates import in_period, in_range
from millrace.operators.frames import conform_to_schema
from millrace.operators.joins import lookup_join
from millrace.plans.loading.dimensions import (
    CUSTOMER_VERSIONING,
    PRODUCT_VERSIONING,
    open_customer_dimension,
    read_customer_snapshots,
    open_product_dimension,
    read_product_snapshots,
)
from millrace.plans.rules import valid_rating
from millrace.plans.tables import (
    ALL_DATES,
    RUN_DATE,
    DateRange,
    read_dated_orders,
    join_order_lines,
    read_table,
)
from millrace.session import run_concurrently
from millrace.sinks.exports import export_counts
from millrace.storage import resolve_output_dir, materialize
from millrace.warehouse.dimensions import DailyDimension
from millrace.warehouse.facts import FactTable, with_surrogate_key

log = logging.getLogger(__name__)

ORDER_FACT_SCHEMA = """item_id bigint, order_id bigint, customer_id bigint, product_id bigint,
    customer_key bigint, product_key bigint, customer_since date, product_since date, date_key int,
    time_key int, quantity int, unit_price decimal(10,2), total_amount decimal(12,2),
    order_status string, payment_method string, order_month string"""


def open_order_fact_table(spark: SparkSession, warehouse_dir: str) -> FactTable:
    """Open the order fact table under ``warehouse_dir``."""
    return FactTable(spark, f"{warehouse_dir}/fact_orders", "item_id", "order_month")


def open_feedback_fact_table(spark: SparkSession, warehouse_dir: str) -> FactTable:
    """Open the feedback fact table under ``warehouse_dir``."""
    return FactTable(
        spark, f"{warehouse_dir}/fact_feedback", "feedback_id", "feedback_month"
    )


def load_order_facts(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    data_dir: str,
    warehouse_dir: str,
    days: DateRange = ALL_DATES,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Load both dimensions from snapshots, then restate and return the facts for ``days``.

    ``orders`` holds the dated orders in that inclusive range. Stored facts outside the range are
    re-keyed if a late-arriving dimension record affects them. Facts with no matching dimension
    version are counted in the load report.
    """
    spark = orders.sparkSession
    dimensions = open_customer_dimension(spark, warehouse_dir), open_product_dimension(
        spark, warehouse_dir
    )
    lines, customer_versions, product_versions = run_concurrently(
        spark,
        lambda: materialize(
            _build_order_line_facts(orders, data_dir, few_orders=any(days))
        ),
        lambda: dimensions[0].catch_up(customers),
        lambda: dimensions[1].catch_up(products),
    )
    table = open_order_fact_table(spark, warehouse_dir)
    partition_filter = in_range(
        "order_month", *[day and f"{day:%Y-%m}" for day in days]
    )
    range_filter = partition_filter & in_period(date_key_to_date("date_key"), *days)
    if any(days) and table.store.loads():
        lines = lines.union(
            _find_stale_facts(table, dimensions, ~range_filter).select(lines.columns)
        )
    keyed_lines = with_surrogate_key(
        lines, customer_versions, CUSTOMER_VERSIONING, "order_day", "customer_since"
    )
    keyed_lines = with_surrogate_key(
        keyed_lines,
        product_versions,
        PRODUCT_VERSIONING,
        "order_day",
        "product_since",
        pairs=lines,
    )
    # The load name tells the next run which dimension loads these facts already reflect.
    load_name = "-".join(str(len(dimension.store.loads())) for dimension in dimensions)
    missing_key_checks = {
        f"without_{entity}": isnull(f"{entity}_key")
        for entity in ("customer", "product")
    }
    facts = conform_to_schema(keyed_lines, ORDER_FACT_SCHEMA)
    load_counts = table.restate(
        facts, range_filter if any(days) else None, load_name, **missing_key_checks
    )
    export_counts(spark, load_counts, f"{warehouse_dir}/fact_orders_report", run_date)
    return table.read(ORDER_FACT_SCHEMA).filter(range_filter)


def fact_orders_load(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Update the customer and product dimensions, then load one fact row per order line.

    Facts affected by a corrected order or a late-arriving customer or product record are restated.
    If a date range is given, only orders in that range are read and only their facts are returned.
    """
    date_range = first_day, last_day
    return load_order_facts(
        read_dated_orders(
            spark, data_dir, "customer_id", "status", "payment_method", days=date_range
        ),
        read_customer_snapshots(spark, data_dir),
        read_product_snapshots(spark, data_dir),
        data_dir,
        resolve_output_dir(spark, output_dir),
        date_range,
        run_date,
    ).drop("order_month")


def fact_feedback_load(
    spark: SparkSession,
    data_dir: str,
    *,
    sentiment: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the customer dimension, then load one fact row per dated review.

    If a ``sentiment`` table is given, each fact is enriched with its review's ``sentiment_score``.
    """
    warehouse_dir = resolve_output_dir(spark, output_dir)
    customer_versions = open_customer_dimension(spark, warehouse_dir).catch_up(
        read_customer_snapshots(spark, data_dir)
    )
    dated_feedback = read_table(spark, data_dir, "feedback_docs").filter(
        isnotnull("feedback_date")
    )
    reviews = dated_feedback.select(
        *["feedback_id", "customer_id", "order_id"],
        to_calendar_date("feedback_date").alias("day"),
        valid_rating().alias("rating"),
        col("category").alias("feedback_category"),
        length("comment_text").alias("comment_length"),
    )
    keyed_reviews = with_surrogate_key(
        reviews.distinct(),
        customer_versions,
        CUSTOMER_VERSIONING,
        "day",
        "customer_since",
        pairs=reviews,
    )
    facts = keyed_reviews.select(
        *["feedback_id", "customer_id", "customer_key", "customer_since", "order_id"],
        date_key("day").alias("date_key"),
        *["rating", "feedback_category", "comment_length"],
        month_label("day").alias("feedback_month"),
    )
    if sentiment is not None:
        scores = sentiment.select("feedback_id", "sentiment_score")
        facts = facts.join(scores, "feedback_id", "left")
    table = open_feedback_fact_table(spark, warehouse_dir)
    log.info("loaded %d feedback facts", table.restate(facts)["facts"])
    return table.read(facts.schema).drop("feedback_month")


def _build_order_line_facts(
    orders: DataFrame, data_dir: str, *, few_orders: bool
) -> DataFrame:
    """Build order line facts with ``order_day`` but no customer or product surrogate keys yet."""
    order_cols = [
        "order_id",
        "customer_id",
        "order_date",
        "order_day",
        "status",
        "payment_method",
    ]
    line_cols = ["product_id", "quantity", "unit_price", "total_price"]
    return join_order_lines(
        orders.select(*order_cols), data_dir, *line_cols, few_orders=few_orders
    ).select(
        *["item_id", "order_id", "customer_id", "product_id", "order_day"],
        date_key("order_date").alias("date_key"),
        time_key("order_date").alias("time_key"),
        *["quantity", "unit_price"],
        col("total_price").cast("decimal(12,2)").alias("total_amount"),
        col("status").alias("order_status"),
        "payment_method",
        month_label("order_date").alias("order_month"),
    )


def _find_stale_facts(
    table: FactTable, dimensions: Sequence[DailyDimension], predicate: Column
) -> DataFrame:
    """Find stored facts dated on or after a dimension record loaded since the last fact load."""
    stored_facts = table.read(ORDER_FACT_SCHEMA).withColumn(
        "order_day", date_key_to_date("date_key")
    )
    applied_load_counts = table.store.loads()[-1].name.split("-")
    stale_facts = stored_facts.limit(0)
    for dimension, load_count in zip_longest(dimensions, applied_load_counts):
        updated_keys = materialize(dimension.touched_after(int(load_count or 0)))
        [first_month] = updated_keys.agg(F.min(month_label("touched_from"))).first()
        candidates = stored_facts.filter(
            predicate & (col("order_month") >= lit(first_month))
        )
        is_affected = col("order_day") >= col("touched_from")
        join_key = dimension.spec.key
        affected_facts = lookup_join(
            candidates,
            updated_keys,
            join_key,
            "left_semi",
            where=is_affected,
            hot_in=candidates,
        )
        stale_facts = stale_facts.union(affected_facts)
    return materialize(stale_facts.distinct())
