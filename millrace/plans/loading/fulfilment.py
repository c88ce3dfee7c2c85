"""Load an accumulating snapshot of each order's payment, delivery and review milestones."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from millrace.functions.dates import minutes_between, month_label
from millrace.functions.predicates import in_range
from millrace.operators.duplicates import get_latest_records
from millrace.plans.extracts.incremental import parse_payments
from millrace.plans.files.deliveries import delivery_logs, parse_deliveries
from millrace.plans.rules import RATING_RANGE
from millrace.plans.tables import current_orders, read_payloads, read_table
from millrace.storage import resolve_output_dir
from millrace.warehouse.facts import FactTable

# Statuses indicating that a payment was received, even if it was later refunded.
PAID_STATUSES = ("completed", "refunded")


def order_fulfilment_load(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load one row per order with its payment, pickup and delivery times and review metrics.

    Each source is aggregated to one row per order before it is joined. A rerun rewrites only the
    month partitions that contain changed rows.
    """
    orders = current_orders(spark, data_dir, "customer_id", "order_date", "status")
    milestones = [
        _aggregate_payments(spark, data_dir),
        _aggregate_deliveries(spark, data_dir, landing_dir),
        _aggregate_reviews(spark, data_dir),
    ]
    joined = reduce(
        lambda acc, df: acc.join(df, "order_id", "left"), milestones, orders
    )
    ordered_at = col("order_date")
    delivered_at = col("delivered_at")
    minutes_to_delivery = when(
        delivered_at >= ordered_at, minutes_between(ordered_at, delivered_at)
    )
    facts = joined.fillna(0, ["delivery_attempts", "reviews"]).select(
        *orders.columns,
        *["paid_at", "delivery_attempts", "picked_up_at", "delivered_at"],
        minutes_to_delivery.alias("minutes_to_delivery"),
        *["reviews", "avg_rating"],
        coalesce(month_label(ordered_at), lit("undated")).alias("order_month"),
    )
    path = f"{resolve_output_dir(spark, output_dir)}/order_fulfilment"
    table = FactTable(spark, path, "order_id", "order_month")
    table.restate(facts)
    return table.read(facts.schema).drop("order_month")


def _aggregate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    paid_at = when(col("status").isin(*PAID_STATUSES), col("payment_date")).alias(
        "paid_at"
    )
    versions = parse_payments(read_payloads(spark, data_dir, "payments"))
    versions = versions.select("doc_id", "payload_id", "order_id", paid_at)
    payments = get_latest_records(versions, "doc_id", "payload_id")
    return payments.groupBy("order_id").agg(F.min("paid_at").alias("paid_at"))


def _aggregate_deliveries(
    spark: SparkSession, data_dir: str, landing_dir: str | None
) -> DataFrame:
    deliveries = parse_deliveries(delivery_logs(spark, data_dir, landing_dir))
    attempts = deliveries.select(
        "order_id", "delivery_id", "pickup_time", "delivery_time", "status"
    )
    delivered_at = when(col("status") == "delivered", col("delivery_time"))
    return (
        attempts.distinct()
        .groupBy("order_id")
        .agg(
            count("*").alias("delivery_attempts"),
            F.min("pickup_time").alias("picked_up_at"),
            F.min(delivered_at).alias("delivered_at"),
        )
    )


def _aggregate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    rating = when(in_range("rating", *RATING_RANGE), col("rating")).alias("rating")
    reviews = read_table(spark, data_dir, "feedback_docs").select(
        "feedback_id", "order_id", rating
    )
    per_order = reviews.distinct().groupBy("order_id")
    return per_order.agg(count("*").alias("reviews"), avg("rating").alias("avg_rating"))
