"""Query nested web events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, count, count_distinct, desc_nulls_last

from millrace.functions.dates import to_calendar_date
from millrace.functions.numbers import nan_to_null, total
from millrace.operators.ordering import top_rows
from millrace.operators.sketches import approx_rolling_distinct
from millrace.plans.tables import SCHEMAS, read_table
from millrace.sources.documents import read_collection


def event_document_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    json_export: str | None = None,
    limit: int = 1000
) -> DataFrame:
    """Return the latest mobile add-to-cart and purchase events with mid-range amounts.

    Reads the collection's ``json_export`` if given, otherwise the ``web_events`` table.
    """
    if json_export is None:
        events = read_table(spark, data_dir, "web_events")
    else:
        events = read_collection(spark, json_export, SCHEMAS["web_events"])
    amount = col("amount")
    filtered = events.filter(
        col("event_type").isin("purchase", "add_to_cart")
        & (col("metadata.device") == "mobile")
        & (amount > 100)
        & (amount < 500)
    ).select(
        "event_id",
        "user_id",
        "event_type",
        "event_timestamp",
        "page",
        amount,
        "metadata.country",
    )
    order_by = [desc_nulls_last("event_timestamp"), amount.desc(), asc("event_id")]
    return top_rows(filtered.distinct(), order_by, limit).select(
        "place", *filtered.columns
    )


def event_type_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active events by type: event count, distinct users and total amount."""
    events = read_table(spark, data_dir, "web_events").filter(col("status") == "active")
    return (
        events.select("event_id", "event_type", "user_id", "amount")
        .distinct()
        .groupBy("event_type")
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("unique_users"),
            total(nan_to_null("amount")).alias("total_amount"),
        )
    )


def approx_trailing_visitors(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Estimate distinct visitors per day and over the trailing window ending on that day."""
    events = read_table(spark, data_dir, "web_events")
    visits = events.select(
        to_calendar_date("event_timestamp").alias("analytics_date"), "user_id"
    )
    return approx_rolling_distinct(
        visits, "analytics_date", "user_id", days
    ).withColumnsRenamed({"daily": "daily_visitors", "trailing": "trailing_visitors"})
