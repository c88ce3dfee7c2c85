"""Monitor daily data quality, freshness and referential integrity across all sources."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt, unix_date

from millrace.functions.dates import to_calendar_date
from millrace.functions.predicates import in_range, is_email
from millrace.operators.filters import filter_time_range
from millrace.operators.unions import union_by_name
from millrace.plans.rules import RATING_RANGE, order_checks
from millrace.plans.tables import AS_OF, DEDUP_KEYS, read_raw_table, read_table
from millrace.quality.checks import ForeignKey, foreign_key_report
from millrace.quality.metrics import profile_nulls, quality_by_group
from millrace.quality.profile import measure_freshness
from millrace.sinks.partitions import write_partitions
from millrace.sources.documents import collection_size
from millrace.storage import resolve_output_dir, materialize

DATABASE_TABLES = ("shop_customers", "shop_orders", "order_items")
COLLECTIONS = ("web_events", "feedback_docs")

# Last-updated column for each source, used to measure freshness.
UPDATE_TIME_COLUMNS = {
    "shop_orders": "updated_at",
    "shop_customers": "last_updated",
    "web_events": "created_at",
    "feedback_docs": "feedback_date",
    "products_raw": "catalog_date",
    "landed_files": "modified_at",
    "raw_payloads": "received_at",
}

# Maps each foreign key column to the parent column it references.
FOREIGN_KEYS = {
    "orders_raw.customer_id": "customers_raw.customer_id",
    "orders_raw.product_id": "products_raw.product_id",
    "order_items.order_id": "shop_orders.order_id",
    "shop_orders.customer_id": "shop_customers.customer_id",
    "web_events.user_id": "shop_customers.customer_id",
}


def compute_daily_quality(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Compute validity, duplicate and missing-value metrics per source and arrival date."""
    sources = {
        "shop_orders": ("visible_at", order_checks()),
        "shop_customers": ("last_updated", {"valid_email": is_email("email")}),
        "feedback_docs": (
            "feedback_date",
            {"valid_rating": in_range("rating", *RATING_RANGE)},
        ),
    }
    return union_by_name(
        quality_by_group(
            filter_time_range(
                read_table(spark, data_dir, name), arrival_column, first_day, last_day
            ),
            {"source_name": lit(name), "run_date": to_calendar_date(arrival_column)},
            checks,
            DEDUP_KEYS[name],
        )
        for name, (arrival_column, checks) in sources.items()
    )


def quality_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write validity, duplicate and missing-value metrics per source and arrival date.

    The history is partitioned by ``run_date``; a run overwrites only the partitions in its range.
    """
    history = materialize(compute_daily_quality(spark, data_dir, first_day, last_day))
    write_partitions(
        history, f"{resolve_output_dir(spark, output_dir)}/quality_history", "run_date"
    )
    return history.drop("error_details")


def quality_alerts(
    spark: SparkSession, data_dir: str, *, days: int = 28, limit: float = 3.0
) -> DataFrame:
    """Return the dates on which a source's invalid row count has a z-score above ``limit``.

    The expected count is the day's row count times the invalid rate over the preceding ``days``
    days, so a low-volume day with one invalid row weighs less than a high-volume day with many.
    """
    row_count = col("total_records")
    invalid_count = col("invalid_records")
    lookback_window = (
        Window.partitionBy("source_name")
        .orderBy(unix_date("run_date"))
        .rangeBetween(-days, -1)
    )
    # Laplace smoothing keeps the rate above zero when the window has no invalid rows.
    baseline_rate = (F.sum(invalid_count).over(lookback_window) + 1) / (
        F.sum(row_count).over(lookback_window) + 2
    )
    expected = row_count * baseline_rate
    scored = compute_daily_quality(spark, data_dir).select(
        *["source_name", "run_date", row_count, invalid_count],
        expected.alias("expected_invalid"),
        ((invalid_count - expected) / sqrt(expected * (1 - baseline_rate))).alias(
            "z_score"
        ),
    )
    return scored.filter(col("z_score") > limit)


def source_column_stats(
    spark: SparkSession, data_dir: str, *, tables: Sequence[str] = DATABASE_TABLES
) -> DataFrame:
    """Report the position, type, row count and nulls of each column in the extracted tables."""
    return union_by_name(
        profile_nulls(read_raw_table(spark, data_dir, name))
        .select(lit(name).alias("source_table"), "*")
        .drop("is_nullable")
        for name in tables
    )


def collection_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each collection's distinct document count and JSON size in bytes."""
    return union_by_name(
        collection_size(read_table(spark, data_dir, name), key=DEDUP_KEYS[name]).select(
            lit(name).alias("collection"), "*"
        )
        for name in COLLECTIONS
    )


def source_freshness(
    spark: SparkSession, data_dir: str, *, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Report each source's size, latest update time and lag relative to ``as_of``."""
    return union_by_name(
        measure_freshness(read_table(spark, data_dir, name), column, as_of).select(
            lit(name).alias("source_table"), "*"
        )
        for name, column in UPDATE_TIME_COLUMNS.items()
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each foreign key and list the smallest orphan key values."""

    def resolve_column(qualified_name: str) -> tuple[DataFrame, str]:
        table, column = qualified_name.split(".")
        return read_table(spark, data_dir, table), column

    return foreign_key_report(
        {
            child: ForeignKey(*resolve_column(child), *resolve_column(parent))
            for child, parent in FOREIGN_KEYS.items()
        }
    )
