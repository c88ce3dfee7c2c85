"""Validate and assess the order file and the order feed."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnotnull, when

from millrace.functions.numbers import safe_divide, total
from millrace.functions.predicates import is_allowed, is_email
from millrace.operators.frames import table_statistics
from millrace.plans.cleaning.orders import with_parsed_dates
from millrace.plans.rules import FILE_STATUSES, order_checks
from millrace.plans.tables import (
    RUN_DATE,
    current_customers,
    read_flat_file,
    read_raw_table,
    read_table,
)
from millrace.quality import metrics
from millrace.quality.checks import (
    ALL_CHECKS,
    check_schema,
    flag_known_keys,
    find_invalid_values,
    split_valid,
    validation_report,
    with_checks,
)
from millrace.session import run_concurrently
from millrace.sinks.exports import export_json, export_parquet
from millrace.storage import checkpoint, resolve_output_dir

# An amount matches quantity times price if it is off by less than half a cent.
AMOUNT_TOLERANCE = 0.005


def order_rule_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Run value and cross-field checks on the order file, and export invalid statuses as JSON."""
    orders = with_parsed_dates(read_flat_file(spark, data_dir, "orders_raw"))
    amount_diff = col("amount") - col("quantity") * col("price")
    checks = {
        "allowed_status": is_allowed("status", FILE_STATUSES),
        "positive_amount": col("amount") > 0,
        "amount_matches": F.abs(amount_diff) < AMOUNT_TOLERANCE,
        "not_in_future": col("order_date") <= run_date,
        "delivered_after_order": col("delivery_date") > col("order_date"),
    }
    invalid_statuses = find_invalid_values(orders, "status", checks["allowed_status"])
    export_json(
        invalid_statuses,
        f"{resolve_output_dir(spark, output_dir)}/unknown_order_statuses",
        run_date,
    )
    return validation_report(orders, checks)


def order_validation_split(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Validate every order version and export valid rows, invalid rows and errors separately."""
    versions = read_raw_table(spark, data_dir, "shop_orders")
    required_columns = [
        "order_id",
        "customer_id",
        "total_amount",
        "status",
        "updated_at",
    ]
    check_schema(versions, required_columns, numeric=["total_amount"]).require_valid()
    versions = checkpoint(versions.distinct())
    checks = order_checks()
    valid_orders, invalid_orders = split_valid(versions, checks)
    error_report = validation_report(versions, checks).filter(col("invalid_rows") > 0)
    output_path = f"{resolve_output_dir(spark, output_dir)}/order_validation"
    run_concurrently(
        spark,
        lambda: export_parquet(valid_orders, f"{output_path}/valid", run_date),
        lambda: export_parquet(invalid_orders, f"{output_path}/invalid", run_date),
        lambda: export_json(error_report, f"{output_path}/errors", run_date),
    )
    return with_checks(
        versions.select("order_id", "updated_at", "total_amount", "status"), checks
    )


def order_quality_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness, uniqueness and validity percentages for the raw order feed."""
    versions = read_table(spark, data_dir, "shop_orders")
    emails = current_customers(spark, data_dir, "email")
    # Aggregate before joining so each email is looked up once per customer, not once per row.
    contact_stats = table_statistics(
        versions.groupBy("customer_id").count().join(emails, "customer_id", "left"),
        customers=F.count("customer_id"),
        filled=total(when(isnotnull("email"), col("count"))),
        valid=total(when(is_email("email"), col("count"))),
    )
    row_count = F.count("*")
    order_count = versions.agg(count_distinct("order_id")).scalar()
    non_null_counts = {name: F.count(name) for name in versions.columns} | {
        "email": contact_stats["filled"]
    }

    def to_percentages(**counts: Column) -> dict[str, Column]:
        return {
            name: 100 * safe_divide(count, row_count) for name, count in counts.items()
        }

    positive_count = count_if(col("total_amount") > 0)
    metric_exprs = {
        "completeness": to_percentages(**non_null_counts),
        "null_values": {
            name: row_count - count for name, count in non_null_counts.items()
        },
        "uniqueness": to_percentages(
            order_id=order_count, customer_id=contact_stats["customers"]
        ),
        "validity": to_percentages(
            email=contact_stats["valid"], total_amount=positive_count
        ),
        "duplicates": {"order_id": row_count - order_count},
        "total_records": {ALL_CHECKS: row_count},
    }
    return metrics.compute_metrics(versions, metric_exprs)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order file rows that reference a missing customer or product."""
    keys = ["line_no", "order_id", "customer_id", "product_id"]
    orders = read_flat_file(spark, data_dir, "orders_raw").select(keys)
    flagged = flag_known_keys(
        orders,
        has_customer=read_flat_file(spark, data_dir, "customers_raw")
        .select("customer_id")
        .dropna(),
        has_product=read_flat_file(spark, data_dir, "products_raw")
        .select("product_id")
        .dropna(),
    )
    return flagged.filter(~col("has_customer") | ~col("has_product"))
