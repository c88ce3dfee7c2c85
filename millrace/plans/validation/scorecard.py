"""Compute a data quality score for each flat file, plus an overall score."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from millrace.functions.columns import alias_columns, all_of
from millrace.functions.predicates import in_range, is_allowed, is_email
from millrace.operators.unions import union_by_name
from millrace.plans.rules import AGE_RANGE, FILE_STATUSES, MIN_PRICE
from millrace.plans.tables import RUN_DATE, read_flat_file
from millrace.plans.validation.customers import SCORE_WEIGHTS
from millrace.quality import metrics
from millrace.sinks.exports import export_json
from millrace.storage import checkpoint, resolve_output_dir


def quality_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Score the customer, order, product and sales files on the same metrics and export as JSON.

    A file's validity is the fraction of its rows that pass all its checks. The overall score is
    the mean of the per-file scores.
    """
    has_valid_price = in_range("price", lower=MIN_PRICE)
    datasets = {
        "customers_raw": (
            "customer_id",
            [is_email("email"), in_range("age", *AGE_RANGE)],
        ),
        "orders_raw": (
            "order_id",
            [is_allowed("status", FILE_STATUSES), col("amount") > 0],
        ),
        "products_raw": (
            ["product_id", "catalog_date"],
            [has_valid_price, in_range("stock", lower=0)],
        ),
        "sales_raw": (
            "transaction_id",
            [has_valid_price, in_range("sale_date", upper=run_date)],
        ),
    }
    dataset_reports = []
    for name, (key, checks) in datasets.items():
        df = read_flat_file(spark, data_dir, name).drop("line_no")
        dimension_scores = {
            "completeness": metrics.completeness(df.columns),
            "uniqueness": metrics.uniqueness(key),
            "validity": metrics.validity(all_of(checks)),
        }
        aggregates = {
            "dataset": lit(name),
            "total_records": count("*"),
            **dimension_scores,
        }
        score = metrics.weighted_score(dimension_scores, SCORE_WEIGHTS).alias(
            "quality_score"
        )
        dataset_reports.append(df.agg(*alias_columns(aggregates), score))
    scores = checkpoint(union_by_name(dataset_reports))
    scorecard = scores.withColumn(
        "overall_score", scores.agg(avg("quality_score")).scalar()
    )
    output_path = f"{resolve_output_dir(spark, output_dir)}/quality_scorecard"
    return export_json(scorecard, output_path, run_date).read()
