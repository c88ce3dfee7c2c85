"""Validate and score the cleaned point-of-sale file."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from millrace.functions.columns import alias_columns, all_of, make_struct
from millrace.functions.predicates import in_range, is_email
from millrace.plans.cleaning.sales import cleaned_sales
from millrace.plans.rules import MIN_PRICE
from millrace.plans.tables import RUN_DATE, read_flat_file
from millrace.quality import metrics
from millrace.sinks.exports import export_json
from millrace.sources.csv_input import CsvInput
from millrace.storage import checkpoint, resolve_output_dir

# Quality score weights for completeness and transaction ID uniqueness.
COMPLETENESS_WEIGHT, UNIQUENESS_WEIGHT = 0.4, 0.6


def sales_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: CsvInput | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Validate and score the cleaned sales in one pass, and export both reports as JSON."""
    sales = cleaned_sales(read_flat_file(spark, data_dir, "sales_raw", csv))
    checks = {
        "valid_price": in_range("price", lower=MIN_PRICE),
        "valid_email": is_email("email"),
        "valid_date": in_range("sale_date", upper=run_date),
    }
    is_valid = all_of(checks.values())
    validation_metrics = {
        "total_records": count("*"),
        **{name: count_if(check) for name, check in checks.items()},
        "valid_records": count_if(is_valid),
        "pass_rate": metrics.validity(is_valid),
    }
    completeness = metrics.completeness(sales.columns)
    uniqueness = metrics.uniqueness("transaction_id")
    scores = {
        "completeness": completeness,
        "uniqueness": uniqueness,
        "quality_score": COMPLETENESS_WEIGHT * completeness
        + UNIQUENESS_WEIGHT * uniqueness,
    }
    column_completeness = make_struct(
        **{name: metrics.completeness(name) for name in sales.columns}
    )
    report = checkpoint(
        sales.agg(
            *alias_columns(
                {
                    **validation_metrics,
                    **scores,
                    "column_completeness": column_completeness,
                }
            )
        )
    )
    output_path = f"{resolve_output_dir(spark, output_dir)}/sales_quality"
    export_json(
        report.select(*validation_metrics), f"{output_path}/validation", run_date
    )
    export_json(
        report.select(*scores, "column_completeness"),
        f"{output_path}/metrics",
        run_date,
    )
    return report.select(*validation_metrics, *scores)
