"""Clean, repair and standardise the customer file."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, isnull

from millrace.functions.columns import holds
from millrace.functions.predicates import in_range, is_email
from millrace.functions.text import (
    concat_text,
    remove_special,
    replace_values,
    standardize_text,
)
from millrace.operators.conversion import split_column
from millrace.operators.duplicates import deduplicate
from millrace.operators.filters import filter_range
from millrace.operators.frames import nans_to_nulls, other_columns
from millrace.operators.missing import Constant, handle_missing
from millrace.operators.quantiles import median_value
from millrace.plans.rules import AGE_RANGE, normalize_phone, normalize_email
from millrace.plans.tables import RUN_DATE, SCHEMAS, read_flat_file
from millrace.quality.profile import Step, measure_step_impact
from millrace.quality.triage import TriageRule, Triage, triage
from millrace.session import run_concurrently
from millrace.sinks.exports import ExportError, export_counts, export_csv, export_json
from millrace.sources.csv_input import CsvInput, read_csv
from millrace.storage import checkpoint, resolve_output_dir

# Maps Latin and Cyrillic gender labels to canonical values.
GENDER_MAPPING = {
    "M": "male",
    "Male": "male",
    "М": "male",
    "м": "male",
    "F": "female",
    "Female": "female",
    "Ж": "female",
    "ж": "female",
}

# Cleaning steps that determine which rows are retained, in execution order.
CLEANING_STEPS: dict[str, Step] = {
    "load": nans_to_nulls,
    "deduplicate": lambda df: checkpoint(deduplicate(df, "customer_id", "line_no")),
    "fill": lambda df: handle_missing(
        df, {"age": "median", "city": Constant("Unknown")}
    ),
    "age_range": lambda df: filter_range(df, "age", *AGE_RANGE),
}


def cleaned_customers(customers: DataFrame) -> DataFrame:
    """Run the cleaning steps, then normalise email, gender and phone."""
    for step in CLEANING_STEPS.values():
        customers = step(customers)
    normalized_columns = {
        "email": normalize_email(),
        "gender": replace_values("gender", GENDER_MAPPING),
        "phone": normalize_phone(),
    }
    return customers.withColumns(normalized_columns).drop("line_no")


def clean_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: CsvInput | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Clean the customer file and write one standardised row per retained customer as CSV.

    Also writes a report of rows read, kept and removed. CSV input lines with extra fields are
    skipped and written alongside the report.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir)}/clean_customers"
    if csv is None:
        customers, skipped_count = read_flat_file(spark, data_dir, "customers_raw"), 0
    else:
        customers, rejected = read_csv(
            spark, csv, SCHEMAS["customers_raw"], position="line_no"
        )
        skipped_count = export_json(rejected, f"{job_dir}/skipped_lines", run_date).rows
    export, input_count = run_concurrently(
        spark,
        lambda: export_csv(
            cleaned_customers(customers), f"{job_dir}/customers", run_date
        ),
        customers.count,
    )
    counts = {
        "rows_read": input_count,
        "rows_kept": export.rows,
        "rows_removed": input_count - export.rows,
    }
    export_counts(
        spark, {**counts, "lines_skipped": skipped_count}, f"{job_dir}/report", run_date
    )
    return export.read()


def cleaning_step_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each customer cleaning step affects row, null and duplicate counts."""
    customers = read_flat_file(spark, data_dir, "customers_raw")
    return measure_step_impact(
        customers, CLEANING_STEPS, other_columns(customers, "line_no")
    )


def triage_customers(
    customers: DataFrame, all_customers: DataFrame | None = None
) -> Triage:
    """Detect errors in customer rows and apply automatic fixes where available.

    Missing ages are imputed with the median. If ``customers`` is a subset, pass ``all_customers``
    to use the median of the full dataset.
    """
    median_age = median_value(
        customers if all_customers is None else all_customers, "age"
    )
    has_at_sign = holds(col("email").contains("@"))
    rules = [
        TriageRule(
            "email_format", "email", has_at_sign & ~is_email("email"), normalize_email()
        ),
        TriageRule("email_invalid", "email", ~has_at_sign),
        TriageRule("age_outlier", "age", ~in_range("age", *AGE_RANGE, allow_null=True)),
        TriageRule("age_missing", "age", isnull("age"), median_age),
    ]
    return triage(customers, rules, tidy={"phone": normalize_phone()})


def customer_error_triage(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: CsvInput | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Classify customer errors, apply fixes, quarantine unfixable rows and write an audit log."""
    job_dir = f"{resolve_output_dir(spark, output_dir)}/customer_triage"
    customers = read_flat_file(spark, data_dir, "customers_raw", csv)
    result = triage_customers(customers).checkpointed()
    input_count, passed, quarantined, _ = run_concurrently(
        spark,
        customers.count,
        lambda: export_csv(result.passed(), f"{job_dir}/passed", run_date),
        lambda: export_csv(result.quarantined(), f"{job_dir}/quarantine", run_date),
        lambda: export_json(
            result.audit(["line_no", "customer_id"]), f"{job_dir}/audit", run_date
        ),
    )
    if passed.rows + quarantined.rows != input_count:
        raise ExportError(
            f"{passed.rows} passed and {quarantined.rows} quarantined rows are not {input_count}"
        )
    errors = array_join("errors", ",").alias("errors")
    return result.rows.select(
        "line_no", "customer_id", errors, "status", "email", "age", "phone"
    )


def customer_audit_log(
    spark: SparkSession, data_dir: str, *, csv: CsvInput | None = None
) -> DataFrame:
    """List every value changed by triage fixes, so that changes can be reviewed or reverted."""
    customers = read_flat_file(spark, data_dir, "customers_raw", csv)
    return triage_customers(customers).changes(["line_no", "customer_id"])


def standardize_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive standardised name variants, split the email and concatenate the contact fields."""
    customers = read_flat_file(spark, data_dir, "customers_raw")
    return split_column(customers, "email", "@", ["email_user", "email_domain"]).select(
        "line_no",
        standardize_text("full_name", ["strip", "uppercase"]).alias("name_upper"),
        standardize_text("full_name", ["strip", "title"]).alias("name_title"),
        standardize_text("full_name", ["lowercase", "remove_whitespace"]).alias(
            "name_compact"
        ),
        remove_special("full_name").alias("name_ascii"),
        "email_user",
        "email_domain",
        concat_text(["full_name", "city", "phone"], ", ").alias("contact"),
    )
