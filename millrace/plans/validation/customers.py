"""Validate and score the customer file and the legacy CRM customer dump."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit

from millrace.functions.columns import alias_columns, make_struct
from millrace.functions.predicates import (
    EMAIL_PATTERN,
    PHONE_PATTERN,
    all_not_null,
    in_range,
    is_allowed,
    is_email,
    is_phone,
)
from millrace.functions.text import matches
from millrace.operators.frames import (
    explode_records,
    as_schema,
    conform_to_schema,
    nans_to_nulls,
    aggregate_to_rows,
)
from millrace.plans.rules import AGE_RANGE
from millrace.plans.tables import (
    RUN_DATE,
    SCHEMAS,
    read_flat_file,
    read_raw_table,
    read_table,
)
from millrace.quality import metrics
from millrace.quality.checks import (
    ALL_CHECKS,
    ValidationLayer,
    check_schema,
    flag_unique,
    layered_report,
)
from millrace.sinks.exports import export_json
from millrace.sources.csv_input import CsvInput, read_csv
from millrace.storage import resolve_output_dir

# Columns the customer file must have to pass schema validation.
REQUIRED_COLUMNS = ("customer_id", "email", "full_name", "age", "city", "phone")
# Cities the shop serves, and the minimum customer age.
SERVED_CITIES = ("Moscow", "SPB", "Kazan", "Ekaterinburg", "Novosibirsk")
ADULT_AGE = 18

# Validation layer weights, and the combined pass rate each layer must exceed.
LAYER_WEIGHTS = {"structure": 0.3, "domain": 0.4, "business": 0.3}
PASS_THRESHOLD = 0.8
# Quality score weights, and the minimum metric values for the GOOD and WARN grades.
SCORE_WEIGHTS = {"completeness": 0.4, "uniqueness": 0.3, "validity": 0.3}
GRADE_THRESHOLDS = {"completeness": (1.0, 0.8), "validity": (0.9, 0.7)}

# Expected format (regex) for each string column in the customer dump.
DUMP_PATTERNS = {
    "email": EMAIL_PATTERN,
    "phone": PHONE_PATTERN,
    "registration_date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "last_purchase_date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "total_purchases": "[0-9]+",
    "age": "[0-9]+",
    "total_amount_spent": r"[0-9]+(?:\.[0-9]{1,2})?",
}


def validate_customers(customers: DataFrame) -> DataFrame:
    """Run schema, domain and business rule checks, treating missing columns as all null."""
    schema = as_schema(SCHEMAS["customers_raw"])
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    schema_result = check_schema(customers, REQUIRED_COLUMNS, expected_types)
    flagged = flag_unique(
        nans_to_nulls(conform_to_schema(customers, schema)), "customer_id"
    )
    domain_checks = {
        "valid_email": is_email("email"),
        "valid_phone": is_phone("phone"),
        "valid_age_range": in_range("age", *AGE_RANGE),
        "required_fields": all_not_null(["customer_id", "email", "full_name"]),
        "unique_id": col("is_unique"),
    }
    business_checks = {
        "is_adult": in_range("age", ADULT_AGE, allow_null=True),
        "valid_city": is_allowed("city", SERVED_CITIES, allow_null=True),
        "has_valid_email": is_email("email"),
    }
    layers = {
        "domain": ValidationLayer(LAYER_WEIGHTS["domain"], domain_checks),
        "business": ValidationLayer(LAYER_WEIGHTS["business"], business_checks),
    }
    schema_issues = {
        "structure_errors": lit(list(schema_result.errors)).cast("array<string>"),
        "structure_warnings": lit(list(schema_result.warnings)).cast("array<string>"),
    }
    report = layered_report(
        flagged, schema_result, LAYER_WEIGHTS["structure"], layers, PASS_THRESHOLD
    )
    return report.withColumns(schema_issues)


def customer_validation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: CsvInput | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Run all three validation layers on the customer file and export the report as JSON."""
    if csv is None:
        customers = read_raw_table(spark, data_dir, "customers_raw")
    else:
        customers = read_csv(
            spark, csv, SCHEMAS["customers_raw"], allow_missing=True
        ).rows
    output_path = f"{resolve_output_dir(spark, output_dir)}/customer_validation"
    exported = export_json(validate_customers(customers), output_path, run_date)
    return exported.read().drop("structure_errors", "structure_warnings")


def customer_quality_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    csv: CsvInput | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Compute the customer file's quality metrics in one pass, export as JSON and grade them."""
    customers = read_flat_file(spark, data_dir, "customers_raw", csv).drop("line_no")
    uniqueness = {name: metrics.uniqueness(name) for name in ("customer_id", "email")}
    validity = {
        name: metrics.validity(check) for name, check in _value_checks().items()
    }
    dimension_scores = {
        "completeness": metrics.completeness(customers.columns),
        "uniqueness": uniqueness["customer_id"],
        "validity": metrics.mean_score(list(validity.values())),
    }
    row_score = _row_scores()["quality_score"]
    report = metrics.quality_report(
        customers,
        "customers",
        uniqueness=make_struct(**uniqueness),
        validity=make_struct(**validity),
        weighted_score=metrics.weighted_score(dimension_scores, SCORE_WEIGHTS),
        row_score=make_struct(
            mean=avg(row_score), least=F.min(row_score), greatest=F.max(row_score)
        ),
    )
    output_path = f"{resolve_output_dir(spark, output_dir)}/customer_quality"
    return _grade_metrics(export_json(report, output_path, run_date).read())


def row_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer row from 0 to 100 on completeness and validity."""
    customers = read_flat_file(spark, data_dir, "customers_raw")
    return customers.select("line_no", "customer_id", *alias_columns(_row_scores()))


def format_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each string column in the customer dump matches its expected format."""
    aggregates = [
        make_struct(
            column_name=name,
            matching_rows=count_if(matches(name, pattern)),
            consistency=metrics.consistency(name, pattern, whole=True),
        )
        for name, pattern in DUMP_PATTERNS.items()
    ]
    return aggregate_to_rows(read_table(spark, data_dir, "crm_customers"), aggregates)


def _value_checks() -> dict[str, Column]:
    return {"email": is_email("email"), "age": in_range("age", *AGE_RANGE)}


def _row_scores() -> dict[str, Column]:
    return metrics.row_scores(["email", "age", "city"], list(_value_checks().values()))


def _grade_metrics(report: DataFrame) -> DataFrame:
    def make_metric_record(metric: str, subject: str, value: Column) -> Column:
        thresholds = GRADE_THRESHOLDS.get(metric)
        grade = (
            metrics.grade(value, *thresholds)
            if thresholds
            else lit(None).cast("string")
        )
        return make_struct(
            metric=metric, subject=subject, metric_value=value, grade=grade
        )

    column_metrics = [
        make_metric_record(metric, subject, col(metric)[subject])
        for metric in SCORE_WEIGHTS
        for subject in report.schema[metric].dataType.names
    ]
    overall_metrics = [
        make_metric_record("duplicates", ALL_CHECKS, col("duplicate_share")),
        make_metric_record("weighted_score", ALL_CHECKS, col("weighted_score")),
        make_metric_record("report_score", ALL_CHECKS, col("report_score")),
    ]
    return explode_records(report, column_metrics + overall_metrics)
