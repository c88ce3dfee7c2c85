"""Validate the exported payment documents and convert them to plain JSON."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from millrace.functions.json_values import is_object
from millrace.plans.tables import RUN_DATE, read_payloads
from millrace.quality.documents import FieldRule, find_violations
from millrace.session import run_concurrently
from millrace.sinks.exports import export_json, export_lines, export_parquet
from millrace.sources.documents import with_document
from millrace.sources.wrappers import find_type_wrappers, unwrap_extended_json
from millrace.storage import checkpoint, resolve_output_dir

# Validation rules for payment fields. Violations are reported in this order.
PAYMENT_FIELDS = (
    FieldRule("payment_id", "string"),
    FieldRule("order_id", "integer"),
    FieldRule("amount", "decimal"),
    FieldRule("payment_date", "date"),
    FieldRule("status", "string"),
    FieldRule("created_at", "date", required=False),
    FieldRule("updated_at", "date", required=False),
)


def payment_document_check(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Validate required fields and types, and export accepted and rejected payments separately."""
    payments = with_document(read_payloads(spark, data_dir, "payments"))
    violations = find_violations("document", PAYMENT_FIELDS).alias("violations")
    validated = checkpoint(payments.select("payload_id", "body", violations))
    is_valid = size("violations") == 0
    accepted = validated.filter(is_valid).drop("violations")
    rejected = validated.filter(~is_valid)
    output_path = f"{resolve_output_dir(spark, output_dir)}/checked_payments"
    run_concurrently(
        spark,
        lambda: export_parquet(accepted, f"{output_path}/accepted", run_date),
        lambda: export_parquet(rejected, f"{output_path}/rejected", run_date),
    )
    return validated.select("payload_id", "violations", is_valid.alias("is_valid"))


def document_type_conversion(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Export each payment as plain JSON and return the replaced Extended JSON type wrappers.

    Payloads that are not JSON objects are exported separately.
    """
    payments = read_payloads(spark, data_dir, "payments").select("payload_id", "body")
    parsed = checkpoint(with_document(payments))
    is_document = is_object("document")
    documents = parsed.filter(is_document)
    rejected = parsed.filter(~is_document).drop("document")
    output_path = f"{resolve_output_dir(spark, output_dir)}/plain_payments"
    wrappers, *_ = run_concurrently(
        spark,
        lambda: find_type_wrappers(documents, "payload_id"),
        lambda: export_lines(
            documents.select(unwrap_extended_json("body")),
            f"{output_path}/documents",
            run_date,
        ),
        lambda: export_json(rejected, f"{output_path}/set_aside", run_date),
    )
    return wrappers
