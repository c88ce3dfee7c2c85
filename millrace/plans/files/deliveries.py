"""Audit and read the couriers' delivery logs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnotnull, isnull, split

from millrace.plans.files.landing import report_skipped
from millrace.plans.tables import AS_OF, RUN_DATE, landed_files
from millrace.quality.files import validate_headers
from millrace.sinks.exports import export_parquet
from millrace.sources.archives import decompress
from millrace.sources.contents import FileContents, is_well_formed_record, cast_cells
from millrace.sources.delimited import read_delimited
from millrace.sources.files import select_latest_files
from millrace.storage import resolve_output_dir, materialize

UNCOMPRESSED_LOGS_GLOB = "deliveries/**.csv"
ALL_LOGS_GLOB = "deliveries/**.{csv,csv.gz,csv.bz2}"

DELIVERY_SCHEMA = """delivery_id bigint, order_id bigint, courier_id bigint,
    pickup_time timestamp_ntz, delivery_time timestamp_ntz, status string,
    delivery_duration_minutes int, note string"""

# Required log columns, and the strings that couriers use to represent null.
REQUIRED_COLUMNS = (
    "delivery_id",
    "order_id",
    "courier_id",
    "pickup_time",
    "delivery_time",
    "status",
    "delivery_duration_minutes",
)
NULL_TOKENS = ("", "NA", "N/A", "null")


def parse_deliveries(contents: FileContents) -> DataFrame:
    """Parse delivery log records into typed rows, matching columns by header name."""
    return cast_cells(contents.records(), DELIVERY_SCHEMA, NULL_TOKENS)


def delivery_logs(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    pattern: str = ALL_LOGS_GLOB,
) -> FileContents:
    """Read and parse the delivery logs, decompressing them where needed."""
    return read_delimited(
        decompress(landed_files(spark, data_dir, pattern, landing_dir))
    )


def delivery_files_union(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    pattern: str = ALL_LOGS_GLOB,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Union the delivery logs into one typed table, handling schema drift; report skipped files."""
    rows = delivery_logs(spark, data_dir, landing_dir, pattern).rows
    records_and_errors = rows.filter(is_well_formed_record() | isnotnull("problem"))
    typed_rows = materialize(
        cast_cells(records_and_errors, DELIVERY_SCHEMA, NULL_TOKENS, keep=["problem"])
    )
    contents = FileContents(typed_rows.withColumnRenamed("source_file", "file_path"))
    report_skipped(contents, "deliveries", output_dir, run_date)
    return typed_rows.filter(isnull("problem")).drop("problem")


def csv_header_audit(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Check each delivery log's header for missing and duplicate columns before it is loaded."""
    files = landed_files(spark, data_dir, UNCOMPRESSED_LOGS_GLOB, landing_dir)
    return validate_headers(
        read_delimited(files, allow_repeated_names=True), REQUIRED_COLUMNS
    )


def latest_files_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    as_of: dt.datetime = AS_OF,
    days: int = 7,
    files_per_depot: int = 5,
) -> DataFrame:
    """Export each depot's latest logs in the lookback window as one table; list the files used."""
    logs = landed_files(spark, data_dir, "deliveries/*/*.csv", landing_dir)
    logs_with_depot = logs.withColumn("depot", split("file_path", "/")[1])
    latest_logs = select_latest_files(
        logs_with_depot, as_of - dt.timedelta(days=days), files_per_depot, "depot"
    )
    contents = read_delimited(latest_logs).checkpointed()
    output_path = f"{resolve_output_dir(spark, output_dir)}/latest_deliveries"
    export_parquet(contents.stacked(), output_path, as_of.date())
    rows_by_file = contents.rows.groupBy("file_path", "depot", "place", "modified_at")
    return rows_by_file.agg(count_if(is_well_formed_record()).alias("records"))
