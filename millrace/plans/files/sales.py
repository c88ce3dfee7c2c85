"""Read store sales files in CSV, TSV, JSON, ZIP and Excel formats."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    regexp_replace,
    split,
    struct,
    when,
)

from millrace.functions.columns import alias_columns
from millrace.functions.dates import to_calendar_date
from millrace.functions.json_values import json_integer, json_number, json_text
from millrace.functions.numbers import sum_money, to_money
from millrace.functions.parsing import parse_double
from millrace.operators.conversion import convert_types
from millrace.plans.files.landing import report_skipped
from millrace.plans.tables import RUN_DATE, landed_files
from millrace.quality.files import check_column_types
from millrace.sinks.exports import export_parquet
from millrace.sources.archives import unzip
from millrace.sources.contents import get_cell, is_well_formed_record, cast_cells
from millrace.sources.delimited import read_delimited
from millrace.sources.files import parse_file_name_date, file_extension
from millrace.sources.incremental import filter_after_watermark
from millrace.sources.json_files import read_json_files
from millrace.sources.mixed import read_mixed
from millrace.sources.workbooks import read_workbooks, parse_sheet_columns
from millrace.storage import resolve_output_dir

DAILY_SALES_FILES = "sales/*/sales_%Y%m%d.csv"
ARCHIVE_MEMBER = "sales.csv"
LAST_EXTRACTED_AT = dt.datetime(2025, 6, 25, 12)

SALE_SCHEMA = (
    "transaction_id string, product_name string, quantity bigint, price double"
)
DATED_SALE_SCHEMA = f"{SALE_SCHEMA}, sale_date string"

# Candidate names for a file's timestamp column, in order of preference.
TIME_COLUMNS = ("sale_date", "timestamp", "date", "created_at", "updated_at")
# Expected type of each column in a sales file.
EXPECTED_TYPES = {
    "transaction_id": "text",
    "product_name": "text",
    "quantity": "integer",
    "price": "float",
    "sale_date": "text",
}


def json_files_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Read the JSON sales files into flat, typed rows, and report unreadable files."""
    contents = read_json_files(
        landed_files(spark, data_dir, "sales/**.json", landing_dir)
    )
    report_skipped(contents, "sales_json", output_dir, run_date)
    columns = {
        "source_file": col("file_path"),
        "transaction_id": json_text("record", "$.transaction_id"),
        "product_name": json_text("record", "$.product_name"),
        "quantity": json_integer("record", "$.quantity"),
        "price": json_number("record", "$.price"),
        "sale_date": json_text("record", "$.sale_date"),
        "payment_method": json_text("record", "$.payment.method"),
        "payment_till_number": json_integer("record", "$.payment.till.number"),
    }
    return contents.records().select(*alias_columns(columns))


def zip_archive_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Read the CSV member of every sales archive, and report corrupt and empty archives."""
    archives = landed_files(spark, data_dir, "sales/**.zip", landing_dir)
    contents = read_delimited(unzip(archives, ARCHIVE_MEMBER)).checkpointed()
    report_skipped(contents, "sales_archives", output_dir, run_date)
    return cast_cells(contents.records(), DATED_SALE_SCHEMA, keep=["member_name"])


def workbook_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Read the first worksheet of every sales workbook, and report unreadable workbooks."""
    workbooks = landed_files(spark, data_dir, "sales/**.xlsx", landing_dir)
    contents = read_workbooks(workbooks).checkpointed()
    report_skipped(contents, "sales_workbooks", output_dir, run_date)
    return parse_sheet_columns(contents.records(), DATED_SALE_SCHEMA)


def mixed_format_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Load sales files of all formats into one table, and return each file's load status."""
    files = landed_files(spark, data_dir, "sales/**", landing_dir)
    contents = read_mixed(files, ARCHIVE_MEMBER).checkpointed()
    output_path = f"{resolve_output_dir(spark, output_dir)}/sales_records"
    export_parquet(contents.stacked(), output_path, run_date)
    error = col("problem")
    status = when(error.isNull(), "loaded").when(error == "unsupported", error)
    price = when(is_well_formed_record(), to_money(parse_double(get_cell("price")), 20))
    return contents.rows.groupBy(
        "file_path",
        file_extension().alias("file_type"),
        status.otherwise("unreadable").alias("status"),
    ).agg(
        count_if(is_well_formed_record()).alias("records"),
        sum_money(price).alias("price_sum"),
    )


def store_sales_summary(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Aggregate daily sales per store across all file formats, deduplicating re-sent records.

    Identifying a duplicate requires a transaction ID, so all records without one are counted.
    A missing or unparseable sale date falls back to the date in the file name.
    """
    contents = read_mixed(
        landed_files(spark, data_dir, "sales/*/**", landing_dir), ARCHIVE_MEMBER
    )
    raw_sales = contents.records().select(
        split("file_path", "/")[1].alias("store"),
        parse_file_name_date().alias("file_date"),
        struct("file_path", "record_no").alias("origin"),
        *[get_cell(name).alias(name) for name in EXPECTED_TYPES],
    )
    sales = convert_types(
        raw_sales, {"quantity": "int", "price": "float", "sale_date": "datetime"}
    )
    sale_day = coalesce(to_calendar_date("sale_date"), "file_date").alias("sale_day")
    amount = to_money("price", 12) * col("quantity").try_cast("int")
    # Some formats store numeric codes with a trailing ".0"; strip it so keys match across formats.
    key_columns = ["transaction_id", "product_name"]
    normalized_keys = [
        regexp_replace(name, r"\A(-?[0-9]+)\.0+\z", "$1") for name in key_columns
    ]
    fallback_key = when(isnull("transaction_id"), col("origin"))
    return (
        sales.select(
            "store", sale_day, *normalized_keys, fallback_key, "quantity", "price"
        )
        .distinct()
        .groupBy("store", "sale_day")
        .agg(
            count("*").alias("sales"),
            count_if(amount.isNull()).alias("without_amount"),
            sum_money(amount).alias("revenue"),
        )
    )


def file_watermark_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    watermark: dt.datetime = LAST_EXTRACTED_AT,
) -> DataFrame:
    """Return the rows of the CSV sales files that are newer than the watermark."""
    contents = read_delimited(
        landed_files(spark, data_dir, "sales/**.csv", landing_dir)
    )
    new_records = filter_after_watermark(contents, watermark, TIME_COLUMNS)
    return cast_cells(new_records, SALE_SCHEMA, keep=["time_column", "row_time"])


def dated_sales_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    output_dir: str | None = None,
    run_date: dt.date = RUN_DATE,
) -> DataFrame:
    """Read each store's CSV sales file whose name matches the run date; report skipped files."""
    pattern = run_date.strftime(DAILY_SALES_FILES)
    contents = read_delimited(landed_files(spark, data_dir, pattern, landing_dir))
    report_skipped(contents, "daily_sales", output_dir, run_date)
    return cast_cells(contents.records(), DATED_SALE_SCHEMA)


def file_schema_check(
    spark: SparkSession, data_dir: str, *, landing_dir: str | None = None
) -> DataFrame:
    """Infer each CSV sales file's column types and compare them with the expected schema."""
    contents = read_delimited(
        landed_files(spark, data_dir, "sales/**.csv", landing_dir)
    )
    return check_column_types(contents, EXPECTED_TYPES)
