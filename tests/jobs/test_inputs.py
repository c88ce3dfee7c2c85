"""Tests that CSV, JSON export and landing directory inputs give the same results as source tables.

All customer data is synthetic.
"""

import datetime as dt
import os

import pytest

from millrace import plans, streaming
from millrace.plans.definitions import get_sql_with_dependencies
from millrace.plans.tables import read_table
from millrace.quality.checks import CheckFailedError
from millrace.sinks.exports import export_csv, export_json
from millrace.sinks.store import LoadStore
from millrace.sources.csv_input import CsvInput
from tests.support import models
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    read_source_rows,
    table,
)

CSV_INPUTS = {
    "clean_customers": {"csv": "customers_raw"},
    "customer_error_triage": {"csv": "customers_raw"},
    "customer_quality_metrics": {"csv": "customers_raw"},
    "customer_validation_report": {"csv": "customers_raw"},
    "clean_orders": {"csv": "orders_raw", "customers_csv": "customers_raw"},
    "monthly_orders": {"csv": "orders_raw"},
    "transform_orders": {"csv": "orders_raw"},
    "warehouse_order_load": {"csv": "orders_raw"},
    "clean_products": {"csv": "products_raw"},
    "clean_sales": {"csv": "sales_raw"},
}


@pytest.mark.parametrize("job", CSV_INPUTS)
def test_csv_input(spark, job, odd_tables, empty_tables, tmp_path):
    def make_csv_input(name):
        return CsvInput(
            export_csv(read_table(spark, odd_tables, name), str(tmp_path / name)).path
        )

    inputs = {
        parameter: make_csv_input(name) for parameter, name in CSV_INPUTS[job].items()
    }
    result_df = getattr(plans, job)(spark, empty_tables, **inputs)
    assert_matches_sql(
        result_df.drop("fact_id"), get_sql_with_dependencies(job), odd_tables
    )


def test_json_export_input(spark, odd_tables, empty_tables, tmp_path):
    export = export_json(
        read_table(spark, odd_tables, "web_events"), str(tmp_path / "events")
    )
    result_df = plans.event_document_extract(
        spark, empty_tables, json_export=export.path
    )
    assert_matches_sql(
        result_df, get_sql_with_dependencies("event_document_extract"), odd_tables
    )


@pytest.mark.parametrize(
    "job", ["delivery_files_union", "zip_archive_scan", "dated_sales_scan"]
)
def test_landing_dir_input(spark, job, odd_tables, empty_tables, tmp_path):
    for path, modified_at, content in map(
        dict.values, read_source_rows(odd_tables, "landed_files")
    ):
        if content is not None:
            (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / path).write_bytes(content)
            os.utime(
                tmp_path / path, (0, modified_at.replace(tzinfo=dt.UTC).timestamp())
            )
    result_df = getattr(plans, job)(spark, empty_tables, landing_dir=str(tmp_path))
    assert_same_rows(result_df, getattr(models, job)(odd_tables))


def test_landing_dir_jobs_report_zero_byte_files(spark, empty_tables, tmp_path):
    log_path = "deliveries/Орёл 1+1/a.csv"
    sales_path = "sales/x/b.csv"
    noon = dt.datetime(2025, 6, 30, 12)
    for path in (tmp_path / "in" / log_path, tmp_path / "in" / sales_path):
        path.parent.mkdir(parents=True)
        path.touch()
        os.utime(path, (0, noon.replace(tzinfo=dt.UTC).timestamp()))

    def run_job(job, **options):
        return job(spark, empty_tables, landing_dir=f"{tmp_path}/in", **options)

    manifest_rows = rows(
        run_job(plans.file_manifest),
        "file_path",
        "size_bytes",
        "modified_at",
        "row_count",
    )
    assert manifest_rows == [(log_path, 0, noon, 0), (sales_path, 0, noon, 0)]
    assert rows(run_job(plans.csv_header_audit), "file_path") == [(log_path,)]
    assert rows(run_job(plans.mixed_format_ingest), "file_path", "status") == [
        (sales_path, "unreadable")
    ]
    assert rows(run_job(plans.latest_files_scan), "file_path", "place", "records") == [
        (log_path, 1, 0)
    ]
    run_job(plans.delivery_files_union, output_dir=str(tmp_path))
    skipped_df = spark.read.json(f"{tmp_path}/skipped_files/deliveries")
    assert rows(skipped_df, "file_path", "problem") == [(log_path, "empty")]
    for _ in range(2):
        streaming.stream_delivery_files(spark, f"{tmp_path}/in", str(tmp_path))
    stream_skipped_df = LoadStore(spark, f"{tmp_path}/delivery_logs").read_all(
        "skipped_files"
    )
    assert rows(stream_skipped_df) == [(log_path, "empty")]


def test_empty_landing_dir_returns_no_rows(spark, empty_tables, tmp_path):
    assert (
        rows(plans.delivery_files_union(spark, empty_tables, landing_dir=str(tmp_path)))
        == []
    )


def test_lines_with_extra_fields_are_skipped_and_reported(
    spark, empty_tables, tmp_path
):
    lines = [
        "customer_id;email;full_name;age;city;gender;phone;registration_date",
        "1;A@shop.test;Анна;30;;Ж;89160000001;2024-01-02",
        "1;a@shop.test;Анна;31;;Ж;;",
        "2;b@shop.test;Борис;40;Тверь;М;;;лишнее",
    ]
    (tmp_path / "in.csv").write_bytes("\n".join(lines).encode("cp1251"))
    source = CsvInput(str(tmp_path / "in.csv"), ";", "cp1251")
    cleaned_df = plans.clean_customers(
        spark, empty_tables, csv=source, output_dir=str(tmp_path)
    )
    assert rows(cleaned_df) == [
        (
            1,
            "a@shop.test",
            "Анна",
            30,
            "Unknown",
            "female",
            "+79160000001",
            dt.date(2024, 1, 2),
        )
    ]
    report_df = spark.read.json(f"{tmp_path}/clean_customers/report")
    assert rows(
        report_df, "rows_read", "rows_kept", "rows_removed", "lines_skipped"
    ) == [(2, 1, 1, 1)]
    skipped_df = spark.read.json(f"{tmp_path}/clean_customers/skipped_lines")
    assert rows(skipped_df, "raw") == [(lines[3],)]


def test_missing_column_fails_validation(spark, empty_tables, tmp_path):
    (tmp_path / "in.csv").write_text(
        "customer_id,email,full_name,age,phone\n1,a@shop.test,Ann,30,+70000000000\n"
    )
    report_df = plans.customer_validation_report(
        spark, empty_tables, csv=CsvInput(str(tmp_path))
    )
    assert rows(report_df, "pass_rate", "overall_score", "verdict")[0] == (
        1,
        0.7,
        "FAILED",
    )


def test_type_mismatch_only_warns(spark, tmp_path):
    schema = """customer_id bigint, email string, full_name string, age string, city string,
        phone string"""
    customers_df = table(
        schema, (1, "a@shop.test", "Ann", "30", "Kazan", "+70000000000")
    )
    customers_df.write.parquet(str(tmp_path / "customers_raw.parquet"))
    plans.customer_validation_report(spark, str(tmp_path), output_dir=str(tmp_path))
    report = spark.read.json(str(tmp_path / "customer_validation")).first()
    assert report["verdict"] == "PASSED"
    assert report["structure_warnings"] == ["column age is string, not double"]


def test_orders_with_non_numeric_amount_fail_schema_validation(spark, tmp_path):
    table("order_id int, total_amount string").write.parquet(
        str(tmp_path / "shop_orders.parquet")
    )
    with pytest.raises(CheckFailedError, match=r"customer_id is missing.*not numeric"):
        plans.order_validation_split(spark, str(tmp_path))
