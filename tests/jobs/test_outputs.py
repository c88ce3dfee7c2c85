"""Tests that written outputs are consistent with each job's result, including after a rerun."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, isnotnull

from millrace import plans
from millrace.plans.tables import SCHEMAS
from millrace.sinks.store import LoadStore
from tests.support.tables import rows, read_source_rows, values


@pytest.fixture
def run(spark, odd_tables, tmp_path):
    return lambda job, **options: job(
        spark, odd_tables, output_dir=str(tmp_path), **options
    )


@pytest.fixture
def saved(spark, tmp_path):
    return lambda subdir, file_format="json": spark.read.load(
        str(tmp_path / subdir), file_format
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda store_dir, table_name: LoadStore(
        spark, str(tmp_path / store_dir)
    ).read_all(table_name)


@pytest.mark.parametrize(
    "job",
    [
        plans.active_users_export,
        plans.crm_typed_load,
        plans.daily_analytics_upsert,
        plans.daily_extract_summary,
        plans.dim_customers_load,
        plans.dim_products_load,
        plans.dim_time_load,
        plans.fact_feedback_load,
        plans.fact_orders_load,
        plans.order_fulfilment_load,
        plans.orders_watermark_extract,
        plans.payments_watermark_extract,
        plans.raw_response_landing,
        plans.warehouse_customer_load,
        plans.warehouse_order_load,
    ],
)
def test_job_is_idempotent(run, job):
    assert rows(run(job)) == rows(run(job))


def test_triage_audits_every_non_clean_row(run, saved):
    status_counts = Counter(values(run(plans.customer_error_triage), "status"))
    del status_counts["clean"]
    assert Counter(values(saved("customer_triage/audit"), "status")) == status_counts


def test_valid_and_invalid_orders_are_written_separately(run, saved):
    validated_df = run(plans.order_validation_split)
    key_columns = ["order_id", "updated_at"]
    for name, condition in {"valid": "is_valid", "invalid": "NOT is_valid"}.items():
        written_df = saved(f"order_validation/{name}", "parquet")
        assert rows(written_df, *key_columns) == rows(
            validated_df.filter(condition), *key_columns
        )
    error_counts = dict(
        rows(saved("order_validation/errors"), "check_name", "invalid_rows")
    )
    assert (
        error_counts["valid_amount"] == validated_df.filter("NOT valid_amount").count()
    )


def test_only_valid_payments_are_accepted(run, saved):
    valid_df = run(plans.payment_document_check).filter("is_valid")
    accepted_df = saved("checked_payments/accepted", "parquet")
    assert values(accepted_df, "payload_id") == values(valid_df, "payload_id")


def test_every_payment_is_converted_or_quarantined(run, saved, odd_tables):
    run(plans.document_type_conversion)
    staged_counts = Counter(
        row["source_name"] for row in read_source_rows(odd_tables, "raw_payloads")
    )
    documents_df = saved("plain_payments/documents", "text")
    assert (
        documents_df.count() + saved("plain_payments/set_aside").count()
        == staged_counts["payments"]
    )
    assert documents_df.filter(col("value").contains("$oid")).isEmpty()


def test_each_request_is_written_as_response_or_failure(run, saved):
    outcomes_df = run(plans.rest_retry_outcomes)
    for name, condition in {
        "answers": "succeeded",
        "failures": "NOT succeeded",
    }.items():
        written_df = saved(f"requests/{name}", "parquet")
        assert values(written_df, "request_id") == values(
            outcomes_df.filter(condition), "request_id"
        )


def test_incomplete_pulls_are_reported(run, saved):
    completion_by_pull = dict(
        rows(run(plans.rest_paged_extract), "pull_id", "is_complete")
    )
    reported_ids = values(saved("incomplete_pulls"), "pull_id")
    assert all(
        (pull_id in reported_ids) != is_complete
        for pull_id, is_complete in completion_by_pull.items()
    )


def test_rejected_records_are_written_with_file_path(run, saved):
    counts = dict(rows(run(plans.csv_bad_line_report), "file_path", "rejected_records"))
    assert Counter(values(saved("rejected_records"), "file_path")) == Counter(counts)


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (plans.mixed_format_ingest, "sales_records"),
        (plans.latest_files_scan, "latest_deliveries"),
    ],
)
def test_unioned_tables_match_reported_record_counts(run, saved, job, folder):
    counts = dict(rows(run(job), "file_path", "records"))
    assert Counter(values(saved(folder, "parquet"), "source_file")) == Counter(counts)


def test_missing_source_is_reported_without_blocking_other_sources(
    spark, odd_tables, tmp_path, saved
):
    for name in SCHEMAS.keys() - {"raw_payloads"}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{odd_tables}/{name}.parquet")
    result_df = plans.multi_source_extract(
        spark, str(tmp_path), output_dir=str(tmp_path)
    )
    assert rows(result_df.filter("status != 'success'")) == [("http_api", 0, "error")]
    merged_counts = Counter(values(saved("multi_source/merged", "parquet"), "source"))
    assert merged_counts == Counter(dict(rows(result_df, "source", "records")))
    report_df = saved("multi_source/report")
    assert rows(report_df, "total_records", "failed_sources") == [
        (merged_counts.total(), 1)
    ]
    catalog_df = plans.user_catalog_merge(spark, str(tmp_path))
    assert set(values(catalog_df, "source")) == {"postgres", "csv"}
    plans.user_catalog_statistics(spark, str(tmp_path), output_dir=str(tmp_path))
    sources_df = saved("user_catalog/statistics_sources")
    assert values(sources_df.filter("status = 'error'"), "source") == ["api"]


def test_reloading_customer_file_inserts_nothing(run, stored):
    first_run_counts = Counter(values(run(plans.customers_insert_if_absent), "action"))
    assert set(values(run(plans.customers_insert_if_absent), "action")) == {
        "existing",
        "rejected",
    }
    assert rows(stored("customer_table", "report"))[1:] == [
        (1, first_run_counts.total(), first_run_counts["inserted"]),
        (2, first_run_counts.total(), 0),
    ]


def test_order_load_logs_counts_and_stores_rejected_rows(run, stored, odd_tables):
    fact_ids = set(values(run(plans.warehouse_order_load), "fact_id"))
    rejected_count = len(read_source_rows(odd_tables, "orders_raw")) - len(fact_ids)
    log_df = stored("order_file", "load_log")
    assert rows(log_df, "records_loaded", "records_rejected") == [
        (len(fact_ids), rejected_count)
    ]
    assert stored("order_file", "rejected").count() == rejected_count


def test_fact_foreign_keys_reference_stored_dimensions(run, stored):
    orders_df = run(plans.fact_orders_load)
    reviews_df = run(plans.fact_feedback_load)
    for facts_df, dimension in [
        (orders_df, "customer"),
        (orders_df, "product"),
        (reviews_df, "customer"),
    ]:
        surrogate_key = f"{dimension}_key"
        natural_key = f"{dimension}_id"
        since_column = f"{dimension}_since"
        versions = rows(
            stored(f"dim_{dimension}s", "versions"),
            surrogate_key,
            natural_key,
            "effective_date",
        )
        assert len({version[0] for version in versions}) == len(versions)
        matched_df = facts_df.filter(isnotnull(surrogate_key) | isnotnull(since_column))
        assert (
            set()
            < set(rows(matched_df, surrogate_key, natural_key, since_column))
            <= set(versions)
        )


def test_date_dimension_inserts_only_missing_dates(run):
    dates = values(run(plans.dim_date_load), "full_date")
    extended_df = run(
        plans.dim_date_load, first_day=dates[-9], last_day=dates[0].replace(year=2031)
    )
    assert extended_df.count() == len(dates) + 1 == 4019


def test_quality_history_overwrites_only_requested_partitions(run, saved, tmp_path):
    run_date = values(run(plans.quality_history), "run_date")[0]
    history = rows(saved("quality_history", "parquet"))
    files_before = set(tmp_path.rglob("*.parquet"))
    run(plans.quality_history, first_day=run_date, last_day=run_date)
    replaced_files = files_before - set(tmp_path.rglob("*.parquet"))
    assert {path.parent.name for path in replaced_files} == {f"run_date={run_date}"}
    assert rows(saved("quality_history", "parquet")) == history
