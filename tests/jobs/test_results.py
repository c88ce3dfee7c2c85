"""Tests that jobs match their SQL or Python reference on sample, edge-case and empty tables."""

import pytest

from millrace import plans
from millrace.plans.definitions import get_sql_with_dependencies, statement_files
from millrace.sinks.exports import ExportError
from tests.support import models
from tests.support.odd_tables import write_tables
from tests.support.plans import assert_scalable_plan
from tests.support.tables import assert_matches_sql, assert_same_rows, check_in_parallel

SQL_REFERENCE_JOBS = [job for job in plans.__all__ if job in statement_files()]
PYTHON_REFERENCE_JOBS = [job for job in plans.__all__ if hasattr(models, job)]
APPROXIMATE_JOBS = [
    "approx_event_profile",
    "approx_outlier_fences",
    "approx_trailing_visitors",
    "feedback_sentiment_score",
]
# Surrogate keys can be any unique numbers, so the warehouse tests check them instead.
SURROGATE_KEYS = ["customer_key", "product_key", "version_id", "fact_id"]
NEVER_EMPTY_JOBS = ["active_users_export", "api_posts_export", "user_catalog_merge"]


@pytest.fixture
def folders(job, all_tables, empty_tables):
    return [
        data_dir
        for data_dir in all_tables
        if data_dir != empty_tables or job not in NEVER_EMPTY_JOBS
    ]


def test_every_job_is_covered():
    assert sorted(
        SQL_REFERENCE_JOBS + PYTHON_REFERENCE_JOBS + APPROXIMATE_JOBS
    ) == sorted(plans.__all__)


@pytest.mark.parametrize("job", SQL_REFERENCE_JOBS)
def test_job_matches_sql_reference(spark, job, folders):
    def check(data_dir):
        result_df = assert_scalable_plan(getattr(plans, job)(spark, data_dir))
        assert_matches_sql(
            result_df.drop(*SURROGATE_KEYS), get_sql_with_dependencies(job), data_dir
        )

    check_in_parallel(check, folders)


@pytest.mark.parametrize("job", PYTHON_REFERENCE_JOBS)
def test_job_matches_python_reference(spark, job, folders):
    def check(data_dir):
        assert_same_rows(
            assert_scalable_plan(getattr(plans, job)(spark, data_dir)),
            getattr(models, job)(data_dir),
        )

    check_in_parallel(check, folders)


@pytest.mark.parametrize("job", NEVER_EMPTY_JOBS)
def test_empty_export_raises(spark, job, empty_tables):
    with pytest.raises(ExportError, match="is empty"):
        getattr(plans, job)(spark, empty_tables)


def test_orders_are_retained_when_amount_cannot_be_imputed(spark, tmp_path):
    row = {"line_no": 1, "customer_id": 1}
    data_dir = write_tables(tmp_path, orders_raw=[row], customers_raw=[row])
    assert_same_rows(
        plans.clean_orders(spark, data_dir).select("line_no", "amount"), [(1, None)]
    )


def test_only_sales_with_transaction_id_are_deduplicated(spark, tmp_path):
    header = "transaction_id,product_name,quantity,price"
    sales_by_store = {
        "a": [",pen,1,5", ",cup,1,5", ",cup,1,5"],
        "b": ["7,pen,1,5", "7,cup,1,5", "7,cup,1,5"],
    }
    files = [
        {
            "file_path": f"sales/{store}/x.csv",
            "file_bytes": "\n".join([header, *lines]).encode(),
        }
        for store, lines in sales_by_store.items()
    ]
    summary_df = plans.store_sales_summary(
        spark, write_tables(tmp_path, landed_files=files)
    )
    assert_same_rows(
        summary_df.select("store", "sales", "revenue"), [("a", 3, 15), ("b", 2, 10)]
    )


@pytest.mark.parametrize(
    ("finite_only", "expected"), [(False, [0, 0, 0, None]), (True, [0, 0.5, 1, None])]
)
def test_scaling_range_includes_infinity_unless_finite_only(
    spark, tmp_path, finite_only, expected
):
    orders = [
        {"line_no": n, "amount": x} for n, x in enumerate([0, 5, 10, float("inf")])
    ]
    data_dir = write_tables(tmp_path, orders_raw=orders)
    scaled_df = plans.transform_orders(spark, data_dir, finite_only=finite_only)
    assert_same_rows(scaled_df.select("line_no", "amount_scaled"), enumerate(expected))
