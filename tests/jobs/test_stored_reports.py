"""Tests that reports from a warehouse loaded in two date ranges match those from source tables."""

import datetime as dt
import re

import pytest

from millrace import plans
from millrace.plans.definitions import get_sql_with_dependencies
from tests.support import models
from tests.support.plans import get_query_plan
from tests.support.tables import assert_matches_sql, assert_same_rows

MISSING_DATA_DIR = "no such folder"


@pytest.fixture(scope="module")
def warehouse(spark, odd_tables, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    split_date = dt.date(2025, 1, 1)
    plans.warehouse_dashboard(
        spark, odd_tables, last_day=split_date, output_dir=warehouse_dir
    )
    plans.warehouse_dashboard(
        spark, odd_tables, first_day=split_date, output_dir=warehouse_dir
    )
    return warehouse_dir


@pytest.mark.parametrize(
    "report", ["revenue_by_city", "top_cities", "segment_revenue", "trailing_kpis"]
)
def test_published_reports_match_sql_reference(spark, warehouse, odd_tables, report):
    published_df = spark.read.parquet(f"{warehouse}/dashboard/{report}").drop(
        "run_date"
    )
    assert_matches_sql(published_df, get_sql_with_dependencies(report), odd_tables)


def test_report_only_dashboard_does_not_require_source_tables(
    spark, warehouse, odd_tables
):
    panels_df = plans.warehouse_dashboard(
        spark, MISSING_DATA_DIR, report_only=True, output_dir=warehouse
    )
    assert_same_rows(panels_df, models.warehouse_dashboard(odd_tables))


def test_year_filter_uses_partition_pruning_and_predicate_pushdown(
    spark, warehouse, odd_tables
):
    warehouse_plan = get_query_plan(
        plans.revenue_by_city(
            spark, MISSING_DATA_DIR, year=2024, warehouse_dir=warehouse
        )
    )
    assert re.search(
        r"PartitionFilters: .* >= 2024-01\).* <= 2024-12\)", warehouse_plan
    )
    source_plan = get_query_plan(plans.revenue_by_city(spark, odd_tables, year=2024))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_date,2024-01-01", source_plan
    )
    assert re.search(r"PushedFilters: .*LessThan\(order_date,2025-01-01", source_plan)
