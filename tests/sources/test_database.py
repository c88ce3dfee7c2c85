"""Tests for JDBC reads and writes against an in-memory Derby database in the test JVM."""

import datetime as dt
import uuid
from dataclasses import replace
from decimal import Decimal

import pytest

from millrace import plans
from millrace.sinks.database import overwrite_staging
from millrace.sources.database import DatabaseTable, extract, read_database
from tests.support.plans import get_query_plan
from tests.support.tables import rows, table, values


@pytest.fixture
def target():
    return DatabaseTable(
        f"jdbc:derby:memory:db{uuid.uuid4().hex};create=true", "STAGED"
    )


def test_each_load_overwrites_staging_table(spark, target):
    overwrite_staging(table("ID int", 1, 2), target)
    overwrite_staging(table("ID int", 3), target)
    assert rows(read_database(spark, target)) == [(3,)]


def test_partitioned_read_returns_each_row_exactly_once(spark, target):
    overwrite_staging(table("ID int", None, *range(-5, 100)), target)
    partitioned_df = read_database(spark, replace(target, split_by="ID", connections=4))
    assert "numPartitions=4" in get_query_plan(partitioned_df)
    assert values(partitioned_df, "ID") == [None, *range(-5, 100)]


def test_partitioned_read_handles_empty_table(spark, target):
    overwrite_staging(table("ID int"), target)
    assert rows(read_database(spark, replace(target, split_by="ID"))) == []


def test_extract_pushes_down_predicates_and_prunes_columns(spark, target):
    overwrite_staging(
        table("ID int, AMOUNT int, OTHER int", (1, 5, 0), (2, 50, 0)), target
    )
    result_df = extract(
        read_database(spark, target), ["ID"], "AMOUNT > :least", {"least": 10}
    )
    assert rows(result_df) == [(2,)]
    assert "*GreaterThan(AMOUNT,10)" in get_query_plan(result_df)
    assert "ReadSchema: struct<ID:int>" in get_query_plan(result_df)


def test_extract_job_reads_from_database(spark, target, tmp_path):
    orders = [(n, dt.date(2025, 1, n), Decimal(n * 50)) for n in (1, 2, 3, 4)]
    overwrite_staging(
        table("ID bigint, PLACED date, AMOUNT decimal(10,2)", *orders), target
    )
    result_df = plans.database_query_extract(
        spark,
        str(tmp_path),
        source=replace(target, split_by="PLACED", connections=2),
        columns=["ID"],
        condition="AMOUNT > :least AND PLACED < :end",
        parameters={"least": 50, "end": dt.date(2025, 1, 4)},
        output_dir=str(tmp_path),
    )
    assert rows(result_df) == [(2,), (3,)]
    report_df = spark.read.json(str(tmp_path / "extract_report"))
    assert rows(report_df, "column_name", "row_count", "null_count") == [("ID", 2, 0)]


def test_daily_and_incremental_extracts_read_orders_from_database(
    spark, target, empty_tables
):
    days = [dt.datetime(2025, 6, day) for day in (28, 29, 30)]
    orders = [
        (n, Decimal(n), "shipped", day, day, day) for n, day in enumerate(days, start=1)
    ]
    schema = """ORDER_ID int, TOTAL_AMOUNT decimal(10,2), STATUS string, ORDER_DATE timestamp_ntz,
        CREATED_AT timestamp_ntz, UPDATED_AT timestamp_ntz"""
    typed_target = replace(
        target, options={"createTableColumnTypes": "STATUS VARCHAR(20)"}
    )
    overwrite_staging(table(schema, *orders), typed_target)
    runs_df = plans.orders_watermark_extract(
        spark, empty_tables, source=target, run_times=days[1:]
    )
    assert rows(runs_df, "run_no", "order_id") == [(1, 1), (1, 2), (2, 3)]
    summary_df = plans.daily_extract_summary(spark, empty_tables, source=target)
    assert rows(summary_df.filter("section = 'orders'"), "records", "total_amount") == [
        (1, 3)
    ]


def test_active_users_export_reads_from_database(spark, target, empty_tables):
    users = [(n, n == 2, dt.datetime(2025, 6, 1)) for n in (1, 2)]
    schema = "CUSTOMER_ID int, IS_ACTIVE boolean, LAST_UPDATED timestamp_ntz"
    overwrite_staging(table(schema, *users), target)
    exported_df = plans.active_users_export(spark, empty_tables, source=target)
    assert values(exported_df, "customer_id") == [2]


def test_customer_snapshot_is_staged_in_database(spark, target, odd_tables):
    load_times = [dt.datetime(2025, 7, 1)]
    df = plans.warehouse_customer_load(
        spark, odd_tables, load_times=load_times, staging=target
    )
    assert values(read_database(spark, target), "customer_id") == values(
        df, "customer_id"
    )
