"""Tests that jobs upsert into the shared mart without overwriting other dates or columns."""

import datetime as dt

import pytest

from millrace.warehouse.mart import DATE_COLUMN, DailyMart
from tests.support.faults import stopped_before_commit
from tests.support.tables import rows, table

MONDAY = dt.date(2025, 6, 2)
TUESDAY = dt.date(2025, 6, 3)


@pytest.fixture
def mart(spark, tmp_path):
    mart = DailyMart(spark, str(tmp_path))
    mart.upsert(table(f"{DATE_COLUMN} date, orders int", (MONDAY, 1), (TUESDAY, 2)))
    return mart


def test_upsert_preserves_creation_timestamp(mart):
    monday_row, (_, _, created_at, updated_at) = rows(mart.read())
    mart.upsert(table(f"{DATE_COLUMN} date, orders int", (TUESDAY, 3)))
    assert rows(mart.read())[0] == monday_row
    assert rows(mart.read())[1][:3] == (TUESDAY, 3, created_at)
    assert rows(mart.read())[1][3] > updated_at


def test_upsert_adds_new_columns(mart):
    mart.upsert(table(f"{DATE_COLUMN} date, views int", (TUESDAY, 9)))
    assert rows(mart.read(["orders", "views"])) == [(MONDAY, 1, None), (TUESDAY, 2, 9)]
    assert rows(mart.read(["views"])) == [(TUESDAY, 9)]


def test_upsert_deletes_recomputed_day_without_metrics(mart):
    mart.upsert(
        table(f"{DATE_COLUMN} date, orders int"),
        days=table(f"{DATE_COLUMN} date", MONDAY),
    )
    assert rows(mart.read(), DATE_COLUMN) == [(TUESDAY,)]


def test_uncommitted_load_leaves_mart_unchanged(mart):
    rows_before = rows(mart.read())
    with stopped_before_commit():
        mart.upsert(table(f"{DATE_COLUMN} date, orders int", (MONDAY, 7)))
    assert rows(mart.read()) == rows_before
