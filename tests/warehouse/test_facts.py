"""Tests that table keys stay unique and restatements rewrite only the affected partitions."""

import pytest
from pyspark.sql.functions import col, isnull

from millrace.warehouse.calendar import insert_missing_rows
from millrace.warehouse.facts import FactTable
from tests.support.faults import stopped_before_commit
from tests.support.tables import rows, table

SCHEMA = "id int, x int, month string"
INITIAL_ROWS = [(1, 1, "May"), (2, None, "June"), (3, 3, "June"), (4, 4, "July")]


@pytest.fixture
def facts(spark, tmp_path):
    facts = FactTable(spark, str(tmp_path), "id", "month")
    assert facts.restate(table(SCHEMA, *INITIAL_ROWS), gaps=isnull("x")) == {
        "facts": 4,
        "gaps": 1,
    }
    return facts


def test_appends_new_facts_without_rewriting_existing_files(facts):
    files_before = set(facts.read().inputFiles())
    assert facts.restate(table(SCHEMA, *INITIAL_ROWS, (5, 5, "June"))) == {"facts": 1}
    assert rows(facts.read()) == [*INITIAL_ROWS, (5, 5, "June")]
    assert files_before < set(facts.read().inputFiles())


def test_restatement_updates_deletes_and_moves_facts_into_scope(facts):
    [july_file] = [path for path in facts.read().inputFiles() if "July" in path]
    june_rows = [(1, 1, "June"), (2, 2, "June")]
    assert facts.restate(table(SCHEMA, *june_rows), col("month") == "June") == {
        "facts": 2
    }
    assert rows(facts.read()) == [*june_rows, (4, 4, "July")]
    assert july_file in facts.read().inputFiles()


def test_uncommitted_restatement_leaves_facts_unchanged(facts):
    with stopped_before_commit():
        facts.restate(table(SCHEMA))
    assert rows(facts.read()) == INITIAL_ROWS


def test_insert_missing_rows_skips_existing_keys(tmp_path):
    insert_missing_rows(table("id int, x int", (1, 1)), str(tmp_path), "id")
    stored = insert_missing_rows(
        table("id int, x int", (1, 9), (2, 2)), str(tmp_path), "id"
    )
    assert rows(stored) == [(1, 1), (2, 2)]
