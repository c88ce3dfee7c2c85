"""Test that checks treat null results as failures and reports compute the expected metrics."""

import pytest
from pyspark.sql.functions import col

from millrace.quality import checks, metrics
from millrace.quality.profile import profile_columns
from millrace.quality.triage import TriageRule, triage
from tests.support.tables import rows, table, values


def test_missing_column_is_error_and_type_mismatch_is_warning():
    df = table("id string, amount string")
    assert checks.check_schema(
        df, ["id"], {"id": "bigint"}
    ) == checks.SchemaCheckResult([], ["column id is string, not bigint"])
    with pytest.raises(
        checks.CheckFailedError, match="email is missing; column amount is string"
    ):
        checks.check_schema(df, ["email"], numeric=["amount"]).require_valid()


def test_all_rows_with_duplicate_key_fail_uniqueness():
    flagged_df = checks.flag_unique(table("key int", 1, 1, 2, None, None), "key")
    assert values(flagged_df.filter("is_unique"), "key") == [2]


def test_unique_constraint_allows_multiple_nulls():
    checks.require_unique(table("key int", 1, None, None), "key")
    with pytest.raises(checks.CheckFailedError):
        checks.require_unique(table("key int", 1, 1), "key")


@pytest.mark.parametrize(("parents", "known"), [([1, 1], [1]), ([1, None], [None, 1])])
def test_null_foreign_key_matches_only_if_parent_has_null_key(parents, known):
    child_df = table("key int", 1, 2, None)
    parent_df = table("key int", *parents)
    flagged_df = checks.flag_known_keys(child_df, is_known=parent_df)
    assert values(flagged_df.filter("is_known"), "key") == known


def test_valid_and_invalid_splits_cover_all_rows():
    rules = {"positive": col("x") > 0, "even": col("x") % 2 == 0}
    valid_df, invalid_df = checks.split_valid(table("x int", 2, 3, None), rules)
    assert rows(valid_df) == [(2,)]
    assert rows(invalid_df) == [(None, ["positive", "even"]), (3, ["even"])]


def test_ratio_metrics_are_zero_for_empty_input():
    ratios = [
        metrics.completeness("x"),
        metrics.uniqueness("x"),
        metrics.consistency("x", "a"),
    ]
    assert rows(table("x string").agg(*ratios)) == [(0, 0, 0)]
    assert rows(table("x string", "ab", "ba", None, None).agg(*ratios)) == [
        (0.5, 0.75, 0.25)
    ]


def test_report_score_includes_check_results():
    df = table("x int", 1, 1, 2, None)
    report = metrics.quality_report(df, "numbers", {"large": col("x") > 1}).first()
    assert report["report_score"] == pytest.approx((0.75 + 0.75 + 0.25) / 3)


def test_profile_counts_distinct_large_integers_without_precision_loss():
    df = table("id bigint, flag boolean", (2**53, True), (2**53 + 1, True))
    assert rows(profile_columns(df), "column_name", "distinct_values") == [
        ("flag", 1),
        ("id", 2),
    ]


def test_triage_reverts_fix_if_row_is_still_invalid():
    x = col("x")
    rules = [
        TriageRule("negative", "x", x < 0, fix=-x),
        TriageRule("large", "x", x > 9),
    ]
    result = triage(table("n int, x int", (1, 5), (2, -5), (3, -50)), rules)
    assert rows(result.passed()) == [(1, 5), (2, 5)]
    assert rows(result.quarantined()) == [(3, -50, "negative")]
    assert rows(result.changes("n")) == [(2, "negative", "x", "-5", "5")]
    assert rows(result.audit("n")) == [
        (2, "fixed", ["negative"], ["negative"], {"x": -5}, {"x": 5}),
        (3, "quarantined", ["negative"], [], {"x": -50}, {"x": -50}),
    ]
