"""Test that lookup joins never fan out and as-of joins are point-in-time correct."""

import datetime as dt
import random

import pytest

from millrace.operators import joins
from millrace.operators.merge import (
    classify_inserts,
    compact_versions,
    detect_changes,
    upsert,
)
from tests.support.tables import (
    assert_same_rows,
    rows,
    make_partitioned_df,
    table,
    values,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def june(day):
    return day and dt.date(2025, 6, day)


@pytest.mark.parametrize(("match_nulls", "found"), [(False, None), (True, "none")])
def test_null_join_keys_match_only_when_enabled(match_nulls, found):
    lookup_df = table("key int, name string", (0, "zero"), (None, "none"))
    joined_df = joins.lookup_join(
        table("key int", 0, 2, None), lookup_df, "key", match_nulls=match_nulls
    )
    assert rows(joined_df) == [(None, found), (0, "zero"), (2, None)]


def test_duplicate_join_keys_do_not_fan_out():
    left_df = table("key int", 1, 1, 2, None)
    right_df = table("key int", 1, 1, 1, None)
    assert values(joins.having_key(left_df, right_df, "key"), "key") == [1, 1]
    assert values(joins.anti_join(left_df, right_df, "key"), "key") == [None, 2]
    assert values(
        joins.flag_key_exists(left_df, right_df, "key", "known"), "known"
    ) == [False, False, True, True]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_as_of_join_matches_brute_force(how):
    rng = random.Random(2)
    keys = [1, 1, 1, 2, 3, None]
    days = [None, *range(1, 29)]
    facts = [(n, rng.choice([*keys, 4]), june(rng.choice(days))) for n in range(200)]
    versions = list({(rng.choice(keys), june(rng.choice(days))) for _ in range(25)})

    def get_effective_date(key, day):
        start_dates = [
            d for k, d in versions if None not in (k, d, day) and k == key and d <= day
        ]
        return max(start_dates, default=None)

    joined_df = joins.as_of_day_join(
        make_partitioned_df("n int, key int, day date", facts),
        make_partitioned_df("key int, opened date", versions),
        *["key", "day", "opened", how],
    )
    expected = [(n, key, day, get_effective_date(key, day)) for n, key, day in facts]
    assert_same_rows(joined_df, [row for row in expected if how == "left" or row[-1]])


def test_validity_interval_includes_start_and_excludes_end():
    versions_df = table(
        "key int, valid_from int, valid_to int", (1, 10, 20), (1, 20, None)
    )
    facts_df = table("key int, t int", (1, 9), (1, 10), (1, 20), (1, 99))
    joined_df = joins.valid_at_join(facts_df, versions_df, "key", "t")
    assert rows(joined_df, "t", "valid_from") == [
        (9, None),
        (10, 10),
        (20, 20),
        (99, 20),
    ]


def test_upsert_updates_only_specified_columns():
    target_df = table("key int, a int, b int, kept int", (1, 1, 1, 1), (2, 2, 2, 2))
    batch_df = table("key int, a int, b int", (2, None, 9), (3, 3, 3))
    merged_df = upsert(target_df, batch_df, "key", update=["a"])
    assert rows(merged_df) == [(1, 1, 1, 1), (2, None, 2, 2), (3, 3, 3, None)]


def test_classify_inserts_assigns_first_matching_action():
    batch_df = make_partitioned_df(
        "n int, key string", enumerate([None, "old", "old", "new", "new", ""])
    )
    actions_df = classify_inserts(
        table("key string", "old", None), batch_df, "key", "n"
    )
    expected = ["rejected", "existing", "existing", "inserted", "repeated", "inserted"]
    assert [action for _, _, action in rows(actions_df)] == expected


def test_change_detection_is_null_safe():
    current_df = table("key int, a string", (1, None), (2, None), (3, ""))
    batch_df = table("key int, a string", (1, None), (2, ""), (3, None), (4, None))
    assert rows(detect_changes(batch_df, current_df, "key", ["a"]).drop("a")) == [
        (2, "updated", ["a"]),
        (3, "updated", ["a"]),
        (4, "inserted", []),
    ]


def test_version_compaction_is_order_independent():
    def make_version_df(version):
        row = (1, version, version, version, version)
        return table("key int, version int, original int, newest int, since int", row)

    def compact(versions_df):
        return compact_versions(versions_df, "key", "version", ["original"], "since")

    compacted_df = compact(
        compact(compact(make_version_df(2)).union(make_version_df(3))).union(
            make_version_df(1)
        )
    )
    assert rows(compacted_df) == [(1, 3, 1, 3, 1)]
