"""Tests that SCD Type 2 history is independent of batching and surrogate keys are stable."""

import datetime as dt
import random

import pytest
from pyspark.sql.functions import count_distinct

from millrace.sinks.store import Load
from millrace.warehouse.dimensions import (
    DailyDimension,
    KeyChangeCounts,
    SnapshotDimension,
)
from millrace.warehouse.facts import with_surrogate_key
from millrace.warehouse.keys import assign_surrogate_keys
from millrace.warehouse.versions import (
    OPEN_END_DATE,
    VersioningSpec,
    get_latest_daily_states,
    build_integrity_report,
    build_versions,
)
from tests.support.faults import stopped_before_commit
from tests.support.tables import (
    rows,
    count_rows_per_load,
    make_partitioned_df,
    table,
    values,
)

SPEC = VersioningSpec(
    key="id", surrogate_key="key", tracked=["city"], time="t", order_by="t"
)


def june(day, minute=0):
    return dt.datetime(2025, 6, day) + dt.timedelta(minutes=minute)


def make_states_df(*data):
    return make_partitioned_df(
        "id int, t timestamp_ntz, city string, note string", data
    )


@pytest.fixture
def daily(spark, tmp_path):
    return DailyDimension(spark, str(tmp_path), SPEC)


@pytest.fixture
def snapshots(spark, tmp_path):
    return SnapshotDimension(spark, f"{tmp_path}/snapshots", SPEC)


def test_tracked_change_expires_old_version_and_facts_join_by_date(daily):
    first = make_states_df(*[(n, june(1), "Tver", "a") for n in (1, 2, 3)])
    second = make_states_df(
        (1, june(15), "Omsk", "a"), (2, june(15), "Tver", "b"), (4, june(15), "", "")
    )
    assert daily.load(first) == KeyChangeCounts(3, 0, 0)
    assert daily.load(second) == KeyChangeCounts(1, 1, 1)
    versions = daily.read().filter("id = 1")
    assert rows(versions, "expiration_date", "city", "is_current") == [
        (june(14).date(), "Tver", False),
        (OPEN_END_DATE, "Omsk", True),
    ]
    orders = table("id int, day date", (1, june(14).date()), (1, june(15).date()))
    facts = with_surrogate_key(orders, daily.read(), SPEC, "day", "since")
    assert rows(facts, "since", "key") == rows(versions, "effective_date", "key")


def test_missing_dimension_version_raises_in_error_mode(daily):
    daily.load(make_states_df((1, june(2), "Tver", "")))
    early_facts = table("id int, day date", (1, june(1).date()))
    facts = with_surrogate_key(
        early_facts, daily.read(), SPEC, "day", "since", on_missing="error"
    )
    with pytest.raises(Exception, match="id 1 has no version on 2025-06-01"):
        facts.collect()


def test_incremental_loads_match_full_rebuild(daily, like_a_cluster):
    rng = random.Random(6)
    history = [
        (
            rng.randrange(9),
            june(rng.randrange(1, 9), n),
            rng.choice(["a", "b", "", None]),
            str(n),
        )
        for n in range(120)
    ]
    version_by_key, prev_keys = {}, {}
    for batch in (history[::3], history[1::3] + history[:9], history[2::3]):
        daily.load(make_states_df(*batch))
        keys = {
            (n, day): key
            for n, day, key in rows(daily.read(), "id", "effective_date", "key")
        }
        assert all(
            keys[version] == prev_keys[version]
            for version in keys.keys() & prev_keys.keys()
        )
        assert all(
            version_by_key.setdefault(key, version) == version
            for version, key in keys.items()
        )
        prev_keys = keys
    full_rebuild = build_versions(
        get_latest_daily_states(make_states_df(*history), SPEC), SPEC
    )
    assert rows(daily.read().drop("key")) == rows(full_rebuild)
    assert set(values(build_integrity_report(daily.read(), "id"), "is_sound")) == {True}


def test_late_arriving_state_can_remove_version(daily):
    daily.load(make_states_df((1, june(1), "a", ""), (1, june(2), "b", "")))
    assert daily.load(make_states_df((1, june(2, 5), "a", ""))) == KeyChangeCounts(
        0, 1, 0
    )
    assert rows(daily.read(), "city", "expiration_date") == [("a", OPEN_END_DATE)]


def test_replayed_or_uncommitted_batch_leaves_dimension_unchanged(daily):
    batch = make_states_df((1, june(1), None, None), (1, june(2), "b", None))
    daily.load(batch)
    rows_before = rows(daily.read())
    assert daily.load(batch) == KeyChangeCounts(0, 0, 1)
    with stopped_before_commit():
        daily.load(make_states_df((1, june(3), "c", "")))
    assert rows(daily.catch_up(batch)) == rows_before
    assert rows(daily.changes()) == [(0, 1, 0, 0), (1, 0, 0, 1)]


def test_catch_up_backfills_late_arriving_states(daily):
    history = make_states_df(
        *[(1, june(day), f"city {day}", "") for day in (1, 3, 5, 7)]
    )
    daily.load(history.filter("city = 'city 5'"))
    assert values(daily.catch_up(history), "city") == [
        "city 1",
        "city 3",
        "city 5",
        "city 7",
    ]
    assert rows(daily.touched_after(1)) == [(1, june(1).date())]


def test_incremental_load_writes_only_new_states_and_changed_versions(daily, snapshots):
    history = [
        (n, june(day), f"city {day}", "") for n in range(10) for day in (1, 2, 3)
    ]
    extended_history = make_states_df(*history, (0, june(4), "elsewhere", ""))
    for batch in (make_states_df(*history), make_states_df(*history), extended_history):
        daily.load(batch)
    assert count_rows_per_load(daily.store, "states") == [30, 0, 1]
    assert count_rows_per_load(daily.store, "versions") == [30, 0, 2]
    for day in (2, 3, 4, 5):
        snapshots.load(extended_history, june(day))
    assert count_rows_per_load(snapshots.store, "versions") == [10, 20, 20, 11]
    assert daily.read().count() == snapshots.read().count() == 31


def test_snapshots_capture_only_state_as_of_load_time(snapshots):
    history = make_states_df(
        *[(1, june(1), "a", ""), (1, june(3), "b", ""), (1, june(4), "a", "")],
        *[(2, june(1), None, ""), (2, june(3), "", "")],
        (3, june(2), None, ""),
    )
    assert snapshots.load(history, june(2)) == KeyChangeCounts(2, 0, 0)
    initial_keys = values(snapshots.read(), "key")
    with stopped_before_commit():
        snapshots.load(history, june(5))
    assert snapshots.staging().count() == 2
    assert snapshots.load(history, june(5)) == KeyChangeCounts(1, 1, 1)
    assert snapshots.load(history, june(5)) is None
    assert rows(snapshots.read(), "id", "valid_from", "valid_to", "is_current") == [
        (1, june(2), None, True),
        (2, june(2), june(5), False),
        (2, june(5), None, True),
        (3, june(5), None, True),
    ]
    keys = values(snapshots.read(), "key")
    assert (keys[:2], len(set(keys))) == (initial_keys, 4)
    with pytest.raises(ValueError, match="already has a load after"):
        snapshots.load(history, june(3))


def test_surrogate_keys_are_unique_across_partitions_and_loads(spark):
    df = spark.range(5000, numPartitions=7)
    first, second = (
        assign_surrogate_keys(df, "key", Load("", n, "", "")) for n in (0, 1)
    )
    assert rows(first.union(second).agg(count_distinct("key"))) == [(10_000,)]


def test_integrity_report_detects_nested_and_inverted_date_ranges():
    ranges = [
        (1, 20, False),
        (2, 3, False),
        (5, 6, False),
        (9, 8, False),
        (21, 30, True),
    ]
    versions = table(
        "id int, effective_date date, expiration_date date, is_current boolean",
        *[
            (1, june(start).date(), june(end).date(), current)
            for start, end, current in ranges
        ],
    )
    assert rows(build_integrity_report(versions, "id")) == [(1, 5, 1, 1, 3, False)]
