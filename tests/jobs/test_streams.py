"""Streaming jobs process each row exactly once despite out-of-order data, restarts and failures."""

import datetime as dt
import os
import random
import shutil
from collections import Counter, defaultdict
from contextlib import nullcontext
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from millrace import streaming
from millrace.plans.definitions import get_sql_with_dependencies
from millrace.plans.rules import SHOP_STATUSES
from millrace.sinks.store import LoadStore
from tests.support import models
from tests.support.faults import stopped_after_commit, stopped_before_commit
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    count_rows_per_load,
    read_source_rows,
    values,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def in_three_waves(spark, inbox, tmp_path):
    """Run a job after each of three input batches, injecting two failures, then rerun to recover."""

    def run(job, write_batch):
        for batch_index, fault in enumerate(
            [nullcontext, stopped_after_commit, stopped_before_commit]
        ):
            write_batch(batch_index)
            with fault():
                job(spark, str(inbox), str(tmp_path))
        return job(spark, str(inbox), str(tmp_path))

    return run


@pytest.fixture
def shuffled(odd_tables, inbox):
    """Write a table's rows in random order, as batch files with decreasing modification times."""

    def make_batch_writer(table_name):
        table = pq.read_table(f"{odd_tables}/{table_name}.parquet")
        indices = random.Random(9).sample(range(len(table)), len(table))

        def write_batch(batch_index):
            pq.write_table(
                table.take(indices[batch_index::3]), inbox / f"{batch_index}.parquet"
            )
            os.utime(inbox / f"{batch_index}.parquet", (0, 1e9 - batch_index * 1e8))

        return write_batch

    return make_batch_writer


def test_upsert_keeps_original_customer_and_latest_values(
    in_three_waves, shuffled, odd_tables
):
    expected = {}
    for state in sorted(
        read_source_rows(odd_tables, "shop_orders"), key=lambda row: row["updated_at"]
    ):
        existing = expected.get(state["order_id"], state)
        expected[state["order_id"]] = state | {
            name: existing[name] for name in ("customer_id", "created_at")
        }
    orders = in_three_waves(streaming.stream_orders_upsert, shuffled("shop_orders"))
    assert_same_rows(
        orders, [[row[name] for name in orders.columns] for row in expected.values()]
    )


def test_single_order_batch_writes_one_row(spark, inbox, odd_tables, tmp_path):
    states = pq.read_table(f"{odd_tables}/shop_orders.parquet")
    for name, batch in {"all": states, "one": states[:1]}.items():
        pq.write_table(batch, inbox / f"{name}.parquet")
        orders = streaming.stream_orders_upsert(spark, str(inbox), str(tmp_path))
    store = LoadStore(spark, f"{tmp_path}/current_orders")
    assert count_rows_per_load(store, "orders") == [orders.count(), 1]


def test_order_states_are_processed_exactly_once(in_three_waves, shuffled, odd_tables):
    source_rows = read_source_rows(odd_tables, "shop_orders")
    states = {(row["order_id"], row["updated_at"]): row for row in source_rows}
    amounts = defaultdict(list)
    for state in states.values():
        outcome = "accepted" if state["status"] in SHOP_STATUSES else "bad_status"
        outcome = outcome if 0 <= state["total_amount"] <= 10**6 else "bad_amount"
        amounts[state["visible_at"].date(), outcome].append(state["total_amount"])
    totals = in_three_waves(streaming.stream_order_quarantine, shuffled("shop_orders"))
    assert_same_rows(
        totals, [(*key, len(group), sum(group)) for key, group in amounts.items()]
    )


def test_events_are_counted_exactly_once(in_three_waves, shuffled, odd_tables):
    amounts = defaultdict(list)
    for event in {
        row["event_id"]: row for row in read_source_rows(odd_tables, "web_events")
    }.values():
        if event_time := event["event_timestamp"]:
            amounts[event_time.date(), event["event_type"]].append(
                models.number(event["amount"]) or 0
            )
    counts = in_three_waves(streaming.stream_daily_event_counts, shuffled("web_events"))
    assert_same_rows(
        counts, [(*key, len(group), sum(group)) for key, group in amounts.items()]
    )


def test_customer_dimension_handles_late_arriving_updates(
    in_three_waves, shuffled, odd_tables
):
    versions = in_three_waves(
        streaming.stream_customer_dimension, shuffled("shop_customers")
    )
    assert_matches_sql(
        versions.drop("customer_key"),
        get_sql_with_dependencies("dim_customers_load"),
        odd_tables,
    )


def test_delivery_logs_are_ingested_exactly_once(
    spark, in_three_waves, inbox, odd_tables, tmp_path
):
    def write_batch(batch_index):
        for path, content in list(models.files(odd_tables, ".*"))[batch_index::3]:
            (inbox / path).parent.mkdir(parents=True, exist_ok=True)
            (inbox / path).write_bytes(content or b"")

    totals = in_three_waves(streaming.stream_delivery_files, write_batch)
    assert_same_rows(totals, models.delivery_totals(odd_tables))
    skipped = LoadStore(spark, f"{tmp_path}/delivery_logs").read_all("skipped_files")
    assert set(Counter(values(skipped, "file_path")).values()) == {1}


def write_delivery_logs(inbox, delivery_ids):
    for delivery_id in delivery_ids:
        path = (
            inbox / f"deliveries/depot{delivery_id % 40}/log{delivery_id}_20250601.csv"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"delivery_id,status\n{delivery_id},delivered\n")


def expected_totals(num_logs):
    return [(dt.date(2025, 6, 1), "delivered", num_logs, num_logs)]


def test_delivery_log_paths_are_not_collected_to_driver(spark, inbox, tmp_path):
    cores = max(8, spark.sparkContext.defaultParallelism)
    write_delivery_logs(inbox, range(200 * cores))
    conf = spark.sparkContext._jsc.sc().conf()
    limit_key = "spark.driver.maxResultSize"
    original_limit = conf.get(limit_key, "1g")
    # The limit fits each task's result metadata but is too small to collect a status per file.
    conf.set(limit_key, f"{25 * cores}k")
    try:
        totals = streaming.stream_delivery_files(spark, str(inbox), str(tmp_path))
        assert_same_rows(totals, expected_totals(200 * cores))
    finally:
        conf.set(limit_key, original_limit)


def test_delivery_logs_load_in_batches_without_reprocessing(spark, inbox, tmp_path):
    write_delivery_logs(inbox, range(5))
    streaming.stream_delivery_files(
        spark, str(inbox), f"{tmp_path}/out", files_per_batch=3
    )
    shutil.copytree(tmp_path / "out", tmp_path / "moved")
    totals = streaming.stream_delivery_files(spark, str(inbox), f"{tmp_path}/moved")
    assert_same_rows(totals, expected_totals(5))
    rows_per_load = count_rows_per_load(
        LoadStore(spark, f"{tmp_path}/moved/delivery_logs"), "deliveries"
    )
    assert set(rows_per_load) <= {1, 2, 3}


def test_loads_inbox_accessible_only_through_spark(spark, inbox, tmp_path):
    write_delivery_logs(inbox, range(2))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.depots.link./in", inbox.as_uri()
    )
    totals = streaming.stream_delivery_files(spark, "viewfs://depots/in", str(tmp_path))
    assert_same_rows(totals, expected_totals(2))


def test_stream_started_without_ledger_does_not_reload_logs(spark, inbox, tmp_path):
    write_delivery_logs(inbox, range(2))
    with patch("millrace.streaming.deliveries.tasks_can_list", return_value=False):
        streaming.stream_delivery_files(spark, str(inbox), str(tmp_path))
    write_delivery_logs(inbox, [2])
    totals = streaming.stream_delivery_files(spark, str(inbox), str(tmp_path))
    assert_same_rows(totals, expected_totals(3))


@pytest.mark.parametrize("job", streaming.__all__)
def test_empty_inbox_returns_empty_dataframe(spark, job, inbox, tmp_path):
    assert getattr(streaming, job)(spark, str(inbox), str(tmp_path)).isEmpty()
