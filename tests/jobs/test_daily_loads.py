"""Tests that daily and batched incremental loads produce the same result as a full load."""

import datetime as dt

from pyspark.sql.functions import lit, pmod, xxhash64

from millrace import plans
from millrace.plans.definitions import get_sql_with_dependencies
from millrace.plans.marts.orders import ORDER_MEASURES, OrderAnalytics, open_daily_mart
from millrace.plans.tables import read_table
from millrace.sinks.store import LoadStore
from tests.support.faults import stopped_before_commit
from tests.support.odd_tables import generate_edge_case_rows, write_tables
from tests.support.tables import assert_matches_sql, rows, count_rows_per_load


def test_mart_is_independent_of_batching_and_replays(spark, odd_tables, tmp_path):
    source_dfs = [
        read_table(spark, odd_tables, name) for name in ("shop_orders", "feedback_docs")
    ]
    analytics = OrderAnalytics(spark, str(tmp_path))

    def get_batch(*bucket_range):
        return [
            df.filter(pmod(xxhash64("*"), lit(100)).between(*bucket_range))
            for df in source_dfs
        ]

    analytics.load(*get_batch(0, 49))
    with stopped_before_commit("daily_mart_inputs"):
        analytics.load(*get_batch(50, 98))
    for bucket_range in [(50, 98), (99, 99), (0, 0)]:
        analytics.load(*get_batch(*bucket_range))
    mart_df = analytics.mart.read(ORDER_MEASURES)
    assert_matches_sql(
        mart_df, get_sql_with_dependencies("daily_analytics_upsert"), odd_tables
    )
    for name in ("orders", "first_orders", "ratings"):
        assert count_rows_per_load(analytics.inputs, name)[-1] == 0


def test_date_range_runs_with_reruns_and_restarts_match_full_run(
    spark, odd_tables, tmp_path
):
    def run_job(name, **date_range):
        output_dir = f"{tmp_path}/{name}"
        return rows(
            plans.daily_shop_run(spark, odd_tables, output_dir=output_dir, **date_range)
        )

    def read_outputs(name):
        run_dir = f"{tmp_path}/{name}/daily_run"
        facts_df = LoadStore(spark, f"{run_dir}/fact_orders").read_partitions("rows")
        landing_store = LoadStore(spark, f"{run_dir}/landing")
        return [
            rows(facts_df.drop("customer_key", "product_key")),
            rows(open_daily_mart(spark, run_dir).read(ORDER_MEASURES)),
            rows(spark.read.parquet(f"{run_dir}/quality_history")),
            *[
                rows(landing_store.read_partitions(t))
                for t in ("quarantine", "orders", "delivery_logs")
            ],
        ]

    full_run_rows = run_job("whole")
    split_date = dt.date(2025, 1, 1)
    earlier_rows = run_job("parts", last_day=split_date)
    with stopped_before_commit("fact_orders"):
        run_job("parts", first_day=split_date)
    later_rows = run_job("parts", first_day=split_date)
    assert earlier_rows[-1] == later_rows[0]
    assert earlier_rows + later_rows[1:] == full_run_rows
    assert read_outputs("parts") == read_outputs("whole")


def test_late_arriving_records_restate_existing_facts(spark, odd_tables, tmp_path):
    partial_tables = {
        name: records[::2] for name, records in generate_edge_case_rows().items()
    }
    plans.fact_orders_load(
        spark, write_tables(tmp_path, **partial_tables), output_dir=str(tmp_path)
    )
    facts_df = plans.fact_orders_load(spark, odd_tables, output_dir=str(tmp_path))
    without_keys_df = facts_df.drop("customer_key", "product_key")
    assert_matches_sql(
        without_keys_df, get_sql_with_dependencies("fact_orders_load"), odd_tables
    )


def test_late_arriving_dimensions_apply_to_existing_and_new_facts(spark, tmp_path):
    june_9, june_10, june_11 = (dt.datetime(2025, 6, day) for day in (9, 10, 11))
    order = {"customer_id": 2, "total_amount": 5, "status": "shipped"}
    on_time = {
        "shop_orders": [
            order
            | {"order_id": n, "order_date": ts, "updated_at": ts, "visible_at": ts}
            for n, ts in enumerate([june_10, june_11])
        ],
        "order_items": [{"item_id": n, "order_id": n, "product_id": 2} for n in (0, 1)],
        "shop_customers": [{"customer_id": 1, "last_updated": june_10}],
        "products_raw": [
            {"line_no": 1, "product_id": 1, "catalog_date": june_10.date()}
        ],
    }
    late = {
        "shop_customers": [{"customer_id": 2, "last_updated": june_9}],
        "products_raw": [
            {"line_no": 2, "product_id": 2, "catalog_date": june_9.date()}
        ],
    }
    complete = {name: records + late.get(name, []) for name, records in on_time.items()}
    data_dirs = write_tables(tmp_path / "early", **on_time), write_tables(
        tmp_path / "all", **complete
    )

    def run_job(data_dir, run_time):
        day = run_time.date()
        return plans.daily_shop_run(
            spark, data_dir, first_day=day, last_day=day, output_dir=tmp_path
        )

    assert rows(run_job(data_dirs[0], june_10), "facts_without_customer") == [(1,)]
    with stopped_before_commit("fact_orders"):
        run_job(data_dirs[1], june_11)
    assert rows(run_job(data_dirs[1], june_11), "facts_without_customer") == [(0,)]
    facts_df = LoadStore(spark, f"{tmp_path}/daily_run/fact_orders").read_partitions(
        "rows"
    )
    assert rows(facts_df, "item_id", "customer_since", "product_since") == [
        (item_id, june_9.date(), june_9.date()) for item_id in (0, 1)
    ]


def test_corrected_order_is_released_from_quarantine(spark, tmp_path):
    placed_at = dt.datetime(2025, 6, 2)
    corrected_at = dt.datetime(2025, 6, 3)
    order = {
        "order_id": 1,
        "customer_id": 1,
        "order_date": placed_at,
        "total_amount": 5,
    }
    versions = [
        {**order, "status": status, "updated_at": ts, "visible_at": ts}
        for status, ts in [("lost", placed_at), ("shipped", corrected_at)]
    ]
    options = {
        "first_day": placed_at.date(),
        "last_day": placed_at.date(),
        "output_dir": str(tmp_path),
    }
    landing_store = LoadStore(spark, f"{tmp_path}/daily_run/landing")
    for version_count, expected_partitions in [(1, ["2025-06-02"]), (2, [])]:
        data_dir = write_tables(
            tmp_path / str(version_count), shop_orders=versions[:version_count]
        )
        plans.daily_shop_run(spark, data_dir, **options)
        assert list(landing_store.partitions("quarantine")) == expected_partitions
    assert rows(landing_store.read_partitions("orders"), "status") == [("shipped",)]


def test_daily_run_records_quality_for_all_sources_and_populates_mart(spark, tmp_path):
    noon = dt.datetime(2025, 6, 2, 12)
    order = {"order_id": 1, "customer_id": 1, "total_amount": 5, "status": "shipped"}
    response = {"source_name": "daily_stats", "http_status": 200, "received_at": noon}
    delivery_log = b"pickup_time,status\n2025-06-02 13:00:00,delivered"
    data_dir = write_tables(
        tmp_path,
        shop_orders=[
            order | dict.fromkeys(["order_date", "updated_at", "visible_at"], noon)
        ],
        order_items=[{"item_id": 1, "order_id": 1, "product_id": 1, "quantity": 3}],
        web_events=[
            {"event_id": "a", "event_type": "page_view", "event_timestamp": noon}
        ],
        feedback_docs=[{"feedback_id": "a", "rating": 9, "feedback_date": noon}],
        products_raw=[
            {
                "line_no": price,
                "product_id": 1,
                "price": price,
                "catalog_date": noon.date(),
            }
            for price in (0, 2, 3)
        ],
        raw_payloads=[
            response | {"request_id": len(body), "body": body} for body in ("{}", "<p>")
        ],
        landed_files=[
            {
                "file_path": f"deliveries/{n}/delivery_logs_20250602.csv",
                "file_bytes": content,
            }
            for n, content in enumerate([delivery_log, b""])
        ],
    )
    plans.daily_shop_run(spark, data_dir, output_dir=data_dir)
    quality_df = spark.read.parquet(f"{data_dir}/daily_run/quality_history")
    assert rows(quality_df, "source_name", "total_records", "valid_records") == [
        ("catalog", 3, 2),
        ("delivery_logs", 2, 1),
        ("feedback_docs", 1, 0),
        ("service_answers", 2, 1),
        ("shop_orders", 1, 1),
    ]
    measures = [
        "total_orders",
        "total_products_sold",
        "total_page_views",
        "total_deliveries",
    ]
    mart = open_daily_mart(spark, f"{data_dir}/daily_run")
    assert rows(mart.read(measures)) == [(noon.date(), 1, 3, 1, 1)]
