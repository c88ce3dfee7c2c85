"""Tests that retried loads are idempotent and extracts recover from lost watermarks."""

import datetime as dt

import pytest

from millrace import plans
from millrace.plans.loading.bulk import OverlappingInputError
from millrace.sinks.store import LoadStore
from millrace.sources.csv_input import CsvInput
from tests.support.odd_tables import write_tables
from tests.support.tables import rows, values

HEADER = "order_id,customer_id,product_id,quantity,price,amount,status,order_date,delivery_date\n"


def test_order_batch_is_identified_by_resolved_files_not_input_path(spark, tmp_path):
    def write_order_file(name: str, amount: int) -> None:
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_text(
            f"{HEADER}1,1,1,1,1,{amount},shipped,2025-06-01,\n"
        )

    def load_orders(path: str, **options) -> list:
        source, data_dir = CsvInput(path), str(tmp_path)
        facts_df = plans.warehouse_order_load(
            spark, data_dir, csv=source, output_dir=data_dir, **options
        )
        return values(facts_df, "order_amount")

    write_order_file("a.csv", 5)
    for equivalent_path in (
        f"{tmp_path}/in",
        f"{tmp_path}/in/",
        f"file://{tmp_path}/in/../in/*.csv",
    ):
        assert load_orders(equivalent_path) == [5]
    write_order_file("b.csv", 6)
    with pytest.raises(OverlappingInputError, match="1 of the input's 2 files"):
        load_orders(f"{tmp_path}/in")
    assert load_orders(f"{tmp_path}/in/b.csv") == [5, 6]
    write_order_file("b.csv", 70)
    with pytest.raises(OverlappingInputError):
        load_orders(f"{tmp_path}/in/b.csv")
    for _ in range(2):
        assert load_orders(f"{tmp_path}/in/b.csv", batch_id="evening") == [5, 6, 70]


@pytest.mark.parametrize("damage", [b"", b"corrupted for this test"])
def test_extract_recovers_from_corrupt_watermark(spark, tmp_path, damage):
    june_1 = dt.datetime(2025, 6, 1)
    june_2 = dt.datetime(2025, 6, 2)
    orders = [
        {
            "order_id": n,
            "status": "shipped",
            "created_at": ts,
            "updated_at": ts,
            "visible_at": ts,
        }
        for n, ts in enumerate([june_1, june_2])
    ]
    data_dir = write_tables(tmp_path, shop_orders=orders)
    plans.orders_watermark_extract(
        spark, data_dir, run_times=[june_1], output_dir=data_dir
    )
    for path in tmp_path.glob("incremental/orders/runs/*/*.parquet"):
        path.write_bytes(damage)
    result_df = plans.orders_watermark_extract(
        spark, data_dir, run_times=[june_1, june_2], output_dir=data_dir
    )
    assert rows(result_df, "run_no", "order_id", "new_mark") == [
        (1, 0, june_1),
        (2, 0, june_2),
        (2, 1, june_2),
    ]


def test_quarantined_row_is_released_once_after_repair_from_database(spark, tmp_path):
    # This customer data is synthetic.
    emails_and_ages = [("a@shop.test", 30), ("nonsense", None), (None, 200)]
    raw_customers = [
        {"line_no": n, "customer_id": n, "email": email, "age": age}
        for n, (email, age) in enumerate(emails_and_ages)
    ]
    db_customers = [
        {
            "customer_id": n,
            "email": " B@Shop.test",
            "last_updated": dt.datetime(2025, 1, 1),
        }
        for n in (1, 2)
    ]
    raw_only_dir = write_tables(tmp_path / "before", customers_raw=raw_customers)
    with_db_dir = write_tables(
        tmp_path / "after", customers_raw=raw_customers, shop_customers=db_customers
    )

    def run_job(data_dir: str) -> list[tuple]:
        outcomes_df = plans.quarantine_release(
            spark, data_dir, output_dir=str(tmp_path)
        )
        return rows(outcomes_df, "line_no", "outcome", "errors", "email", "age")

    assert run_job(raw_only_dir) == [
        (1, "held", "email_invalid", "nonsense", None),
        (2, "held", "email_invalid,age_outlier", None, 200),
    ]
    expected = [
        (1, "released", "", "b@shop.test", 115),
        (2, "held", "age_outlier", None, 200),
    ]
    assert run_job(with_db_dir) == run_job(with_db_dir) == expected
    ledger_store = LoadStore(spark, f"{tmp_path}/customer_ledger/run_date=2025-06-30")
    assert values(ledger_store.read_all("clean"), "line_no") == [0, 1]
    audit_rows = rows(
        ledger_store.read_all("audit"), "old_values.email", "new_values.age"
    )
    assert audit_rows == [("nonsense", 115)]
