"""Tests that the CLI parses typed options and passes them to jobs."""

import pytest

from millrace import cli
from tests.support.tables import rows, values


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_passes_options_to_job_and_saves_result(spark, odd_tables, tmp_path, capsys):
    out_dir = str(tmp_path / "alerts")
    cli.main(
        [
            "low_stock_alert",
            "--data-dir",
            odd_tables,
            "--threshold",
            "0",
            "--save",
            out_dir,
        ]
    )
    assert set(values(spark.read.parquet(out_dir), "stock")) == {-3}
    assert "product_name" in capsys.readouterr().out


def test_accepts_csv_input_and_run_date(spark, empty_tables, tmp_path):
    header = "product_id;product_name;price;category;stock;supplier_id;catalog_date"
    (tmp_path / "in.csv").write_text(
        f"{header}\n1;green tea;2.5;home;-1;S1;2025-01-01\n"
    )
    dir_args = ["--data-dir", empty_tables, "--output-dir", str(tmp_path)]
    csv_args = ["--csv", str(tmp_path / "in.csv"), "--delimiter", ";"]
    cli.main(["clean_products", *dir_args, *csv_args, "--run-date", "2025-01-02"])
    output_df = spark.read.csv(
        f"{tmp_path}/clean_products/run_date=2025-01-02", header=True
    )
    assert rows(output_df) == [("1", "Green Tea", "2.5", "Home", "0", "S1")]


def test_exits_on_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["stream_orders_upsert", "--inbox", "orders"])
    assert "--output-dir" in capsys.readouterr().err
