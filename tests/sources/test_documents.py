"""Tests for document exports, fault-tolerant extraction and watermark-based incremental loads."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

from millrace.sources.documents import find, parse_json_objects
from millrace.sources.incremental import ExtractRun, IncrementalExtract
from millrace.sources.tolerant import extract_all
from millrace.sources.wrappers import find_type_wrappers, unwrap_extended_json
from tests.support.faults import stopped_before_commit
from tests.support.plans import get_query_plan
from tests.support.tables import rows, table, values


def make_timestamps_df(*hours):
    return table("t timestamp_ntz", *map(hour, hours))


def hour(n):
    return n and dt.datetime(2025, 3, 30, n, 30, 0, 1)


@pytest.fixture
def extract(spark, tmp_path):
    return IncrementalExtract(spark, str(tmp_path), "source", "t")


def test_find_includes_or_excludes_nested_fields():
    docs_df = table(
        "n int, meta struct<a:int, b:int>", *[(n, (n, -n)) for n in range(5)]
    )
    query = {"where": col("meta.a") > 1, "order_by": col("meta.b"), "limit": 2}
    assert rows(find(docs_df, include=["meta.b"], **query)) == [(-4,), (-3,)]
    assert rows(find(docs_df, exclude=["n", "meta.b"], **query)) == [
        ({"a": 3},),
        ({"a": 4},),
    ]


def test_unwrap_extended_json_replaces_only_type_wrappers():
    wrapped = '{"a":[{"$oid":"1"}],"n":1.10,"t":{"$date":"2025-01-01T03:00:00+03:00"},"я":null}'
    unchanged = [
        '{"$oid":"top"}',
        r'{"a":"{\"$oid\":\"1\"}"}',
        '{"a":{"$oid":"","b":{"$date":2}}}',
    ]
    expected = {
        wrapped: '{"a":["1"],"n":1.10,"t":"2025-01-01T00:00:00","я":null}',
        ' {"a": {\n "$date" : "never" }}': '{"a": null}',
        r'{"a":{"$oid":"1", "$oid":"q\"}"}}': r'{"a":"q\"}"}',
        '{"a":{"$binary":{"x":[{"y":"}"}],"base64":"AA=="}}}': '{"a":"AA=="}',
        '{"a":{"$binary":{"$oid":"1"}}}': '{"a":{"$binary":"1"}}',
        **dict(zip(unchanged, unchanged)),
    }
    docs_df = parse_json_objects(
        table("body string", *expected, "[]", '{"a": NaN}', None)
    )
    assert dict(rows(docs_df, "body", unwrap_extended_json("body"))) == expected


def test_handles_deeply_nested_type_wrappers_without_python_udfs():
    body = (
        '{"": {"$oid": "near"}, "a": '
        + "[" * 7
        + '{"$numberDecimal": "1.0"}'
        + "]" * 7
        + "}"
    )
    docs_df = parse_json_objects(table("n int, body string", (1, body)))
    assert rows(find_type_wrappers(docs_df, "n")) == [
        (1, "", "oid", "near"),
        (1, "a" + ".0" * 7, "numberDecimal", "1.0"),
    ]
    assert "Python" not in get_query_plan(docs_df.select(unwrap_extended_json("body")))


def test_read_failure_does_not_block_other_sources(spark):
    sources = {
        "good": lambda: spark.range(3),
        "empty": lambda: spark.range(0),
        "broken": lambda: spark.range(3).select(raise_error("link down").cast("int")),
    }
    succeeded, empty, failed = extract_all(spark, sources)
    assert (succeeded.status, succeeded.records, empty.status) == (
        "success",
        3,
        "no_data",
    )
    assert failed.status == "error"
    assert "link down" in failed.error


def test_watermark_advances_to_max_extracted_timestamp(extract):
    assert extract.run(make_timestamps_df(1, 2, None)) == ExtractRun(
        1, 3, None, hour(2)
    )
    assert extract.run(make_timestamps_df(1, 2, None)) == ExtractRun(
        2, 0, hour(2), hour(2)
    )
    assert extract.run(make_timestamps_df(1, 2, 4)) == ExtractRun(
        3, 1, hour(2), hour(4)
    )
    assert rows(extract.rows()) == [(1, None), (1, hour(1)), (1, hour(2)), (3, hour(4))]


def test_lookback_captures_late_rows_without_rewinding_watermark(extract):
    extract.run(make_timestamps_df(8))
    lookback_run = extract.run(make_timestamps_df(5, 7), lookback=dt.timedelta(hours=2))
    assert lookback_run == ExtractRun(2, 1, hour(8), hour(8))


def test_retry_after_failed_run_extracts_rows_exactly_once(extract):
    extract.run(make_timestamps_df(1), "first")
    with stopped_before_commit():
        extract.run(make_timestamps_df(1, 4), "second")
    assert extract.mark() == hour(1)
    assert extract.run(make_timestamps_df(1, 4), "second") == extract.run(
        make_timestamps_df(1, 4, 5), "second"
    )
    assert values(extract.rows(), "t") == [hour(1), hour(4)]


def test_unreadable_watermark_triggers_full_load(extract):
    extract.run(make_timestamps_df(1))
    for path in Path(extract.store.root, "runs").rglob("*.parquet"):
        path.write_bytes(b"corrupted for this test")
    assert extract.run(make_timestamps_df(1, 4)) == ExtractRun(2, 2, None, hour(4))
