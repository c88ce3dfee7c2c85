"""Tests for reading valid JSON that is very large or has duplicate keys. All data is synthetic."""

import datetime as dt

import pytest
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    concat,
    count,
    lit,
    repeat,
)

from millrace import plans
from millrace.sources.json_files import read_json_files
from tests.support.odd_tables import write_tables
from tests.support.tables import rows, values

NOON = dt.datetime(2025, 6, 30, 12)
DUPLICATE_KEY_JSON = (
    '[{"quantity": 1}, {"quantity": 2, "quantity": 3}, {"quantity": 4}]'
)


@pytest.fixture
def plain_session(spark):
    """Return a new Spark session that the library has not configured."""
    return spark.newSession()


def test_duplicate_key_in_file_uses_last_value(plain_session, tmp_path):
    file = {
        "file_path": "sales/a/b.json",
        "modified_at": NOON,
        "file_bytes": DUPLICATE_KEY_JSON.encode(),
    }
    result_df = plans.json_files_scan(
        plain_session, write_tables(tmp_path, landed_files=[file])
    )
    assert values(result_df, "quantity") == [1, 3, 4]


def test_response_with_duplicate_key_is_stored_unchanged(plain_session, tmp_path):
    response = {
        "payload_id": 1,
        "request_id": 1,
        "source_name": "posts",
        "received_at": NOON,
    }
    data_dir = write_tables(
        tmp_path,
        raw_payloads=[response | {"http_status": 200, "body": DUPLICATE_KEY_JSON}],
    )
    result_df = plans.raw_response_landing(plain_session, data_dir, output_dir=data_dir)
    assert rows(result_df, "records", "raw_text_responses") == [(3, 0)]
    assert values(plain_session.read.parquet(f"{data_dir}/raw_responses"), "body") == [
        DUPLICATE_KEY_JSON
    ]


@pytest.mark.parametrize(
    ("records", "expected"), [(1400, [(None, 1400)]), (1, [("record_too_large", 0)])]
)
def test_140_mb_file_is_not_reported_as_invalid_json(spark, records, expected):
    padding = repeat(col("id").cast("string"), 140_000_000 // records)
    record = concat(lit('{"a":"'), padding, lit('"}'))
    joined_records = array_join(array_repeat(record, records), ",")
    content = concat(lit("["), joined_records, lit("]")).cast("binary")
    files_df = (
        spark.range(1)
        .select(lit("large.json"), content)
        .toDF("file_path", "file_bytes")
    )
    assert (
        rows(read_json_files(files_df).rows.groupBy("problem").agg(count("record")))
        == expected
    )
