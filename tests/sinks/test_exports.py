"""Tests for export round trips, per-date overwrites and verification."""

import datetime as dt
import math
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from millrace.sinks.exports import ExportError, export
from tests.support.tables import assert_same_rows, table, values

pytestmark = pytest.mark.parametrize("file_format", ["csv", "json"])

MONDAY = dt.date(2025, 6, 2)
TUESDAY = dt.date(2025, 6, 3)


def test_round_trip_is_lossless(tmp_path, file_format):
    texts = [None, "", " ", '""', "\\", "\\N", "null", "#", "\0"]
    texts += [' a,"b"\t', "c\r\nd\re\n", "Ёж\xa0"]
    typed_values = [
        (
            dt.datetime(2025, 3, 30, 2, 30, 0, 1),
            dt.date.min,
            0.1 + 0.2,
            Decimal("-0.10"),
            True,
        ),
        (dt.datetime.max, dt.date(1582, 10, 10), -math.inf, None, False),
        (None,) * 5,
    ]
    data = [(text, *fields) for text in texts for fields in typed_values]
    df = table(
        "s string, t timestamp_ntz, d date, x double, m decimal(4,2), b boolean", *data
    )
    assert_same_rows(export(df, str(tmp_path), file_format, MONDAY).verify(), data)


def test_rerun_overwrites_only_its_own_date(tmp_path, file_format):
    monday = export(table("x int", 1), str(tmp_path), file_format, MONDAY)
    export(table("x int", 2), str(tmp_path), file_format, TUESDAY)
    tuesday = export(table("x int", 3), str(tmp_path), file_format, TUESDAY)
    assert (values(monday.read(), "x"), values(tuesday.read(), "x")) == ([1], [3])


def test_undated_export_fails_if_path_exists(tmp_path, file_format):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export(table("x int", 1), str(tmp_path), file_format)


def test_verify_rejects_invalid_exports(tmp_path, file_format):
    result = export(
        table("x int, y int", (1, 1), (1, 2)), str(tmp_path), file_format, MONDAY
    )
    result.verify(required=["x", "y"], unique="y")
    with pytest.raises(ExportError, match="repeats"):
        result.verify(unique="x")
    with pytest.raises(ExportError, match="lacks"):
        result.verify(required="z")
    with pytest.raises(ExportError, match="3 were written"):
        replace(result, rows=3).verify()
    with pytest.raises(ExportError, match="missing"):
        replace(result, path=str(tmp_path / "absent")).verify()
    Path(result.path, "part-corrupted-for-this-test").write_text("x,y\n1,word\n")
    with pytest.raises(ExportError, match="not valid"):
        result.verify()
