"""Tests for reading CSV files that share a schema."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from millrace.operators.frames import MissingColumnsError
from millrace.sources.csv_input import CsvInput, read_csv
from tests.support.tables import rows, values

SCHEMA = "id int, name string"


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(content, schema=SCHEMA, name="in.csv", position=None, **options):
        (tmp_path / name).write_bytes(content)
        return read_csv(
            spark, CsvInput(str(tmp_path), **options), schema, position=position
        )

    return write_and_read


@pytest.mark.parametrize("multiline", [True, False])
def test_rejects_records_with_extra_fields_and_pads_short_records(read, multiline):
    result = read(
        b'id,name\n1,a\n2\n3,c,\n4,"d,e"\nx,f\n5,"g",h\n', multiline=multiline
    )
    assert rows(result.rows) == [(None, "f"), (1, "a"), (2, None), (4, "d,e")]
    assert values(result.rejected, "raw") == ["3,c,", '5,"g",h']
    assert (result.rows.count(), result.rejected.count()) == (4, 2)
    assert values(result.rows, "id") == [None, 1, 2, 4]


def test_selects_columns_by_name(read):
    assert rows(read(b"name,extra,id\r\na,x,1\r\n").rows) == [(1, "a")]


def test_preserves_quotes_newlines_and_empty_strings(read):
    result = read(b'\xef\xbb\xbfid,name\n1,"a ""b""\nc"\n2,""\n3,\n4, d \n')
    assert rows(result.rows) == [(1, 'a "b"\nc'), (2, ""), (3, None), (4, " d ")]


@pytest.mark.parametrize("encoding", ["windows-1251", "utf-16", "koi8-r"])
def test_reads_custom_encodings_and_delimiters(read, encoding):
    content = "id;имя\n1;Ёж\n".encode(encoding)
    result = read(content, "id int, `имя` string", delimiter=";", encoding=encoding)
    assert rows(result.rows) == [(1, "Ёж")]


def test_compressed_input_without_a_header(read):
    result = read(
        gzip.compress(b"1,N/A\n"), name="in.csv.gz", header=False, null_tokens=["N/A"]
    )
    assert rows(result.rows) == [(1, None)]


def test_leading_rows_are_skipped_in_every_file(read):
    read(b"Report\nid,name\n1,a\n", name="a.csv", skip_rows=1)
    result = read(b"Report, page, two\nid,name\n2,b\n", name="b.csv", skip_rows=1)
    assert rows(result.rows) == [(1, "a"), (2, "b")]
    assert rows(result.rejected) == []


def test_records_are_numbered_in_file_order(read):
    read(b"id,name\n7,a\n8,a\n9,a\n", name="b.csv")
    result = read(b"id,name\n5,a\n", "n bigint, id int", name="a.csv", position="n")
    assert rows(result.rows) == [(1, 5), (2, 7), (3, 8), (4, 9)]


def test_columns_default_to_string_without_schema(read):
    assert rows(read(b"a.b,c\n1,2\n", schema=None).rows) == [("1", "2")]


def test_header_mismatch_fails_instead_of_misaligning_columns(read):
    read(b"id,name\n1,a\n", name="a.csv")
    result = read(b"name,id\nb,2\n", name="b.csv")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        result.rows.collect()


def test_raises_on_missing_columns_or_input_path(spark, read, tmp_path):
    with pytest.raises(MissingColumnsError, match="name"):
        read(b"id\n1\n")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv(spark, CsvInput(str(tmp_path / "absent")), SCHEMA)
