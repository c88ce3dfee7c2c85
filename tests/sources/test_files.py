"""Tests for ingesting files that vary in format and schema and may be corrupt."""

import csv
import datetime as dt
import gzip
import io
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, length, size

from millrace.operators.unions import with_lineage
from millrace.sources import files
from millrace.sources.archives import decompress, unzip
from millrace.sources.delimited import read_delimited, detect_delimiter
from millrace.sources.json_files import flatten_records, read_json_files
from millrace.sources.mixed import read_mixed
from millrace.sources.workbooks import read_workbooks, parse_sheet_columns
from tests.support.odd_files import build_zip, build_workbook
from tests.support.tables import rows, table, values

RECORDS = st.lists(
    st.lists(st.text('a,"\r\n \\я', max_size=4), min_size=1, max_size=3), max_size=4
)


def make_files_df(contents):
    return table(
        files.FILES_SCHEMA,
        *[(path, None, content) for path, content in contents.items()],
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(tables=st.lists(RECORDS, min_size=12, max_size=12))
def test_python_csv_writer_output_round_trips(tables):
    def to_csv(records):
        buffer = io.StringIO()
        csv.writer(buffer).writerows([["x", "y", "z"], *records])
        return buffer.getvalue().encode()

    contents = read_delimited(
        make_files_df({f"{n:02}": to_csv(t) for n, t in enumerate(tables)})
    )
    actual = rows(contents.records(), "file_path", "record_no", "fields")
    assert [fields for *_, fields in actual] == [
        record for records in tables for record in records
    ]


def test_long_fields_and_records_are_not_truncated():
    content = "x\n" + '"' + 'a""\n' * 200_000 + '"\n' + "1," * 50_000
    contents = read_delimited(make_files_df({"long.csv": content.encode()}))
    assert values(contents.records(), length(col("fields")[0])) == [600_000]
    assert values(contents.surplus_records(), size("fields")) == [50_001]


def test_reports_skip_reason_for_each_unreadable_file():
    # These files are synthetic and deliberately corrupted.
    invalid = {
        "missing": None,
        "empty": b"\n\n",
        "not_utf8": "x\nЁж\n".encode("cp1251"),
        "repeated_header": b"x,x\n1,2\n",
        "damaged.gz": gzip.compress(b"x\n1\n")[:-6],
    }
    contents = read_delimited(decompress(make_files_df({**invalid, "good": b"x\n1"})))
    assert dict(rows(contents.skipped_files())) == {
        name: name.split(".")[0] for name in invalid
    }
    assert values(contents.records(), "file_path") == ["good"]


def test_delimiter_detection_requires_equal_field_counts_in_leading_records():
    contents = {
        "semicolon": b'a;b;c\n1,5;"2;3";4',
        "comma": b"a,b|c\n1,2|3",
        "none": b"a,b\n1",
    }
    detected_df = detect_delimiter(files.with_text(make_files_df(contents)))
    assert rows(detected_df, "file_path", coalesce("delimiter_name", "problem")) == [
        ("comma", "comma"),
        ("none", "no_delimiter"),
        ("semicolon", "semicolon"),
    ]


def test_unzip_prefers_named_member_over_first():
    zip_df = make_files_df(
        {"a": build_zip({"z": "1", "m": "2"}), "b": build_zip({"z": "3", "a": "4"})}
    )
    assert rows(unzip(zip_df, "m"), "member_name", "file_bytes") == [
        ("m", b"2"),
        ("z", b"3"),
    ]
    assert values(unzip(zip_df, "m", or_first=False), "problem") == [None, "no_member"]


def test_selects_worksheet_by_index_or_name():
    df = make_files_df(
        {
            "b": build_workbook(
                {"One": [["n"], [1]], "Two": [[None, "n"], [], ["x", 2.0]]}
            )
        }
    )
    for sheet, expected in {0: (2, 1), 1: (3, 2), "Two": (3, 2)}.items():
        records_df = read_workbooks(df, sheet).records()
        assert rows(parse_sheet_columns(records_df, "n int"), "sheet_row", "n") == [
            expected
        ]


def test_unions_all_formats_by_column_name():
    contents = {
        "a.csv": b"id,name\n1,a\n",
        "b.tsv": b"name\tID\nb\t2\n",
        "c.json": b'[{"id": 3}]',
        "d.zip": build_zip({"in.csv": "id\n4\n"}),
        "e.xlsx": build_workbook({"One": [["id"], [5]]}),
        "f.txt": b"id\n6\n",
    }
    union_df = read_mixed(make_files_df(contents)).stacked()
    assert union_df.columns == ["source_file", "ID", "id_2", "name"]
    assert rows(union_df) == [
        ("a.csv", None, "1", "a"),
        ("b.tsv", "2", None, "b"),
        ("c.json", None, "3", None),
        ("d.zip", None, "4", None),
        ("e.xlsx", None, "5", None),
    ]


def test_glob_is_recursive_only_with_double_star():
    df = make_files_df(
        dict.fromkeys(["a/x.csv", "a/b/y.csv", "a/z.tsv", "a/xcsv"], b"")
    )
    assert values(files.filter_by_glob(df, "a/?.{csv,tsv}"), "file_path") == [
        "a/x.csv",
        "a/z.tsv",
    ]
    assert values(files.filter_by_glob(df, "a/**.csv"), "file_path") == [
        "a/b/y.csv",
        "a/x.csv",
    ]


def test_read_folder_returns_relative_paths_and_utc_timestamps(spark, tmp_path):
    path = tmp_path / "in box" / "a+b 100%" / "чай.csv"
    path.parent.mkdir(parents=True)
    path.write_bytes(b"x")
    os.utime(path, (0, dt.datetime(2025, 6, 1, 12, tzinfo=dt.UTC).timestamp()))
    files_df = files.read_folder(spark, str(tmp_path / "in box"))
    assert rows(files_df) == [("a+b 100%/чай.csv", dt.datetime(2025, 6, 1, 12), b"x")]


def test_files_excluded_by_glob_are_not_opened(spark, tmp_path, configure):
    (tmp_path / "small.csv").write_bytes(b"x")
    (tmp_path / "large.bin").write_bytes(b"x" * 100)
    configure({"spark.sql.sources.binaryFile.maxLength": "10"})
    matched_df = files.filter_by_glob(files.read_folder(spark, str(tmp_path)), "*.csv")
    assert values(matched_df, "file_bytes") == [b"x"]


def test_oversized_file_does_not_block_other_files(spark, tmp_path, configure):
    (tmp_path / "small.csv").write_bytes(b"x\n1")
    (tmp_path / "large.csv").write_bytes(b"x\n" * 100)
    configure({"spark.sql.sources.binaryFile.maxLength": "10"})
    contents = read_delimited(files.read_folder(spark, str(tmp_path)))
    assert values(contents.records(), "file_path") == ["small.csv"]
    assert values(contents.skipped_files(), "file_path") == ["large.csv"]


@pytest.mark.parametrize("width", [5, 501, 2000])
def test_preserves_all_columns_regardless_of_header_width(width):
    names = [f"n{n:04}" for n in range(width)]
    files_df = make_files_df(
        {"narrow": b"n0001\n7\n", "wide": f"{','.join(names)}\n".encode() * 2}
    )
    union_df = read_delimited(files_df).stacked()
    assert union_df.columns == ["source_file", *names]
    assert rows(union_df) == [
        ("narrow", None, "7", *[None] * (width - 2)),
        ("wide", *names),
    ]


def test_with_lineage_preserves_existing_source_column():
    union_df = read_delimited(make_files_df({"a": b"source\nadvert\n"})).stacked()
    lineage_df = with_lineage(union_df, "ftp", dt.datetime(2025, 6, 1))
    assert rows(lineage_df, "source", "source_2") == [("ftp", "advert")]


def test_flattens_json_records_with_inferred_schema():
    df = make_files_df(
        {"a": b'[{"n": 1, "pay": {"by": "card"}}]', "b": b'{"n": 2}', "c": b"{"}
    )
    flattened_df = flatten_records(read_json_files(df))
    assert flattened_df.columns == ["source_file", "n", "pay.by"]
    assert rows(flattened_df) == [("a", 1, "card"), ("b", 2, None)]
    assert flatten_records(read_json_files(df.limit(0))).columns == ["source_file"]
