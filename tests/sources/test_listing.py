"""Tests that distributed listing matches Spark's reader and the seen-files log deduplicates."""

import pytest
from pyspark.errors import PythonException

from millrace.sources import files, listing
from tests.support.tables import rows, values


def write(folder, contents):
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_distributed_listing_matches_spark_reader(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "_BYTES_AT_ONCE", 30)
    monkeypatch.setattr(listing, "_NAMES_AT_ONCE", 7)
    visible = ["top.csv", "a+b 100%/чай.csv", "a/b/c/deep.csv.gz", "_day=1/x.csv"]
    visible += [f"many/{number}.csv" for number in range(100)]
    hidden = [
        "_SUCCESS",
        "a/.x.csv",
        "_temporary/x.csv",
        ".work/x.csv",
        "a/x.csv._COPYING_",
    ]
    contents = {name: name.encode() for name in visible + hidden} | {"a/empty.csv": b""}
    folder = write(tmp_path / "in box #1 50%25 ящик", contents)
    files_df = listing.with_bytes(listing.list_files(spark, folder)).drop(
        "folder", "length"
    )
    assert rows(files_df) == rows(files.read_folder(spark, folder))
    assert sorted(values(files_df, "file_path")) == sorted([*visible, "a/empty.csv"])


def test_file_deleted_after_listing_has_null_bytes(spark, tmp_path):
    listing_df = listing.list_files(
        spark, write(tmp_path, {"gone": b"1", "kept": b"2"})
    )
    (tmp_path / "gone").unlink()
    actual = rows(listing.with_bytes(listing_df), "file_path", "file_bytes")
    assert actual == [("gone", None), ("kept", b"2")]


def test_raises_on_missing_folder(spark, tmp_path):
    assert listing.tasks_can_list(spark, str(tmp_path))
    assert not listing.tasks_can_list(spark, f"{tmp_path}/absent")
    with pytest.raises(PythonException, match="absent"):
        listing.list_files(spark, f"{tmp_path}/absent")


def test_seen_files_log_deduplicates_by_folder_and_path(spark, tmp_path):
    seen_files = listing.SeenFilesLog(spark, f"{tmp_path}/ledger")
    for folder, name in [("one", "a"), ("one", "b"), ("one", "b"), ("other", "a")]:
        seen_files.note(
            listing.list_files(spark, write(tmp_path / folder, {name: b"x"})), 10
        )
    assert values(seen_files.read(), "file_path") == ["a", "a", "b"]


def test_seen_files_log_tracks_empty_and_oversized_files(spark, tmp_path, configure):
    configure({"spark.sql.sources.binaryFile.maxLength": "10"})
    folder = write(
        tmp_path / "in", {"empty": b"", "fits": b"x" * 10, "large": b"x" * 11}
    )
    seen_files = listing.SeenFilesLog(spark, f"{tmp_path}/ledger")
    seen_files.note(listing.list_files(spark, folder), 10)
    skipped_df = files.list_empty_or_oversized_files(spark, folder, seen_files)
    assert rows(skipped_df, "file_path", "file_bytes") == [
        ("empty", b""),
        ("large", None),
    ]
    assert rows(skipped_df) == rows(files.list_empty_or_oversized_files(spark, folder))
