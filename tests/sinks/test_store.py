"""Tests for atomic load commits and partition writes."""

import pytest
from pyspark.sql import functions as F

from millrace import storage
from millrace.sinks.partitions import write_partitions
from millrace.sinks.store import ConcurrentLoadError, LoadStore
from tests.support.faults import stopped_before_commit
from tests.support.tables import rows, table

SCHEMA = "x int, day string"


@pytest.fixture
def store(spark, tmp_path):
    return LoadStore(spark, str(tmp_path))


def write_load(store, *data, name=None):
    with store.new_load(name) as load:
        return load.write("rows", table(SCHEMA, *data), "day", greatest=F.max("x"))


def test_reads_all_loads_or_latest_load(store):
    assert write_load(store, (1, "a"), (2, "b")) == {"rows": 2, "greatest": 2}
    write_load(store, (3, "b"))
    assert rows(store.read_all("rows")) == [(1, "a"), (2, "b"), (3, "b")]
    assert rows(store.read_latest("rows")) == [(3, "b")]


def test_load_appends_to_partitions_unless_marked_replaced(spark, store):
    write_load(store, (1, "a"), (2, "b: 1/2"), (3, "c"))
    with store.new_load() as load:
        load.write("rows", table(SCHEMA, (4, "a"), (5, "b: 1/2")), "day")
        load.replaces(spark, "rows", ["b: 1/2", "c"])
    assert rows(store.read_partitions("rows")) == [(1, "a"), (4, "a"), (5, "b: 1/2")]


def test_uncommitted_load_is_not_visible(store):
    write_load(store, (1, "a"))
    with stopped_before_commit():
        write_load(store, (2, "a"), name="June/2_b")
    assert not store.find("June/2_b")
    write_load(store, (3, "a"), name="June/2_b")
    assert store.find("June/2_b").number == 1
    assert rows(store.read_all("rows")) == [(1, "a"), (3, "a")]


def test_empty_stores_and_loads_can_be_read_with_a_schema(store):
    assert rows(store.read_all("rows", SCHEMA)) == []
    assert write_load(store)["rows"] == 0
    assert rows(store.read_all("rows", SCHEMA)) == []


def test_concurrent_load_is_rejected(store):
    with pytest.raises(ConcurrentLoadError), store.new_load():
        write_load(store, (1, "a"))
    assert len(store.loads()) == 1


@pytest.mark.parametrize(("overwrite", "kept"), [(True, 3), (False, 2)])
def test_existing_partition_is_overwritten_or_skipped(spark, tmp_path, overwrite, kept):
    output_dir = str(tmp_path / "out")
    write_partitions(table(SCHEMA, (1, "a"), (2, "b")), output_dir, "day", overwrite)
    write_partitions(table(SCHEMA, (3, "b"), (4, "c")), output_dir, "day", overwrite)
    assert rows(spark.read.parquet(output_dir)) == [(1, "a"), (kept, "b"), (4, "c")]


def test_failed_write_leaves_partitions_unchanged(spark, tmp_path):
    write_partitions(table(SCHEMA, (1, "a")), str(tmp_path), "day")
    failing_df = spark.range(9).selectExpr("int(1 / id) AS x", "'a' AS day")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_partitions(failing_df, str(tmp_path), "day")
    assert rows(spark.read.parquet(str(tmp_path))) == [(1, "a")]


def test_temp_files_use_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(storage.CHECKPOINT_DIR_KEY)
    assert storage.resolve_output_dir(spark, None).startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path
        for path in storage.materialize(spark.range(3)).inputFiles()
    )
