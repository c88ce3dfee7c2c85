"""Test that the change log returns the latest row per key, before and after a full snapshot."""

from millrace.sinks import change_log
from millrace.sinks.change_log import TOMBSTONE_COLUMN, ChangeLog
from millrace.sinks.store import LoadStore
from tests.support.tables import rows, count_rows_per_load, table


def test_applies_updates_deletes_and_reinserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_log, "FULL_EVERY", 3)
    log = ChangeLog(LoadStore(spark, str(tmp_path)), "rows", "id")
    assert rows(log.read("x string, id int")) == []
    expected = {}
    for changes in [
        {1: "a", 2: "a", 3: "a"},
        {1: "b"},
        {2: None},
        {3: "c"},
        {1: None, 2: "d"},
    ]:
        expected |= changes
        change_rows = [(x, key, x is None) for key, x in changes.items()]
        with log.store.new_load() as load:
            log.write(
                load,
                table(f"x string, id int, {TOMBSTONE_COLUMN} boolean", *change_rows),
            )
            pre_commit_rows = rows(log.read(including=load))
        assert (
            pre_commit_rows
            == rows(log.read())
            == sorted((x, key) for key, x in expected.items() if x)
        )
    assert count_rows_per_load(log.store, "rows") == [3, 1, 1, 2, 2]
