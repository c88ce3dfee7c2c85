"""Persisted SCD Type 2 dimensions, versioned by change date or by load time."""

import datetime as dt
import logging
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from millrace.functions.columns import all_of, col, cols, literal
from millrace.functions.dates import to_calendar_date
from millrace.functions.predicates import all_not_null
from millrace.operators.duplicates import get_latest_records
from millrace.operators.filters import filter_time_range
from millrace.operators.frames import other_columns, create_small_df
from millrace.operators.joins import having_key, lookup_join
from millrace.sinks.change_log import TOMBSTONE_COLUMN, ChangeLog
from millrace.sinks.store import Load, LoadStore
from millrace.storage import materialize
from millrace.warehouse.keys import assign_surrogate_keys
from millrace.warehouse.versions import (
    VersioningSpec,
    get_latest_daily_states,
    get_snapshot_at,
    build_versions,
)

log = logging.getLogger(__name__)

_CHANGES_SCHEMA = "load_no int, inserted bigint, updated bigint, unchanged bigint"


@dataclass(frozen=True)
class KeyChangeCounts:
    """Number of inserted, updated and unchanged keys in a batch."""

    inserted: int
    updated: int
    unchanged: int


class DailyDimension:
    """An SCD Type 2 dimension with versions from ``effective_date`` through ``expiration_date``.

    The latest state per key and day is stored alongside the versions, so a batch may contain any
    dates, including late-arriving and duplicate records. The history of each affected key is
    rebuilt from its states, making the result independent of batch boundaries. A version retains
    its surrogate key as long as its business key has a version with that effective date. Each load
    writes only new states and the versions they change.
    """

    def __init__(self, spark: SparkSession, path: str, spec: VersioningSpec) -> None:
        self.store = LoadStore(spark, path)
        self.spec = spec
        self.versions = ChangeLog(self.store, "versions", [spec.key, "effective_date"])

    def read(self) -> DataFrame:
        """Return all versions."""
        return self.versions.read()

    def changes(self) -> DataFrame:
        """Return the number of inserted, updated and unchanged keys for each load."""
        return self.store.read_all("changes", _CHANGES_SCHEMA)

    def touched_after(self, load_count: int) -> DataFrame:
        """Return each key's earliest effective date loaded after the first ``load_count`` loads."""
        schema = self.store.read_latest("states").schema
        states = self.store.read("states", self.store.loads()[load_count:], schema)
        return states.groupBy(col(self.spec.key)).agg(
            F.min("effective_date").alias("touched_from")
        )

    def catch_up(self, history: DataFrame) -> DataFrame:
        """Load new and late-arriving states from a source's full history; return all versions."""
        if not self.store.loads():
            self.load(history)
        else:
            new_states = materialize(
                self._unseen(get_latest_daily_states(history, self.spec))
            )
            if not new_states.isEmpty():
                self.load(new_states.select(*cols(history.columns)))
        return self.read()

    def load(self, states: DataFrame) -> KeyChangeCounts:
        """Merge a batch of states in a single atomic load."""
        with self.store.new_load() as load:
            return self.merge(states, load)

    def merge(self, states: DataFrame, load: Load) -> KeyChangeCounts:
        """Merge a batch of states within a load started by the caller."""
        spec, key_count = self.spec, 0
        daily_states = get_latest_daily_states(states, spec)
        if load.number:
            day = to_calendar_date(spec.time)
            valid_states = states.filter(all_not_null([spec.key, spec.time]))
            key_count, *date_range = valid_states.agg(
                count_distinct(col(spec.key)), F.min(day), F.max(day)
            ).first()
            daily_states = self._unseen(daily_states, *date_range)
        load.write("states", daily_states)
        new_states = self.store.read("states", [load], daily_states.schema)
        if load.number:
            changed_versions = self._revised(new_states)
        else:
            action = when(F.col("is_current"), "inserted")
            changed_versions = build_versions(new_states, spec).withColumn(
                "_action", action
            )
        count_exprs = {
            name: count_if(F.col("_action") == name) for name in ("inserted", "updated")
        }
        keyed_versions = assign_surrogate_keys(
            changed_versions, spec.surrogate_key, load
        )
        metrics = self.versions.write(
            load, keyed_versions, helpers="_action", **count_exprs
        )
        inserted = metrics["inserted"]
        updated = metrics["updated"]
        changes = KeyChangeCounts(
            inserted, updated, max(key_count - inserted - updated, 0)
        )
        report = create_small_df(
            self.store.spark, [(load.number, *astuple(changes))], _CHANGES_SCHEMA
        )
        load.write("changes", report)
        log.info("%s: %s", self.store.root, changes)
        return changes

    def _unseen(
        self,
        daily_states: DataFrame,
        first_day: dt.date | None = None,
        last_day: dt.date | None = None,
    ) -> DataFrame:
        """Return the daily states that are newer than any stored for the same key and day.

        All input states must fall within the given date range.
        """
        spec, version_keys = self.spec, self.versions.keys
        stored = self.store.read_all("states", daily_states.schema)
        existing = filter_time_range(stored, "effective_date", first_day, last_day)
        existing = existing.select(
            *cols(version_keys), col(spec.order_by).alias("_seen")
        )
        is_stale = col(spec.order_by) <= F.col("_seen")
        return lookup_join(
            daily_states, existing, version_keys, "left_anti", where=is_stale
        )

    def _revised(self, new_states: DataFrame) -> DataFrame:
        """Rebuild the versions for the keys in ``new_states`` and return those that changed.

        ``_action`` is set on one row per key. A key has at most one state per day and load, so
        even hot keys have few rows.
        """
        spec, version_keys = self.spec, self.versions.keys
        stored_states = having_key(
            self.store.read_all("states", new_states.schema), new_states, spec.key
        )
        rebuilt = build_versions(
            get_latest_records(
                stored_states.union(new_states), version_keys, spec.order_by
            ),
            spec,
        )
        attributes = struct(*cols(other_columns(rebuilt, *version_keys)))
        stored_versions = having_key(self.read(), new_states, spec.key)
        joined = rebuilt.select(*cols(version_keys), attributes.alias("_new")).join(
            stored_versions.select(
                *cols([*version_keys, spec.surrogate_key]), attributes.alias("_old")
            ),
            version_keys,
            "full",
        )
        old = F.col("_old")
        new = F.col("_new")
        key_window = Window.partitionBy(col(spec.key))
        action = when(count(old).over(key_window) == 0, "inserted").otherwise("updated")
        is_first = row_number().over(key_window.orderBy("effective_date")) == 1
        change_columns = {
            "_content": coalesce(new, old),
            "_action": when(is_first, F.col("_action")),
            TOMBSTONE_COLUMN: new.isNull(),
        }
        return (
            joined.withColumn("_action", action)
            .filter(~new.eqNullSafe(old))
            .withColumns(change_columns)
            .select("*", "_content.*")
            .select(
                *cols([spec.surrogate_key, *rebuilt.columns]),
                TOMBSTONE_COLUMN,
                "_action",
            )
        )


class SnapshotDimension:
    """An SCD Type 2 dimension versioned by load time, from ``valid_from`` to ``valid_to``.

    Changes are detected between snapshots, so a change reverted between loads is not recorded.
    Values are compared with exact, null-safe equality. Closed versions are never rewritten; each
    load replaces only the current ones.
    """

    def __init__(self, spark: SparkSession, path: str, spec: VersioningSpec) -> None:
        self.store = LoadStore(spark, path)
        self.spec = spec

    def read(self) -> DataFrame:
        """Return all versions."""
        return self._stored(self._opened(self.staging(), lit(None))).drop("part")

    def staging(self) -> DataFrame:
        """Return the snapshot staged by the latest load."""
        return self.store.read_latest("staging")

    def load(self, states: DataFrame, load_time: dt.datetime) -> KeyChangeCounts | None:
        """Stage and merge each key's latest state before ``load_time``.

        Repeating a load time is a no-op that returns None. New loads must be in time order.
        """
        spec, load_name = self.spec, load_time.isoformat()
        if self.store.find(load_name):
            return None
        if any(
            dt.datetime.fromisoformat(load.name) > load_time
            for load in self.store.loads()
        ):
            raise ValueError(f"{self.store.root} already has a load after {load_time}")
        snapshot = get_snapshot_at(states, spec, load_time)
        load_ts = literal(load_time)
        with self.store.new_load(load_name) as load:
            staged_count = load.write("staging", snapshot)["rows"]
            merged = self._merged(
                self.store.read("staging", [load], snapshot.schema), load_ts
            )
            metrics = load.write(
                "versions",
                assign_surrogate_keys(merged, spec.surrogate_key, load).withColumn(
                    "part", _version_partition()
                ),
                "part",
                gather=False,
                opened=count_if(F.col("valid_from") == load_ts),
                closed=count_if(F.col("valid_to") == load_ts),
            )
            load.replaces(self.store.spark, "versions", ["current"])
        opened_count = metrics["opened"]
        closed_count = metrics["closed"]
        changes = KeyChangeCounts(
            opened_count - closed_count, closed_count, staged_count - opened_count
        )
        log.info("%s at %s: %s", self.store.root, load_time, changes)
        return changes

    def _merged(self, staging: DataFrame, load_ts: Column) -> DataFrame:
        """Join current versions to staged rows, closing changed versions and opening new ones."""
        spec = self.spec
        incoming = self._opened(staging, load_ts)
        key = col(spec.key)
        version = struct(*cols(incoming.columns))
        stored = self._stored(incoming).filter(F.col("part") == "current")
        current = stored.select(key, version.alias("_old"))
        joined = current.join(
            incoming.select(key, version.alias("_new")), spec.key, "full"
        )

        old, new = F.col("_old"), F.col("_new")
        is_unchanged = all_of(
            old[name].eqNullSafe(new[name]) for name in [spec.key, *spec.tracked]
        )
        closed = old.withField("valid_to", load_ts).withField("is_current", lit(False))
        output_versions = (
            when(new.isNull() | is_unchanged, array(old))
            .when(old.isNull(), array(new))
            .otherwise(array(closed, new))
        )
        return joined.select(inline(output_versions))

    def _opened(self, staging: DataFrame, load_ts: Column) -> DataFrame:
        validity_columns = {
            "valid_from": load_ts.cast("timestamp_ntz"),
            "valid_to": lit(None).cast("timestamp_ntz"),
            "is_current": lit(True),
        }
        null_key = lit(None).cast("bigint").alias(self.spec.surrogate_key)
        return staging.select(null_key, "*").withColumns(validity_columns)

    def _stored(self, template: DataFrame) -> DataFrame:
        return self.store.read_partitions(
            "versions", template.withColumn("part", _version_partition()).schema
        )


def _version_partition() -> Column:
    return when(F.col("is_current"), "current").otherwise("closed")
