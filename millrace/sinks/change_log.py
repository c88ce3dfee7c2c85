"""A keyed merge-on-read table to which each load writes only the changed rows."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from millrace.functions.columns import Names, as_list, cols, holds
from millrace.operators.frames import Schema, as_schema, other_columns
from millrace.sinks.store import Load, LoadStore

TOMBSTONE_COLUMN = "_removed"
# A full snapshot is written at this interval, so a read never opens more than this many loads.
FULL_EVERY = 64

_METADATA_SCHEMA = f"{TOMBSTONE_COLUMN} boolean, _load int"


class ChangeLog:
    """A store table with unique, non-null keys; reads return the latest version of each row."""

    def __init__(self, store: LoadStore, table: str, keys: Names) -> None:
        self.store = store
        self.table = table
        self.keys = as_list(keys)

    def write(
        self, load: Load, changes: DataFrame, *, helpers: Names = (), **metrics: Column
    ) -> dict[str, Any]:
        """Write upserts, and deletes flagged in ``TOMBSTONE_COLUMN``. Call this in every load.

        See :meth:`Load.write` for the other arguments and the return value.
        """
        if TOMBSTONE_COLUMN not in changes.columns:
            changes = changes.withColumn(TOMBSTONE_COLUMN, lit(False))
        if load.number and load.number % FULL_EVERY == 0:
            existing = self.read(
                changes.drop(TOMBSTONE_COLUMN, *as_list(helpers)).schema
            )
            unchanged = existing.join(changes, self.keys, "left_anti").withColumn(
                TOMBSTONE_COLUMN, lit(False)
            )
            changes = changes.unionByName(unchanged, allowMissingColumns=True)
        versioned = changes.withColumn("_load", lit(load.number))
        return load.write(self.table, versioned, helpers=helpers, **metrics)

    def read(
        self, schema: Schema | None = None, including: Load | None = None
    ) -> DataFrame:
        """Return the table's committed state, optionally ``including`` an in-progress load."""
        loads = self.store.loads() + ([including] if including else [])
        loads = loads[(len(loads) - 1) // FULL_EVERY * FULL_EVERY :]
        if schema is not None:
            schema = StructType([*as_schema(schema), *as_schema(_METADATA_SCHEMA)])
        df = self.store.read(self.table, loads, schema)
        data_columns = other_columns(df, TOMBSTONE_COLUMN, "_load")
        if len(loads) > 1:
            deltas = self.store.read(self.table, loads[1:], df.schema)
            latest_versions = deltas.groupBy(*cols(self.keys)).agg(
                F.max("_load").alias("_newest")
            )
            is_superseded = holds(col("_load") < col("_newest"))
            df = df.join(latest_versions, self.keys, "left").filter(~is_superseded)
        return df.filter(~col(TOMBSTONE_COLUMN)).select(*cols(data_columns))
