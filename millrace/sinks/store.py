"""Parquet tables updated through atomic loads.

Plain Parquet has no transactions, and a job cannot overwrite its own input. Each load therefore
writes to new directories, ``<table>/load=<id>``, then creates an empty commit marker in ``_loads``.
Readers see only committed loads. An interrupted load is never visible, a named load can be detected
when it is resubmitted, and nothing is ever deleted. A store supports one writer at a time.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from millrace import storage
from millrace.functions.columns import Names, alias_columns, as_list, cols
from millrace.operators.frames import Schema, as_schema, create_empty_df
from millrace.sinks.partitions import rebalance_for_write

# The partition value Spark uses for rows whose partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_REPLACES_PREFIX = "_replaces_"


class ConcurrentLoadError(RuntimeError):
    """Another load committed while this one was running, so this one is based on stale data."""


@dataclass(frozen=True)
class Load:
    """One load of a store, numbered from 0. Each attempt writes to its own directories."""

    root: str
    number: int
    attempt: str
    name: str

    @property
    def id(self) -> str:
        """The identifier used in this attempt's directory names; it sorts by load number."""
        return f"{self.number:09d}_{self.attempt}"

    def folder(self, table: str) -> str:
        """Return this load's output directory for a table."""
        return f"{self.root}/{table}/load={self.id}"

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Names = (),
        *,
        helpers: Names = (),
        gather: bool = True,
        **metrics: Column,
    ) -> dict[str, Any]:
        """Write this load's rows to a table; return the ``rows`` count and any extra ``metrics``.

        ``helpers`` are columns that the metrics may use but that are not stored. Disable ``gather``
        to skip the rebalance shuffle if there are few enough partitions for each task to write all.
        """
        observation = Observation()
        aggregates = alias_columns({"rows": count("*"), **metrics})
        rebalanced_df = rebalance_for_write(df, partition_by) if gather else df
        output_df = rebalanced_df.observe(observation, *aggregates).drop(
            *as_list(helpers)
        )
        output_df.write.parquet(self.folder(table), partitionBy=as_list(partition_by))
        return observation.get

    def replaces(
        self, spark: SparkSession, table: str, partitions: Iterable[str]
    ) -> None:
        """Mark earlier loads' rows in these partitions as superseded. Call after writing the table.

        The table must be partitioned by one column. A listed partition that this load did not write
        becomes empty.
        """
        for value in partitions:
            storage.create_marker(
                spark, f"{self.folder(table)}/{_REPLACES_PREFIX}{quote(value, safe='')}"
            )


class LoadStore:
    """A directory of tables that are loaded together."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    def loads(self) -> list[Load]:
        """List the committed loads, oldest first."""
        markers = storage.list_dir(self.spark, f"{self.root}/_loads")
        parts = [marker.split("_", 2) for marker in markers if marker[0].isdigit()]
        return [
            Load(self.root, int(n), attempt, unquote(name))
            for n, attempt, name in parts
        ]

    def find(self, name: str | None) -> Load | None:
        """Return the committed load with this name, if there is one."""
        return next((load for load in self.loads() if name and load.name == name), None)

    @contextmanager
    def new_load(self, name: str | None = None) -> Iterator[Load]:
        """Start a load and commit it when the ``with`` block exits without an error."""
        previous_loads = self.loads()
        load = Load(self.root, len(previous_loads), uuid.uuid4().hex[:12], name or "")
        yield load
        if self.loads() != previous_loads:
            raise ConcurrentLoadError(
                f"{self.root} changed during this load; run it again"
            )
        marker = f"{self.root}/_loads/{load.id}_{quote(load.name, safe='')}"
        storage.create_marker(self.spark, marker)

    def read(
        self, table: str, loads: Sequence[Load], schema: Schema | None = None
    ) -> DataFrame:
        """Read the rows that the given loads wrote to a table."""
        return self._read_folders(table, [load.folder(table) for load in loads], schema)

    def read_all(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read an append-only table across all committed loads."""
        return self.read(table, self.loads(), schema)

    def read_latest(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read the latest snapshot of a table that every load replaces."""
        return self.read(table, self.loads()[-1:], schema)

    def read_partitions(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read a table whose partitions are appended to, unless a load ``replaces`` them."""
        return self._read_folders(
            table, list(chain(*self.partitions(table).values())), schema
        )

    def partitions(self, table: str) -> dict[str, list[str]]:
        """Return a table's active partition directories, keyed by partition value."""
        paths = defaultdict(list)
        for load in self.loads():
            entries = storage.list_dir(self.spark, load.folder(table))
            for entry in entries:
                if entry.startswith(_REPLACES_PREFIX):
                    paths.pop(unquote(entry.removeprefix(_REPLACES_PREFIX)), None)
            for entry in entries:
                if "=" in entry:
                    paths[unquote(entry.partition("=")[2])].append(
                        f"{load.folder(table)}/{entry}"
                    )
        return dict(paths)

    def _read_folders(
        self, table: str, paths: list[str], schema: Schema | None
    ) -> DataFrame:
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"{self.root} has no finished load of {table}")
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.option("basePath", f"{self.root}/{table}")
        if schema is None:
            return reader.parquet(*paths).drop("load")
        schema = as_schema(schema)
        return reader.schema(schema).parquet(*paths).select(*cols(schema.names))
