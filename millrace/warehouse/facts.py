"""Surrogate key lookups and fact tables with one row per key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    xxhash64,
)

from millrace.functions.columns import col, cols, holds
from millrace.operators.filters import filter_to_range_of
from millrace.operators.frames import Schema
from millrace.operators.joins import as_of_day_join, having_key, anti_join
from millrace.sinks.store import LoadStore
from millrace.storage import materialize
from millrace.warehouse.versions import VersioningSpec


def with_surrogate_key(
    facts: DataFrame,
    dimension: DataFrame,
    spec: VersioningSpec,
    date_column: str,
    effective_date_alias: str,
    *,
    pairs: DataFrame | None = None,
    on_missing: str = "null",
) -> DataFrame:
    """Add the surrogate key and effective date of the version valid on each fact's date.

    If no version matches, ``on_missing="null"`` keeps the fact with nulls in both columns, and
    ``on_missing="error"`` fails the job.
    For ``pairs``, see :func:`millrace.operators.joins.as_of_day_join`.
    """
    if on_missing not in ("null", "error"):
        raise ValueError(f"on_missing must be 'null' or 'error', not {on_missing!r}")
    versions = dimension.select(
        col(spec.key),
        col(spec.surrogate_key),
        F.col("effective_date").alias(effective_date_alias),
    )
    joined = as_of_day_join(
        facts, versions, spec.key, date_column, effective_date_alias, pairs=pairs
    )
    if on_missing == "null":
        return joined
    message = format_string(
        f"{spec.key} %s has no version on %s", *_cast_to_string(spec.key, date_column)
    )
    key = coalesce(col(spec.surrogate_key), raise_error(message))
    return joined.withColumn(spec.surrogate_key, key)


class FactTable:
    """A fact table with one row per ``key``, partitioned by a string column such as the month."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, partition_column: str
    ) -> None:
        self.store = LoadStore(spark, path)
        self.key = key
        self.partition = partition_column

    def restate(
        self,
        facts: DataFrame,
        scope: Column | None = None,
        name: str = "",
        **conditions: Column,
    ) -> dict:
        """Replace the stored rows matching ``scope`` (all rows by default) with ``facts``.

        New facts are appended and unchanged ones are skipped. Only partitions with updated or
        deleted facts are rewritten. An input fact outside the scope is upserted by key. Returns
        the number of new or changed rows under ``facts``, plus how many of those rows match each
        of the ``conditions``. ``name`` sets the load name.
        """
        count_exprs = {
            label: count_if(F.col("_fresh") & condition)
            for label, condition in conditions.items()
        }
        with self.store.new_load(name) as load:
            rows, replaced_partitions = facts.withColumn("_fresh", lit(True)), []
            if load.number:
                rows, replaced_partitions = self._revision(facts, scope)
            count_exprs["facts"] = count_if("_fresh")
            metrics = load.write(
                "rows", rows, self.partition, helpers="_fresh", **count_exprs
            )
            load.replaces(self.store.spark, "rows", replaced_partitions)
        return {label: metrics[label] for label in count_exprs}

    def read(self, schema: Schema | None = None) -> DataFrame:
        """Return all facts."""
        return self.store.read_partitions("rows", schema)

    def _revision(
        self, facts: DataFrame, scope: Column | None
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows to write and the partitions they replace.

        Changes are detected with a single join against the stored keys and row hashes.
        """
        stored = candidates = self.read(facts.schema)
        if scope is not None:
            facts = materialize(facts)
            out_of_scope = filter_to_range_of(
                stored.filter(~holds(scope)), facts, self.key
            )
            candidates = stored.filter(scope).union(
                having_key(out_of_scope, facts, self.key)
            )
        # xxhash64 skips nulls, so include each column's null flag in the hash.
        row_hash = xxhash64(*cols(facts.columns), *map(isnull, cols(facts.columns)))
        stored_hashes = candidates.select(*cols([self.key, self.partition]), row_hash)
        joined = facts.withColumn("_is", row_hash).join(
            stored_hashes.toDF(self.key, "_home", "_was"), self.key, "full"
        )
        changes = materialize(joined.filter(~F.col("_is").eqNullSafe(F.col("_was"))))
        stale = changes.filter(isnotnull("_was"))
        replaced_partitions = [
            value for (value,) in stale.select("_home").distinct().collect()
        ]
        unchanged = anti_join(
            stored.filter(col(self.partition).isin(replaced_partitions)),
            stale,
            self.key,
        )
        upserts = changes.filter(isnotnull("_is")).select(*cols(facts.columns))
        upserts = upserts.withColumn("_fresh", lit(True))
        return (
            upserts.unionByName(unchanged, allowMissingColumns=True),
            replaced_partitions,
        )


def _cast_to_string(*names: str) -> list[Column]:
    return [col(name).cast("string") for name in names]
