"""Partition documents into size-bounded shards by extendible hashing (Fagin et al., 1979).

A bucket holds the documents whose hash starts with its prefix. Only buckets over the byte limit
split, using the next hash bit. As a corpus grows, a document therefore either stays in its shard or
moves to a descendant of it, and its shard can always be looked up from its hash.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    collect_list,
    concat,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from millrace.functions.columns import col, cols
from millrace.operators.joins import having_key, lookup_join
from millrace.operators.ordering import with_running_total
from millrace.storage import materialize

HASH_BITS = 63
LEVELS_PER_PASS = 8


@dataclass(frozen=True)
class Sharding:
    """Sharded documents and their shard metadata.

    ``rows`` holds the documents with their ``hash``, ``n_bytes`` and ``shard``. ``shards`` has each
    shard's ``prefix`` of ``depth`` bits, ``shard_documents`` and ``shard_bytes``. A shard is named
    ``b`` followed by its prefix bits.
    """

    rows: DataFrame
    shards: DataFrame

    def write(self, path: str) -> "Sharding":
        """Write one Parquet file per shard, sorted by hash, to a new directory and read them back.

        The shard metadata is written last, so its presence marks the output as complete.
        """
        partitioned = self.rows.repartition("shard").sortWithinPartitions(
            "shard", "hash"
        )
        partitioned.write.parquet(
            f"{path}/rows", partitionBy="shard", compression="zstd"
        )
        self.shards.write.parquet(f"{path}/shards")
        spark = self.rows.sparkSession
        return Sharding(
            spark.read.schema(self.rows.schema).parquet(f"{path}/rows"),
            spark.read.schema(self.shards.schema).parquet(f"{path}/shards"),
        )


def shard_documents(
    docs: DataFrame,
    max_bytes: int,
    *,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> Sharding:
    """Assign every row to a shard, with at most ``max_bytes`` of UTF-8 text per shard.

    Documents are never split, so one over the limit gets its own shard. Empty buckets are omitted,
    and empty input produces no shards. Null text counts as 0 bytes. The hash is computed from the
    ID and text, either of which may be null; duplicate rows share a shard unless their combined
    size exceeds the limit. Existing columns with the same names as the new ones are replaced.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    hashed = docs.select(
        struct(*cols(docs.drop("hash", "n_bytes", "shard").columns)).alias("row"),
        _hash(lit(seed), col(doc_id), col(text)).alias("hash"),
        zeroifnull(octet_length(col(text))).cast("bigint").alias("n_bytes"),
    )
    sizes = materialize(_aggregate_sizes_by_hash(hashed))
    hot_hashes = materialize(sizes.filter(_is_oversized(max_bytes)))
    if not hot_hashes.isEmpty():
        hashed = _salt_hot_hashes(hashed, hot_hashes)
        sizes = materialize(_aggregate_sizes_by_hash(hashed))
    shards = materialize(_find_leaf_buckets(sizes, max_bytes))
    return Sharding(
        _assign_shards(hashed, shards).select("row.*", "hash", "n_bytes", "shard"),
        shards,
    )


def _find_leaf_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Find the buckets within the size limit whose parents exceed it, several levels per pass."""
    leaves = []
    for min_depth in range(0, HASH_BITS, LEVELS_PER_PASS):
        max_depth = min_depth + LEVELS_PER_PASS - 1
        prefixed = sizes.withColumn("prefix", _hash_prefix(max_depth))
        totals = prefixed.groupBy("prefix").agg(
            F.min("hash").alias("hash"), *_shard_size_aggregates()
        )
        levels = totals.withColumn(
            "depth", explode(sequence(lit(min_depth), lit(max_depth)))
        )
        buckets = materialize(
            levels.groupBy("depth", _hash_prefix(F.col("depth"))).agg(
                *_shard_size_aggregates()
            )
        )

        needs_split = _is_oversized(max_bytes) & (F.col("depth") < HASH_BITS)
        siblings = Window.partitionBy("depth", shiftright("prefix", 1))
        is_reached = (F.col("depth") == 0) | _is_oversized(max_bytes, siblings)
        leaves.append(
            buckets.withColumn("reached", is_reached).filter(
                F.col("reached") & ~needs_split
            )
        )
        pending = buckets.filter(needs_split & (F.col("depth") == max_depth))
        if pending.isEmpty():
            break
        sizes = materialize(
            having_key(prefixed, pending, "prefix", hot_in=prefixed).drop("prefix")
        )
    name = concat(lit("b"), lpad(F.bin("prefix"), F.col("depth"), lit("0"))).alias(
        "shard"
    )
    columns = [name, "depth", "prefix", "shard_documents", "shard_bytes"]
    return reduce(DataFrame.union, leaves).select(*columns)


def _assign_shards(hashed: DataFrame, shards: DataFrame) -> DataFrame:
    """Look up each row's ``shard`` in a directory indexed by hash prefix.

    The directory has a few slots per shard. A shallow bucket spans several slots. The rare buckets
    deeper than the directory share a slot, which avoids repeatedly doubling the directory size.
    """
    index_bits = math.ceil(math.log2(shards.count() + 1)) + 1
    depth, prefix = F.col("depth"), F.col("prefix")
    min_hash = call_function("shiftleft", prefix, HASH_BITS - depth)
    max_hash = min_hash + call_function("shiftright", lit((1 << HASH_BITS) - 1), depth)
    slots = sequence(
        *[shiftright(end, HASH_BITS - index_bits) for end in (min_hash, max_hash)]
    )
    directory = (
        shards.withColumn("slot", explode(slots))
        .groupBy("slot")
        .agg(collect_list(struct("depth", "prefix", "shard")).alias("buckets"))
    )
    indexed = hashed.withColumn("slot", _hash_prefix(index_bits))
    matches = F.filter(
        "buckets", lambda bucket: _hash_prefix(bucket["depth"]) == bucket["prefix"]
    )
    return lookup_join(indexed, materialize(directory), "slot").withColumn(
        "shard", matches[0]["shard"]
    )


def _salt_hot_hashes(hashed: DataFrame, hot_hashes: DataFrame) -> DataFrame:
    """Rehash the rows that share a hot hash, salting each with its row number."""
    flags = hot_hashes.select("hash", lit(1).alias("one"))
    flagged = lookup_join(hashed, flags, "hash", hot_in=hashed)
    flagged = materialize(flagged.withColumn("tie", monotonically_increasing_id()))
    order = [xxhash64(F.col("row").cast("string")), "tie"]
    numbered = with_running_total(
        flagged.filter(isnotnull("one")), "one", order, "hash"
    )
    salted = numbered.withColumn("hash", _hash(F.col("hash"), F.col("below")))
    unsalted = flagged.filter(isnull("one"))
    return unsalted.select(hashed.columns).union(salted.select(hashed.columns))


def _aggregate_sizes_by_hash(hashed: DataFrame) -> DataFrame:
    return hashed.groupBy("hash").agg(
        count("*").alias("shard_documents"), F.sum("n_bytes").alias("shard_bytes")
    )


def _shard_size_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("shard_documents", "shard_bytes")]


def _is_oversized(max_bytes: int, window: Window | None = None) -> Column:
    num_docs, num_bytes = (
        F.sum(name).over(window) if window else F.col(name)
        for name in ("shard_documents", "shard_bytes")
    )
    return (num_bytes > max_bytes) & (num_docs > 1)


def _hash(*columns: Column) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - HASH_BITS)


def _hash_prefix(depth: int | Column) -> Column:
    return call_function("shiftright", F.col("hash"), HASH_BITS - lit(depth)).alias(
        "prefix"
    )
