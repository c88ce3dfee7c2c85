"""Exact top-k inner product search, with one KD-tree per vector shard.

Vectors are hash-partitioned into shards and queries into blocks. A task processes one shard-block
pair at a time, so its memory does not grow with either table. Each block first searches a single
shard. A query's k-th score there is its initial lower bound for pruning in all other shards.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from millrace.functions.columns import ColumnOrName, col
from millrace.llm.arrays import to_padded_matrix
from millrace.llm.kd_tree import NO_SCORE, KdTree
from millrace.operators.ordering import top_rows
from millrace.storage import materialize

_MATCH_COLUMNS = ("query_id", "query_hash", "id", "score")
_QUERY_KEYS = ["query_id", "query_hash"]
_QUERIES_PER_BATCH = 4096


def quantize_vector(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component x to floor(``scale`` * x).

    The result is null if the vector is null, contains a null or non-finite component, or has a
    squared norm that would overflow a 64-bit integer.
    """
    scaled = transform(col(vector), lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
    return when(squared_norm < 2.0**63, transform(scaled, lambda x: floor(x)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    leaf_size: int = 256,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank``, vector ID and ``score`` for each query's top ``k`` matches.

    Both tables have an integer ID and a vector from :func:`quantize_vector`; other columns are
    ignored. Ties go to the smaller ID, and a query never matches a row with its own ID. Rows with a
    null ID or vector are dropped, and shorter vectors are zero-padded. Duplicate vector rows match
    once per occurrence, while duplicate queries are deduplicated; different queries with the same
    ID are ranked separately. If either table is empty, so is the result.
    """
    # Cap duplicates at k, since no more than that can appear in a query's top k.
    copies = explode(sequence(lit(1), least("count", lit(k))))
    vector_counts = (
        _select_valid_vectors(vectors, vec_id, vector).groupBy("id", "vector").count()
    )
    points = materialize(vector_counts.withColumn("count", copies).drop("count"))
    query_df = (
        _select_valid_vectors(queries, vec_id, vector)
        .distinct()
        .withColumnRenamed("id", "query_id")
    )
    query_df = materialize(query_df.withColumn("query_hash", xxhash64("vector")))

    num_shards = max(math.ceil(points.count() / shard_rows), 1)
    num_blocks = max(math.ceil(query_df.count() / block_rows), 1)
    points = points.withColumn("shard", _hash_partition_id(num_shards, "id", "vector"))
    points = points.withColumn("block", _explode_partition_ids(num_blocks))
    query_df = query_df.withColumn(
        "block", _hash_partition_id(num_blocks, *_QUERY_KEYS)
    )
    first_shard = F.col("block") % num_shards
    is_first = F.col("shard") == first_shard

    unbounded = query_df.withColumns(
        {"shard": first_shard, "floor": lit(None).cast("bigint")}
    )
    matches = _search_shards(unbounded, points.filter(is_first), k, leaf_size)
    if num_shards > 1:
        matches = materialize(matches)
        kth_score = when(count("*") == k, F.min("score")).alias("floor")
        bounded = query_df.join(
            matches.groupBy(*_QUERY_KEYS).agg(kth_score), _QUERY_KEYS, "left"
        )
        replicated = bounded.withColumn(
            "shard", _explode_partition_ids(num_shards)
        ).filter(~is_first)
        matches = matches.union(
            _search_shards(replicated, points.filter(~is_first), k, leaf_size)
        )
    ranked = top_rows(matches, [desc("score"), asc("id")], k, _QUERY_KEYS, "rank")
    return ranked.select("query_id", "rank", F.col("id").alias(vec_id), "score")


def _select_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    typed = df.select(col(vec_id).cast("bigint"), col(vector).cast("array<bigint>"))
    return typed.toDF("id", "vector").dropna()


def _hash_partition_id(num_partitions: int, *columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_shards(
    queries: DataFrame, points: DataFrame, k: int, leaf_size: int
) -> DataFrame:
    """Return each query's top ``k`` matches in each shard it is assigned to."""

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        matches = [np.empty((len(_MATCH_COLUMNS), 0), np.int64)]
        if block.num_rows and shard.num_rows:
            dim = max(
                1, _max_dimension(block["vector"]), _max_dimension(shard["vector"])
            )
            tree = KdTree(
                np.asarray(shard["id"]),
                to_padded_matrix(shard["vector"], dim),
                leaf_size,
            )
            for batch in block.to_batches(_QUERIES_PER_BATCH):
                query_ids, hashes = (np.asarray(batch[name]) for name in _QUERY_KEYS)
                min_scores = np.asarray(batch["floor"].fill_null(NO_SCORE))
                scores, ids = tree.search(
                    query_ids, to_padded_matrix(batch["vector"], dim), min_scores, k
                )
                is_match = scores > NO_SCORE
                rows = is_match.nonzero()[0]
                matches.append(
                    [query_ids[rows], hashes[rows], ids[is_match], scores[is_match]]
                )
        return pa.table(list(np.hstack(matches)), names=_MATCH_COLUMNS)

    cogrouped = queries.groupBy("shard", "block").cogroup(
        points.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_shard, ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    )


def _max_dimension(vectors: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(vectors)).as_py()
