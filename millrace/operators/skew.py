"""Detect hot keys and salt skewed joins to spread their rows across partitions."""

from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from millrace.functions.columns import Names, cols

SALT_COLUMN = "_salt"

# A key is hot if it has at least this many rows and at least 1 / MAX_HOT_KEYS of all rows.
HOT_KEY_MIN_ROWS = 10_000
MAX_HOT_KEYS = 100


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def find_hot_key_hashes(df: DataFrame, keys: Names) -> list[int]:
    """Return the hashes of the hot keys, found in a single scan with a fixed-size sketch.

    Results are cached per table and key. A stale result can leave skew but never drops rows.
    """
    hashes = df.select(xxhash64(*cols(keys)).alias("hash"))
    return _find_frequent_hashes(
        _KeyHashes(hashes.semanticHash(), _estimate_size_bytes(hashes), hashes)
    )


def add_join_salt(
    df: DataFrame, lookup_df: DataFrame, keys: Names, hot_key_hashes: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a join. The join keys must have matching types.

    Hot-key rows are salted by hashing their partition ID and integer columns, which are expected
    to include the row ID. A retried task therefore assigns the same salts regardless of row order.
    Lookup rows for hot keys are replicated once per salt. All other rows get salt 0.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_hot = xxhash64(*cols(keys)).isin(hot_key_hashes)
    integer_columns = [
        f.name for f in df.schema if isinstance(f.dataType, IntegralType)
    ]
    salt = pmod(F.hash(spark_partition_id(), *cols(integer_columns)), lit(num_salts))
    lookup_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return (
        df.withColumn(SALT_COLUMN, when(is_hot, salt).otherwise(0)),
        lookup_df.withColumn(SALT_COLUMN, explode(lookup_salts)),
    )


@dataclass(frozen=True)
class _KeyHashes:
    """Cache key for a DataFrame of key hashes, compared by plan hash and estimated size."""

    plan: int
    size: int
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=32)
def _find_frequent_hashes(hashes: _KeyHashes) -> list[int]:
    sketch_args = lit(MAX_HOT_KEYS), lit(10 * MAX_HOT_KEYS)
    sketch = call_function("approx_top_k", col("hash"), *sketch_args)
    row_count, top_k = hashes.rows.agg(F.count("*"), sketch).first()
    return [
        item
        for item, count in top_k
        if count >= max(HOT_KEY_MIN_ROWS, row_count / MAX_HOT_KEYS)
    ]


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
