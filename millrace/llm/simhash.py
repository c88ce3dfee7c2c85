"""Find near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Fingerprinting scans the text once and never shuffles it. Documents with the same fingerprint are
collapsed into one node before the trie join, so any number of copies costs the same as one document.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, struct, xxhash64

from millrace.functions.columns import ColumnOrName, col, cols
from millrace.llm.arrays import map_texts
from millrace.llm.hamming_join import link_fingerprints
from millrace.llm.rows import row_key, unique_column_name
from millrace.operators.joins import lookup_join
from millrace.operators.linkage import connected_components
from millrace.operators.ordering import top_rows
from millrace.storage import materialize

HASH_SEED = 42
_VOTES_PER_BATCH = np.iinfo(np.uint16).max


def simhash(text: ColumnOrName = "text", shingle_words: int = 3) -> Column:
    """Return the SimHash fingerprint of a text column as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles, counting
    duplicates. Only ASCII letters are lowercased. Text with fewer than ``shingle_words`` words is
    treated as a single shingle. Null text and text with no words have the fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).to_pylist()
        packed = b"".join(
            _compute_fingerprint(content, shingle_words) for content in contents
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return map_texts(fingerprint_batch, "bigint", text)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its group.

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    Texts with no words are grouped like any others. Duplicate rows and ids are preserved, each
    grouped by its own text. ``component_id`` is null only if every id in the group is null.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words, doc_id, text)
    representatives = _find_group_representatives(fingerprints, max_distance)
    components = representatives.select(
        "fingerprint", F.col("leader.id").alias("component_id")
    )
    grouped = lookup_join(fingerprints, components, "fingerprint", hot_in=fingerprints)
    return grouped.select(F.col("id").alias(doc_id), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group of :func:`near_duplicate_groups`.

    The row with the minimum id is kept; ties are broken by a row hash.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    representatives = _find_group_representatives(
        _fingerprint_documents(docs, shingle_words, doc_id, text), max_distance
    )
    non_text_cols = [name for name in docs.columns if name != text]
    tie_breaker = xxhash64(struct(*cols(non_text_cols)).cast("string"))
    distinct_docs = top_rows(
        docs.withColumn(key_col, row_key(doc_id, text)),
        tie_breaker,
        1,
        key_col,
        rank_col,
    )
    deduplicated = distinct_docs.join(
        representatives.select(F.col("leader.key").alias(key_col)), key_col, "left_semi"
    )
    return deduplicated.drop(key_col, rank_col)


def _compute_fingerprint(content: bytes, shingle_words: int) -> bytes:
    words = content.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(digests, np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, doc_id: str, text: str
) -> DataFrame:
    fingerprints = docs.select(
        col(doc_id), row_key(doc_id, text), simhash(text, shingle_words)
    )
    return materialize(fingerprints.toDF("id", "key", "fingerprint"))


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to ``leader``: its group representative's ``id`` and ``key``."""
    document = struct(isnull("id").alias("lacks_id"), "id", "key")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(document).alias("first"))
    )
    roots = connected_components(link_fingerprints(nodes, max_distance)).toDF(
        "fingerprint", "root"
    )
    nodes_with_root = nodes.join(roots, "fingerprint", "left")
    nodes_with_root = nodes_with_root.withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = nodes_with_root.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    return lookup_join(nodes_with_root, representatives, "root", hot_in=roots).select(
        "fingerprint", "leader"
    )
