"""Link 64-bit fingerprints within a small Hamming distance, using a binary trie self-join.

Pairs of trie nodes are traversed from the root down, and a pair is pruned as soon as the distance
between its prefixes exceeds the maximum. Spark traverses the top of the trie as a DataFrame of node
pairs. A pair that is small enough is assigned to a task, which traverses the rest; a larger one is
split further, so skewed prefixes never overload a task.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bool_or,
    col,
    explode,
    lit,
    shiftrightunsigned,
)

from millrace.operators.frames import create_empty_df, create_small_df
from millrace.operators.joins import lookup_join
from millrace.storage import materialize

LINKS_SCHEMA = "fingerprint bigint, partner bigint"
BITS_PER_PASS = 4
_PAIRS_PER_BATCH = 1 << 15


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_task_rows: int = 500_000
) -> DataFrame:
    """Return edges between similar ``fingerprint`` values, which must be distinct.

    Two fingerprints are in the same connected component if and only if a path joins them in which
    each step differs by at most ``max_distance`` bits. Each task holds at most ``max_task_rows``
    fingerprints and returns a spanning forest of its matches rather than all pairs of a cluster.
    The input is scanned several times.
    """
    if max_task_rows < 2:
        raise ValueError("a task must hold at least two fingerprints")

    def link_group(group: pa.Table) -> pa.Table:
        trie = Trie(group["fingerprint"].to_numpy().view(np.uint64))
        # For two different nodes, the root of their combined trie splits into exactly those two.
        branch_nodes = (
            trie.forks if group["left"][0] == group["right"][0] else trie.root
        )
        roots = _find_component_roots(
            trie.size, trie.close_leaves(branch_nodes, max_distance)
        )
        non_roots = np.flatnonzero(roots != np.arange(trie.size))
        signed_values = trie.value.view(np.int64)
        return pa.table(
            {
                "fingerprint": signed_values[non_roots],
                "partner": signed_values[roots[non_roots]],
            }
        )

    member_dfs = [
        _get_pair_fingerprints(fingerprints, pairs, depth)
        for depth, pairs in _iter_task_sized_pairs(
            fingerprints, max_distance, max_task_rows
        )
    ]
    if not member_dfs:
        return create_empty_df(fingerprints.sparkSession, LINKS_SCHEMA)
    pairs = reduce(DataFrame.union, member_dfs).groupBy("depth", "left", "right")
    return pairs.applyInArrow(link_group, LINKS_SCHEMA)


class Trie:
    """A path-compressed binary trie over distinct values.

    The first ``size`` nodes are the leaves in ascending order. They are followed by the branch
    nodes (``forks``): the lowest common ancestor of each pair of adjacent leaves. A node's
    ``value`` is that of any leaf in its subtree, and ``open_bits`` masks the bits after its prefix.
    """

    def __init__(self, values: np.ndarray):
        leaves = np.sort(values)
        self.size = len(leaves)
        suffix_masks = leaves[:-1] ^ leaves[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_masks |= suffix_masks >> shift
        self.value = np.concatenate([leaves, leaves[:-1]])
        self.open_bits = np.concatenate([np.zeros_like(leaves), suffix_masks])
        self.forks = np.arange(self.size, len(self.value))

        # A node's parent is the deeper of the two branch nodes that bound its range of leaves.
        start = np.searchsorted(leaves, self.value & ~self.open_bits)
        stop = np.searchsorted(leaves, self.value | self.open_bits, side="right")
        height = np.concatenate([[65], np.bitwise_count(suffix_masks), [65]])
        side = (height[start] < height[stop]).astype(int)
        parent = self.size - 1 + np.where(side, start, stop)
        is_root = stop - start == self.size
        self.root = np.flatnonzero(is_root)
        non_roots = np.flatnonzero(~is_root)
        self.children = np.zeros((2, len(self.value)), np.int64)
        self.children[side[non_roots], parent[non_roots]] = non_roots

    def close_leaves(
        self, branch_nodes: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of leaf pairs that differ in at most ``max_distance`` bits.

        Only pairs whose lowest common ancestor is in ``branch_nodes`` are considered.
        """
        stack = [tuple(self.children[:, branch_nodes])]
        while stack:
            left, right = stack.pop()
            if len(left) > _PAIRS_PER_BATCH:
                stack += zip(np.array_split(left, 2), np.array_split(right, 2))
                continue
            suffix_masks = self.open_bits[left] | self.open_bits[right]
            distances = np.bitwise_count(
                (self.value[left] ^ self.value[right]) & ~suffix_masks
            )
            matches = np.flatnonzero((distances <= max_distance) & (suffix_masks == 0))
            if len(matches):
                yield left[matches], right[matches]
            candidates = np.flatnonzero(
                (distances <= max_distance) & (suffix_masks > 0)
            )
            if len(candidates):
                left, right = left[candidates], right[candidates]
                shallower = np.where(
                    self.open_bits[left] == suffix_masks[candidates], left, right
                )
                children = self.children.take(shallower, axis=1).ravel()
                stack.append((children, np.tile(left + right - shallower, 2)))


def _iter_task_sized_pairs(
    fingerprints: DataFrame, max_distance: int, max_task_rows: int
) -> Iterator[tuple[int, DataFrame]]:
    """Traverse the trie top-down, yielding node pairs at the first depth where they fit a task."""
    oversized = create_small_df(
        fingerprints.sparkSession, [(0, 0)], "left bigint, right bigint"
    )
    left = col("left_child")
    right = col("right_child")
    fits_task = col("rows") <= max_task_rows
    for depth in range(BITS_PER_PASS, 65, BITS_PER_PASS):
        node_counts = fingerprints.groupBy(_fingerprint_prefix(depth)).count()
        children = node_counts.select(
            shiftrightunsigned("node", BITS_PER_PASS), "node", "count"
        )
        for side in ("left", "right"):
            oversized = oversized.join(
                children.toDF(side, f"{side}_child", f"{side}_rows"), side
            )
        candidates = oversized.filter(
            (left <= right) & (bit_count(left.bitwiseXOR(right)) <= max_distance)
        )
        row_count = col("left_rows") + col("right_rows")
        pairs = materialize(
            candidates.select(left, right, row_count).toDF("left", "right", "rows")
        )
        any_task_sized, any_oversized = pairs.agg(
            bool_or(fits_task), bool_or(~fits_task)
        ).first()
        if any_task_sized:
            yield depth, pairs.filter(fits_task)
        if not any_oversized:
            return
        oversized = pairs.filter(~fits_task).drop("rows")


def _get_pair_fingerprints(
    fingerprints: DataFrame, pairs: DataFrame, depth: int
) -> DataFrame:
    """Return the fingerprints in either subtree of each node pair."""
    pair_nodes = pairs.withColumn(
        "node", explode(array_distinct(array("left", "right")))
    )
    with_prefix = fingerprints.select("fingerprint", _fingerprint_prefix(depth))
    members = lookup_join(with_prefix, pair_nodes, "node", "inner", hot_in=with_prefix)
    return members.select(lit(depth).alias("depth"), "left", "right", "fingerprint")


def _fingerprint_prefix(depth: int) -> Column:
    return shiftrightunsigned("fingerprint", 64 - depth).alias("node")


def _find_component_roots(
    num_nodes: int, edge_batches: Iterator[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Return the smallest index in each node's connected component, using union-find."""
    parent = np.arange(num_nodes)
    for left, right in edge_batches:
        while not np.array_equal(left := parent[left], right := parent[right]):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
    return parent
