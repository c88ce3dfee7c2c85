"""Traverse linked lists stored as rows, such as pages that each reference the next page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    col,
    collect_list,
    element_at,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from millrace.operators.joins import lookup_join
from millrace.storage import checkpoint, materialize

# Chains with at most this many links are collected into one row and traversed sequentially.
MAX_SHORT_CHAIN_LENGTH = 256


def traverse_chains(
    links: DataFrame,
    start: str,
    limit: int | None = None,
    max_short_length: int = MAX_SHORT_CHAIN_LENGTH,
) -> DataFrame:
    """Return the nodes reachable from ``start`` in each chain, numbered in traversal order.

    ``links`` has one row per ``chain`` and ``node``, with a nullable ``next`` node. The result has
    ``chain``, ``node`` and a 1-based ``step`` of at most ``limit``. Traversal stops when the next
    node is null, is missing from ``links`` or has already been visited.

    Short chains are traversed sequentially. Longer ones are never collected in one task: pointer
    jumping doubles the stride on each pass, so a million-node chain takes twenty passes.
    """
    chain_lengths = links.groupBy("chain").count()
    long_chains = materialize(
        chain_lengths.filter(col("count") > max_short_length).select("chain")
    )
    if long_chains.isEmpty():
        steps = _traverse_sequentially(links, start)
    else:
        short_chain_links = lookup_join(
            links, long_chains, "chain", "left_anti", hot_in=links
        )
        long_chain_links = checkpoint(
            lookup_join(links, long_chains, "chain", "left_semi", hot_in=links)
        )
        steps = _traverse_sequentially(short_chain_links, start).unionByName(
            _traverse_by_pointer_jumping(long_chain_links, start, limit)
        )
    return steps.filter(col("step") <= limit) if limit else steps


def _traverse_sequentially(links: DataFrame, start: str) -> DataFrame:
    nodes = col("nodes")
    successors = col("successors")

    def extend_path(path: Column, _: Column) -> Column:
        next_index = element_at(successors, element_at(path, -1))
        can_extend = (next_index > 0) & ~array_contains(path, next_index)
        return when(can_extend, array_append(path, next_index)).otherwise(path)

    def index_of(node: Column | str) -> Column:
        return array_position(nodes, node).cast("int")

    return (
        links.groupBy("chain")
        .agg(collect_list(struct("node", "next")).alias("links"))
        .withColumn("nodes", col("links.node"))
        .filter(array_contains(nodes, start))
        .withColumn("successors", transform("links.next", lambda node: index_of(node)))
        .select("*", posexplode(aggregate(nodes, array(index_of(start)), extend_path)))
        .select(
            "chain",
            element_at(nodes, col("col")).alias("node"),
            (col("pos") + 1).alias("step"),
        )
    )


def _traverse_by_pointer_jumping(
    links: DataFrame, start: str, limit: int | None
) -> DataFrame:
    node_keys = ["chain", "node"]
    visited = links.filter(col("node") == start).select(
        *node_keys, lit(1).alias("step")
    )
    pointers = links.filter(col("next").isNotNull())
    stride = 1
    while True:
        next_nodes = visited.join(pointers, node_keys).select(
            "chain", col("next").alias("node"), (col("step") + stride).alias("step")
        )
        visited = materialize(
            visited.union(next_nodes)
            .groupBy(node_keys)
            .agg(F.min("step").alias("step"))
        )
        stride *= 2
        active_chains = visited.filter(col("step") == stride).select("chain")
        if (limit and stride >= limit) or active_chains.isEmpty():
            return visited.join(links, node_keys, "left_semi")
        active_pointers = lookup_join(
            pointers, active_chains, "chain", "left_semi", hot_in=links
        )
        next_hops = active_pointers.select(
            "chain", col("node").alias("next"), col("next").alias("beyond")
        )
        doubled_pointers = lookup_join(
            active_pointers, next_hops, ["chain", "next"], "inner", hot_in=pointers
        )
        pointers = materialize(
            doubled_pointers.select(*node_keys, col("beyond").alias("next"))
        )
