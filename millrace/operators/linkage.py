"""Record linkage: group records of the same entity by following shared keys transitively.

Rows that share a key are linked to their minimum row ID rather than pairwise, so the number of
edges stays linear even for a key shared by millions of rows. Only rows linked to several such IDs
connect groups. Those groups are merged with the alternating star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014), in a number of iterations logarithmic in the
length of the longest chain.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from millrace.functions.columns import alias_columns, col, make_struct
from millrace.operators.frames import explode_records
from millrace.operators.joins import lookup_join
from millrace.storage import checkpoint, materialize


def group_linked_rows(
    df: DataFrame,
    row_id: str,
    keys: Sequence[Column],
    survivor_id: str,
    group_size: str,
) -> DataFrame:
    """Add ``survivor_id``, the minimum ``row_id`` in each row's linked group, and ``group_size``.

    Two rows are linked if they match on any of the ``keys``; null keys never match. ``row_id``
    must be a unique integer column.
    """
    named_keys = {f"key_{index}": key for index, key in enumerate(keys)}
    row_keys = checkpoint(
        df.select(col(row_id).alias("row"), *alias_columns(named_keys))
    )
    links = reduce(
        DataFrame.union, [_link_to_min_row(row_keys, key) for key in named_keys]
    )
    row_leaders = checkpoint(
        links.groupBy("row").agg(collect_set("leader").alias("leaders"))
    )
    min_leader = array_min("leaders").alias("node")
    components = connected_components(
        row_leaders.select(explode("leaders"), min_leader)
    )
    row_nodes = row_leaders.select(F.col("row").alias(row_id), min_leader)
    row_roots = lookup_join(row_nodes, components, "node", hot_in=row_nodes)
    members = checkpoint(
        row_roots.select(col(row_id), coalesce("root", "node").alias(survivor_id))
    )
    sizes = members.groupBy(col(survivor_id)).agg(count("*").alias(group_size))
    joined = df.join(
        lookup_join(members, sizes, survivor_id, hot_in=members), row_id, "left"
    )
    return joined.withColumns(
        {
            survivor_id: coalesce(col(survivor_id), col(row_id)),
            group_size: coalesce(col(group_size), lit(1)),
        }
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component."""
    edges = materialize(_orient_edges(links.toDF("node", "root")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), hot_in=edges))
    return edges


def _link_to_min_row(df: DataFrame, key: str) -> DataFrame:
    """Link each row with a duplicate key to the minimum row ID for that key."""
    key_stats = df.groupBy(key).agg(
        F.min("row").alias("leader"), count("*").alias("rows")
    )
    shared_keys = key_stats.filter(F.col("rows") > 1)
    non_null_df = df.filter(isnotnull(key))
    return lookup_join(
        non_null_df, shared_keys, key, "inner", hot_in=non_null_df
    ).select("row", "leader")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = [
        greatest("node", "root").alias("node"),
        least("node", "root").alias("root"),
    ]
    return edges.filter(F.col("node") != F.col("root")).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(node_alias)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges, "root"), "root", hot_in=edges
    )
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, hot_in: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges, "node"), "node", hot_in=hot_in
    )
    source = when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(source.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either has exactly one root or is a root, but not both."""
    endpoints = explode_records(
        edges,
        [
            make_struct(end=F.col("node"), up=1, down=0),
            make_struct(end=F.col("root"), up=0, down=1),
        ],
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.sum("up") + F.max("down")).alias("roles")
    )
    return role_counts.filter(F.col("roles") > 1).isEmpty()
