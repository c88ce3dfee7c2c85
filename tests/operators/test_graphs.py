"""Test record linkage and chain traversal on paths of arbitrary length."""

import random

import pytest
from pyspark.sql.functions import col, floor

from millrace.operators.chains import MAX_SHORT_CHAIN_LENGTH, traverse_chains
from millrace.operators.linkage import group_linked_rows
from tests.support.tables import assert_same_rows, rows, make_partitioned_df


def test_long_chain_forms_one_connected_component(spark):
    id_col = col("id")
    keys = [floor(id_col / 2), floor((id_col + 1) / 2)]
    grouped_df = group_linked_rows(
        spark.range(10, 5010), "id", keys, "survivor", "size"
    )
    assert rows(grouped_df.groupBy("survivor", "size").count()) == [(10, 5000, 5000)]


def test_connected_components_match_brute_force(like_a_cluster):
    rng = random.Random(8)
    choices = [0] * 40 + [None] * 100 + list(range(1, 200))
    data = [(n, rng.choice(choices), rng.choice(choices[40:])) for n in range(-50, 250)]
    groups = {n: {n} for n, _, _ in data}
    for n, a, b in data:
        for other, c, d in data:
            if (a is not None and a == c) or (b is not None and b == d):
                merged = groups[n] | groups[other]
                groups |= dict.fromkeys(merged, merged)
    df = make_partitioned_df("n int, a int, b int", data)
    grouped_df = group_linked_rows(df, "n", [col("a"), col("b")], "survivor", "size")
    assert_same_rows(
        grouped_df.drop("a", "b"), [(n, min(g), len(g)) for n, g in groups.items()]
    )


@pytest.mark.parametrize("limit", [None, 5])
@pytest.mark.parametrize("short_chain", [MAX_SHORT_CHAIN_LENGTH, 2])
def test_chain_traversal_matches_sequential_reference(short_chain, limit):
    rng = random.Random(4)
    edges, expected = [], []
    for chain in range(1, 24):
        successors = {str(n): str(n + 1) for n in range(chain % 11 == 0, chain)}
        successors[str(chain - 1)] = rng.choice(
            [None, "gone", str(rng.randrange(chain))]
        )
        successors["unreached"] = "1"
        edges += [(chain, *edge) for edge in successors.items()]
        node, path = "0", []
        while node in successors and node not in path:
            path.append(node)
            node = successors[node]
        expected += [
            (chain, node, step) for step, node in enumerate(path[:limit], start=1)
        ]
    df = make_partitioned_df("chain int, node string, next string", edges)
    assert_same_rows(traverse_chains(df, "0", limit, short_chain), expected)
