"""Test top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest

from millrace.llm.kd_tree import NO_SCORE, KdTree
from millrace.llm.search import quantize_vector, top_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support.plans import assert_scalable_plan
from tests.support.tables import (
    apply_column_function,
    assert_same_rows,
    make_partitioned_df,
)

SCHEMA = "vec_id bigint, embedding array<bigint>"


def reference_top_k(queries: list[tuple], vectors: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        costs = [
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in vectors
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -cost)
            for rank, (cost, n) in enumerate(sorted(costs)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("count", "width", "spread"),
    [(1, 2, 9), (9, 1, 9), (500, 3, 2), (500, 20, 50), (300, 4, 2**30)],
)
def test_kd_tree_search_is_exact_with_ties_and_large_scores(count, width, spread):
    rng = np.random.default_rng(count)
    ids = rng.permutation(count)
    points = rng.integers(-spread, spread, (count, width))
    min_scores = np.full(len(ids[:30]), NO_SCORE)
    scores, neighbor_ids = KdTree(ids, points, 4).search(
        ids[:30], points[:30], min_scores, 10
    )
    vectors = list(zip(ids.tolist(), points.tolist()))
    assert [
        (ids[query], rank + 1, neighbor_ids[query, rank], scores[query, rank])
        for query, rank in np.argwhere(scores > NO_SCORE)
    ] == reference_top_k(vectors[:30], vectors, 10)


def test_bounding_boxes_and_score_thresholds_prune_most_points():
    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    ids = np.arange(len(points))
    tree = KdTree(ids, points, 16)
    scores, _ = tree.search(ids[:50], points[:50], np.full(50, NO_SCORE), 5)
    scored_without_threshold = tree.points_scored
    assert scored_without_threshold < 50 * len(points) / 50
    tree.search(ids[:50], points[:50], scores[:, 0], 5)
    assert tree.points_scored - scored_without_threshold < scored_without_threshold


@pytest.mark.parametrize("rows_per_task", [7, 60, 10_000])
def test_results_are_independent_of_shard_and_block_size(like_a_cluster, rows_per_task):
    vectors = list(
        enumerate(np.random.default_rng(1).integers(-3, 3, (130, 4)).tolist())
    )
    vectors += [(n, [2, 2, 2, 2]) for n in range(130, 200)]
    df = make_partitioned_df(SCHEMA, vectors)
    sizes = {"shard_rows": rows_per_task, "block_rows": rows_per_task, "leaf_size": 4}
    result_df = top_inner_products(df.filter("vec_id % 10 = 0"), df, 8, **sizes)
    assert_same_rows(
        assert_scalable_plan(result_df), reference_top_k(vectors[::10], vectors, 8)
    )


def test_search_handles_nulls_duplicates_and_mixed_dimensions():
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (3, [5, 5, 5]), *[(4, [2, 2])] * 9]
    df = with_conflicting_columns(
        make_partitioned_df(SCHEMA, [*valid_rows, (None, [9, 9]), (5, None)]),
        "id",
        "score",
    )
    assert_same_rows(
        top_inner_products(df, df, 5), reference_top_k(valid_rows[:5], valid_rows, 5)
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors():
    invalid_vectors = [None, [1.0, None], [math.nan], [-math.inf], [1e30]]
    actual = apply_column_function(
        lambda x: quantize_vector(x, 64),
        "array<float>",
        [[0.5, -0.001, 0.0], [], *invalid_vectors],
    )
    assert actual == [[32, -1, 0], [], *[None] * len(invalid_vectors)]
