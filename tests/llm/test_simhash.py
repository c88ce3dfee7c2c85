"""Test SimHash fingerprints, edges and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from millrace.llm.hamming_join import Trie, link_fingerprints
from millrace.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.plans import assert_scalable_plan
from tests.support.tables import assert_same_rows, rows, make_partitioned_df, values


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return to_signed_int64(sum(1 << bit for bit in bits))


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def find_near_duplicate_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(sorted(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components


def generate_clustered_fingerprints(seed: int, count: int) -> set[int]:
    """Generate random fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 4, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return set(fingerprints)


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
@pytest.mark.parametrize("count", [2, 3, 400])
def test_trie_finds_each_near_duplicate_pair_once(count, budget):
    fingerprints = generate_clustered_fingerprints(count, count)
    trie = Trie(np.array(list(fingerprints), np.uint64))
    batches = trie.close_leaves(trie.forks, budget)
    pairs = [
        sorted(pair)
        for batch in batches
        for pair in trie.value[np.array(batch)].T.tolist()
    ]
    assert sorted(map(tuple, pairs)) == find_near_duplicate_pairs(fingerprints, budget)


@pytest.mark.parametrize("task_rows", [120, 10_000])
def test_connected_components_are_independent_of_task_size(task_rows):
    fingerprints = [
        to_signed_int64(value) for value in generate_clustered_fingerprints(7, 400)
    ]
    edges = rows(
        assert_scalable_plan(
            link_fingerprints(
                make_partitioned_df("fingerprint bigint", fingerprints), 2, task_rows
            )
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )


def test_dense_cluster_produces_spanning_tree():
    assert (
        link_fingerprints(
            make_partitioned_df("fingerprint bigint", range(2048)), 2
        ).count()
        == 2047
    )


def test_group_representative_is_min_doc_id(like_a_cluster):
    near_duplicates = [
        (200 - n, f"{generate_prose(9, 1500)} {generate_prose(n, n)}".upper())
        for n in range(12)
    ]
    input_rows = (
        EDGE_CASE_DOCUMENTS
        + near_duplicates
        + [(300 + n, generate_prose(3)) for n in range(30)]
    )
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in input_rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 2

    def get_representative_id(fingerprint: int) -> int | None:
        ids = {
            doc_id
            for doc_id, other in doc_fingerprints
            if other in components[fingerprint]
        }
        return min(ids - {None}, default=None)

    grouped_df = near_duplicate_groups(
        with_conflicting_columns(make_documents_df(input_rows), "id", "fingerprint")
    )
    assert_same_rows(
        assert_scalable_plan(grouped_df),
        [(n, value, get_representative_id(value)) for n, value in doc_fingerprints],
    )


def test_keeps_exactly_one_row_per_group():
    input_rows = [
        (2, generate_prose(1)),
        (2, generate_prose(1)),
        (2, generate_prose(1) + " "),
        (3, generate_prose(1)),
        (None, generate_prose(1)),
    ]
    input_rows += [
        (2, generate_prose(2)),
        (None, generate_prose(3)),
        (None, generate_prose(3)),
        (7, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(input_rows), "_key", "_place", "leader"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [None, 2, 2, 7]
