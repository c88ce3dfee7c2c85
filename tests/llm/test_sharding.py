"""Test document sharding against a reference that recursively splits hash buckets."""

from collections import Counter

import pytest

from millrace.llm.sharding import shard_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.plans import assert_scalable_plan
from tests.support.tables import assert_same_rows, rows

CORPUS = [(n, generate_prose(n, 3 + n % 20)) for n in range(1500)]


def reference_shards(
    members: list[tuple[int, int]], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    if len(members) <= 1 or sum(size for _, size in members) <= max_bytes:
        return [(doc_hash, size, f"b{prefix}") for doc_hash, size in members]
    buckets = {
        bit: [m for m in members if f"{m[0]:063b}".startswith(prefix + bit)]
        for bit in "01"
    }
    return [
        row
        for bit, bucket in buckets.items()
        for row in reference_shards(bucket, max_bytes, prefix + bit)
    ]


@pytest.mark.parametrize(
    ("given", "limit"),
    [
        pytest.param(CORPUS, 10**9, id="one shard"),
        pytest.param(CORPUS, 500, id="deeper than one pass"),
        pytest.param(
            EDGE_CASE_DOCUMENTS + CORPUS[:200] + [(7, generate_prose(7))] * 100,
            4000,
            id="odd rows",
        ),
    ],
)
def test_splits_only_oversized_buckets(like_a_cluster, given, limit):
    sharding = shard_documents(
        with_conflicting_columns(make_documents_df(given), "shard", "row", "slot"),
        limit,
    )
    sharded_rows = rows(
        assert_scalable_plan(sharding.rows),
        "hash",
        "n_bytes",
        "shard",
        "doc_id",
        "text",
        "row",
    )
    assert Counter(row[3:] for row in sharded_rows) == Counter(
        (*row, "own") for row in given
    )
    assert all(
        size == len((text or "").encode()) for _, size, _, _, text, _ in sharded_rows
    )
    assert [row[:3] for row in sharded_rows] == sorted(
        reference_shards([row[:2] for row in sharded_rows], limit)
    )

    shards = rows(sharding.shards, "shard", "shard_documents", "shard_bytes")
    assert {name: count for name, count, _ in shards} == Counter(
        row[2] for row in sharded_rows
    )
    assert all(size <= limit or count == 1 for _, count, size in shards)


def test_adding_documents_only_subdivides_existing_shards():
    before, after = (
        dict(
            rows(
                shard_documents(make_documents_df(CORPUS[:count]), 5000).rows,
                "doc_id",
                "shard",
            )
        )
        for count in (700, 1100)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert set() < set(before.values()) & set(after.values()) < set(after.values())


def test_writes_one_file_per_shard(tmp_path):
    written = shard_documents(make_documents_df(CORPUS), 40_000).write(str(tmp_path))
    assert_same_rows(written.rows.select("doc_id", "text"), CORPUS)
    partition_dirs = sorted(
        file.parent.name for file in tmp_path.glob("rows/*/*.parquet")
    )
    assert partition_dirs == [
        f"shard={name}" for (name,) in rows(written.shards, "shard")
    ]
