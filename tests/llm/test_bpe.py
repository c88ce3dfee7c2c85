"""BPE encoding matches tiktoken, and decoding is lossless."""

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.bpe import decode_documents, encode_documents
from millrace.llm.jobs import load_corpus_ranks
from millrace.llm.vocabulary import SPLIT_PATTERN, encode_word
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.plans import get_query_plan
from tests.support.tables import assert_same_rows, rows, table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
# Synthetic vocabulary with competing merges and one token that no merge can produce.
MERGES = [b"aab", b"ab", b"aa", b"ba", b"abab", b"aaaa", b"bab", b"bbb"]
TINY_VOCAB = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(MERGES)}


def make_tiktoken_encoder(ranks):
    settings = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **settings).encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    return load_corpus_ranks()


@pytest.fixture(scope="module")
def encode_tiny():
    return make_tiktoken_encoder(TINY_VOCAB)


@given(word=st.text("ab", min_size=1, max_size=40))
def test_merges_apply_by_rank_then_left_to_right(encode_tiny, word):
    assert encode_word(word.encode(), TINY_VOCAB) == encode_tiny(word)


@pytest.mark.parametrize("block_bytes", [64, 1 << 24])
def test_token_ids_are_independent_of_block_size(ranks, like_a_cluster, block_bytes):
    input_rows = EDGE_CASE_DOCUMENTS + [(100 + n, generate_prose(n)) for n in range(20)]
    docs = with_conflicting_columns(
        make_documents_df(input_rows), "id", "block", "token_ids"
    )
    encode = make_tiktoken_encoder(ranks)
    assert_same_rows(
        encode_documents(docs, ranks, block_bytes=block_bytes),
        [(doc_id, encode(text or "")) for doc_id, text in input_rows],
    )


def test_round_trip_is_lossless(ranks, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    decoded = decode_documents(
        encode_documents(make_documents_df(EDGE_CASE_DOCUMENTS), ranks), ranks
    )
    assert_same_rows(
        decoded,
        [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_DOCUMENTS],
    )


def test_decodes_edge_case_ids_without_shuffle_and_preserves_other_columns():
    input_rows = [(1, [104, 105]), (2, []), (3, None), (4, [104, None, 999, -1])]
    encoded = table("n int, token_ids array<int>", *input_rows)
    decoded = decode_documents(
        with_conflicting_columns(encoded, "row", "token", "decoded"), TINY_VOCAB
    )
    assert rows(decoded, "n", "decoded") == [
        (1, b"hi"),
        (2, b""),
        (3, b""),
        (4, "h���".encode()),
    ]
    assert set(rows(decoded, "row", "token")) == {("own", "own")}
    assert "Exchange" not in get_query_plan(decoded)


def test_replaces_invalid_utf8_bytes(spark):
    docs = spark.sql("SELECT 'first' AS doc_id, CAST(x'63ff' AS STRING) AS text")
    assert rows(encode_documents(docs, TINY_VOCAB)) == [("first", list("c�".encode()))]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        encode_documents(make_documents_df([]), {b"a": 0})
