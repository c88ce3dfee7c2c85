"""Byte-level BPE that encodes each distinct word of the corpus only once.

1. Documents are grouped into blocks and pre-tokenized into words. Each block is dictionary-encoded:
   it stores its distinct words once, plus a dictionary index for every word position.
2. The words are hash-partitioned, which co-locates equal words from all blocks, and are encoded.
3. The token ids are joined back to their blocks and ordered by position. The positions themselves
   are not shuffled.

A frequent word is therefore shuffled once per block, not once per occurrence, so no word is a hot
key. Words are packed into one row per block and bucket, and words, positions and ids are all
compressed: a row for each of them would take several times the corpus's size in shuffle files.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_list,
    inline,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.columns import col
from millrace.llm.arrays import (
    to_list_array,
    byte_sizes,
    sizes_to_offsets,
    raw_bytes,
    slice_by_size,
    null_to_empty,
)
from millrace.llm.vocabulary import SPLIT_PATTERN, Ranks, validate_ranks, encode_word
from millrace.storage import materialize_bucketed

UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()
# Maximum words cached per task. With too few buckets, cache misses cost time but memory is bounded.
WORD_CACHE_SIZE = 1 << 19
# This byte never occurs in UTF-8.
_WORD_SEPARATOR = b"\xff"
_WORDS_PER_BATCH = 1 << 18
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def encode_documents(
    docs: DataFrame,
    ranks: Ranks,
    *,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = 16 << 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id and the ``token_ids`` of its full text, with no special tokens.

    Each match of ``pattern``, which must have no capturing groups, is encoded independently. The
    number of word buckets equals the number of shuffle partitions. Null or empty text yields no
    tokens, and invalid UTF-8 is replaced with U+FFFD. The id is not used as a join key, so null ids
    and duplicate rows each keep their own result. A text larger than ``block_bytes`` goes into an
    oversized block rather than being split. Other columns are ignored; empty input yields no rows.
    """
    validate_ranks(ranks)
    num_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(col(doc_id), make_valid_utf8(null_to_empty(text))).toDF(
        "id", "text"
    )
    pretokenized = _pretokenize(texts, pattern, block_bytes, num_buckets)
    # Materialize so that block ids and positions stay stable across task retries.
    with_block_ids = pretokenized.withColumn("block", monotonically_increasing_id())
    blocks = materialize_bucketed(with_block_ids, "block", num_buckets)
    bucketed_words = blocks.select("block", inline("parcels")).repartitionById(
        num_buckets, "bucket"
    )
    encoded_buckets = _encode_word_buckets(bucketed_words, ranks).groupBy("block")
    encoded_buckets = encoded_buckets.agg(
        collect_list(struct("bucket", "sizes", "tokens")).alias("replies")
    )
    encoded_blocks = blocks.drop("parcels").join(
        encoded_buckets.hint("merge"), "block", "left"
    )
    return _reassemble(encoded_blocks).toDF(doc_id, "token_ids")


def decode_documents(
    encoded: DataFrame, ranks: Ranks, token_ids: str = "token_ids"
) -> DataFrame:
    """Replace each row's token ids with their bytes in a ``decoded`` column, without a shuffle.

    The id-to-bytes lookup table is bounded in size, so it is sent to every task. A task looks up a
    whole batch of ids at once and splits the result into documents. A null or empty array decodes
    to empty bytes, and an id that is null or not in ``ranks`` decodes to U+FFFD.

    Ids take more space than text, so this lowers the session's Arrow batch size unless already set.
    """
    validate_ranks(ranks)
    conf = encoded.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES_CONF, conf.get(_ARROW_BATCH_BYTES_CONF, "4m"))
    vocab = pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )

    def decode_chunk(documents: pa.ListArray) -> pa.Array:
        vocab_indices = pc.index_in(documents.flatten(), vocab["id"])
        data, offsets = raw_bytes(
            vocab["bytes"].take(vocab_indices).fill_null(UNKNOWN_TOKEN)
        )
        end_offsets = offsets[np.cumsum(documents.value_lengths())]
        return pa.array(
            [part.tobytes() for part in np.split(data, end_offsets[:-1])], pa.binary()
        )

    def decode(documents: pa.Array) -> pa.Array:
        sizes = np.asarray(documents.value_lengths())
        return pa.concat_arrays(
            [decode_chunk(documents[chunk]) for chunk in slice_by_size(sizes)]
        )

    decoded = arrow_udf(decode, "binary")(coalesce(col(token_ids), array()))
    return encoded.withColumn("decoded", decoded).drop(token_ids)


def _pretokenize(
    texts: DataFrame, pattern: str, block_bytes: int, num_buckets: int
) -> DataFrame:
    schema = StructType.fromDDL(
        f"ids array<{texts.schema['id'].dataType.simpleString()}>, word_counts binary, "
        "positions binary, word_buckets binary, parcels array<struct<bucket: int, words: binary>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def pretokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_bytes):
            row = _pretokenize_block(block, pattern, num_buckets)
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    return texts.mapInArrow(pretokenize_partition, schema)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk in slice_by_size(byte_sizes(batch["text"]), block_bytes // 8):
            buffer.append(batch[chunk])
            if sum(rows.nbytes for rows in buffer) >= block_bytes:
                yield pa.Table.from_batches(buffer)
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pretokenize_block(block: pa.Table, pattern: str, num_buckets: int) -> dict:
    split_words = regex.compile(pattern).findall
    word_to_index = defaultdict(count().__next__)
    index_iterators = (
        map(word_to_index.__getitem__, split_words(text.as_py()))
        for text in block["text"]
    )
    indices_by_doc = [np.fromiter(indices, np.int32) for indices in index_iterators]
    positions = np.concatenate(indices_by_doc)

    # Sort by descending frequency, then by word, so that positions and words both compress well.
    words = pa.table(
        {
            "uses": np.bincount(positions),
            "word": pa.array(list(word_to_index), pa.binary()),
        }
    )
    order = pc.sort_indices(words, [("uses", "descending"), ("word", "ascending")])
    words = words["word"].take(order).to_pylist()
    word_buckets = [zlib.crc32(word) % num_buckets for word in words]
    words_by_bucket = defaultdict(list)
    for bucket, word in zip(word_buckets, words):
        words_by_bucket[bucket].append(word)
    return {
        "ids": block["id"].to_pylist(),
        "word_counts": _compress_ints([len(indices) for indices in indices_by_doc]),
        "positions": _compress_ints(np.argsort(order).astype(np.int32)[positions]),
        "word_buckets": _compress_ints(word_buckets),
        "parcels": [
            (bucket, zstandard.compress(_WORD_SEPARATOR.join(bucket_words)))
            for bucket, bucket_words in words_by_bucket.items()
        ],
    }


def _encode_word_buckets(bucketed_words: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode the words of each (block, bucket) row into per-word token counts and token ids."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_cached = lru_cache(WORD_CACHE_SIZE)(partial(encode_word, ranks=ranks))
        for batch in batches:
            sizes, tokens = [], []
            for compressed_words in batch["words"]:
                words = zstandard.decompress(compressed_words.as_py()).split(
                    _WORD_SEPARATOR
                )
                ids = list(map(encode_cached, words))
                sizes.append(_compress_ints(list(map(len, ids))))
                tokens.append(_compress_ints(list(chain.from_iterable(ids))))
            key_columns = {name: batch[name] for name in ("block", "bucket")}
            yield pa.record_batch({**key_columns, "sizes": sizes, "tokens": tokens})

    return bucketed_words.mapInArrow(
        encode_partition, "block bigint, bucket int, sizes binary, tokens binary"
    )


def _reassemble(blocks: DataFrame) -> DataFrame:
    def reassemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                yield from _reassemble_block(block)

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(
        reassemble_partition, f"id {id_type}, token_ids array<int>"
    )


def _reassemble_block(block: pa.StructScalar) -> Iterator[pa.RecordBatch]:
    word_counts, positions, word_buckets = (
        _decompress_ints(block[name].as_py())
        for name in ("word_counts", "positions", "word_buckets")
    )
    encoded_buckets = sorted(
        block["replies"].as_py() or [], key=lambda row: row["bucket"]
    )
    sizes, tokens = (
        _decompress_ints(*[row[name] for row in encoded_buckets])
        for name in ("sizes", "tokens")
    )
    tokens_by_word = to_list_array(tokens, sizes)
    encoded_index_by_word = np.argsort(np.argsort(word_buckets, kind="stable"))
    doc_offsets = sizes_to_offsets(word_counts)
    for chunk in slice_by_size(word_counts, _WORDS_PER_BATCH):
        word_indices = encoded_index_by_word[
            positions[doc_offsets[chunk.start] : doc_offsets[chunk.stop]]
        ]
        token_counts = np.diff(
            sizes_to_offsets(sizes[word_indices])[sizes_to_offsets(word_counts[chunk])]
        )
        token_ids = to_list_array(
            tokens_by_word.take(word_indices).flatten(), token_counts
        )
        yield pa.record_batch(
            {"id": block["ids"].values[chunk], "token_ids": token_ids}
        )


def _compress_ints(values: list[int] | np.ndarray) -> bytes:
    """Compress small integers after splitting them into byte planes, least significant first."""
    planes = np.asarray(values, "<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(*blobs: bytes) -> np.ndarray:
    planes = [
        np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(4, -1)
        for blob in blobs
    ]
    return np.hstack([np.empty((4, 0), np.uint8), *planes]).T.ravel().view("<i4")
