"""Remove exact duplicate substrings from a corpus using suffix arrays.

As in Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), a fixed-length
window is a duplicate if an adjacent suffix array entry starts with the same bytes. A single suffix
array would have to fit on one machine, so the corpus is sharded by content:

1. Split texts into overlapping chunks, so that equal windows fall in chunks with the same anchor
   (minimizer hash).
2. Filter out anchors that occur only once. They cannot be part of a duplicate, and this prunes most
   of the corpus.
3. Count and deduplicate identical chunks, so that duplicates never skew a shard.
4. Group each anchor's distinct chunks into a shard and find duplicate windows with a suffix array.
   Skip this if every chunk has a duplicate, since all its windows are then known duplicates.
5. Split anchors with too many chunks across several shards and merge the results. A much wider
   anchor prunes most of their distinct windows in runs, and the rest are compared individually.

Steps 3 and 5 compare 128-bit digests; the suffix arrays compare the raw bytes. Duplicate word
sequences are found the same way, with a 64-bit hash of each word in place of each byte.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    every,
    get,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from millrace.functions.columns import col, make_struct
from millrace.llm.arrays import (
    to_list_array,
    to_struct_array,
    byte_sizes,
    sizes_to_offsets,
    parent_indices,
    runs,
    slice_by_size,
)
from millrace.llm.pieces import split_into_chunks
from millrace.llm.rows import row_key, unique_column_name
from millrace.llm.suffix_array import build_suffix_arrays
from millrace.llm.units import BYTES, WORDS, TextUnit
from millrace.operators.frames import compute_once
from millrace.operators.joins import having_key, lookup_join
from millrace.storage import materialize

# Anchor widths for steps 1 and 5, as fractions of the window length.
ANCHOR_SHARE, WIDE_ANCHOR_SHARE = 1 / 3, 7 / 8
_COMPARISON_BATCH_BYTES = 1 << 20
_SPAN_SCHEMA = "start int, size int, digest binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 400,
    *,
    report_words: int | None = None,
    shard_bytes: int = 1 << 15,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including the first, both within and across documents. Substrings
    never cross document boundaries and are matched on the original input. Three columns are added
    or replaced:

    - ``removed``: the maximal removed spans, as ``start`` and ``end`` offsets into the UTF-8 bytes;
    - ``kept_bytes``: exactly the remaining bytes;
    - ``kept_text``: the remaining text, without partial characters at span boundaries.

    Many short words can fit in fewer than ``length`` bytes. With ``report_words``, a fourth column
    ``repeated_words`` reports every duplicate sequence of at least that many words, whether or not
    it is removed. It holds the maximal spans, as ``start`` and ``end`` offsets into the input's
    words. Words are split on ASCII whitespace, regardless of its type or amount.

    Every row is returned, and empty input gives empty output. Null text is treated as empty, text
    shorter than ``length`` is unchanged, and long text is searched in full. IDs may be null or
    non-unique; duplicate rows are treated like any other duplicate text.
    """
    key = unique_column_name(docs, "key")
    content = unique_column_name(docs, "content")
    keyed = docs.withColumn(key, row_key(doc_id, text))
    texts = keyed.select(col(text), key).toDF("text", "doc")
    chunks = materialize(_chunk_texts(texts, length, BYTES))
    spans = _find_duplicate_spans(chunks, texts, length, BYTES, shard_bytes).toDF(
        key, "removed"
    )
    if report_words is not None:
        word_chunks = materialize(_chunk_texts(texts, report_words, WORDS))
        word_spans = _find_duplicate_spans(
            word_chunks, texts, report_words, WORDS, shard_bytes
        )
        spans = spans.join(word_spans.toDF(key, "repeated_words"), key, "full")
    span_columns = spans.drop(key).columns
    chunk_doc_keys = chunks.select(F.col("doc").alias(key))
    joined = lookup_join(keyed.drop(*span_columns), spans, key, hot_in=chunk_doc_keys)
    # Taking the ID from the key lets both joins reuse one shuffle if the table is just ID and text.
    joined = joined.withColumn(doc_id, col(key)["id"])
    joined = joined.withColumns(
        {name: coalesce(name, array()) for name in span_columns}
    )
    joined = compute_once(joined, content, coalesce(col(text).cast("binary"), lit(b"")))
    removed = F.col("removed")
    aligned = transform(
        removed, lambda span: _align_to_char_boundaries(span, col(content))
    )
    output_columns = {
        "kept_bytes": _remove_spans(col(content), removed).cast("binary"),
        "kept_text": _remove_spans(col(content), aligned),
    }
    return joined.withColumns(output_columns).drop(key, content)


def _find_duplicate_spans(
    chunks: DataFrame, texts: DataFrame, length: int, unit: TextUnit, shard_size: int
) -> DataFrame:
    """Return each ``doc`` that has duplicate windows, with the maximal spans they cover."""
    is_shared = ((F.count("*") > 1) | bool_or("recurs")).alias("is_shared")
    shared_anchors = chunks.groupBy("anchor").agg(is_shared).filter("is_shared")
    candidates = materialize(
        having_key(chunks, shared_anchors, "anchor", hot_in=chunks)
    )

    first = F.min(struct("doc", "start", "size", "recurs")).alias("first")
    grouped = candidates.groupBy("anchor", "digest").agg(
        first, (F.count("*") > 1).alias("has_copy")
    )
    distinct = materialize(grouped.select("anchor", "digest", "has_copy", "first.*"))
    duplicates = having_key(
        candidates, distinct.filter("has_copy"), "digest", hot_in=candidates
    )

    num_shards = ceil(F.sum("size") / shard_size).alias("shards")
    anchors = distinct.groupBy("anchor").agg(
        is_shared, every("has_copy").alias("done"), num_shards
    )
    pending_anchors = anchors.filter(F.col("is_shared") & ~F.col("done")).select(
        "anchor", "shards"
    )
    pending = lookup_join(distinct, pending_anchors, "anchor", "inner", hot_in=distinct)
    locations = collect_list(struct(*pending.drop("doc").columns)).alias("places")
    docs = lookup_join(
        texts, pending.groupBy("doc").agg(locations), "doc", "inner", hot_in=chunks
    )
    matches = _merge_shard_reports(
        _search_shards(_build_shards(docs, unit), length, unit)
    )
    return _merge_spans(duplicates.select(matches.columns).union(matches))


def _chunk_texts(texts: DataFrame, length: int, unit: TextUnit) -> DataFrame:
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(byte_sizes(batch["text"])):
                data, offsets = unit.symbols(batch["text"][row_slice])
                chunks = split_into_chunks(
                    data, offsets, length, math.ceil(ANCHOR_SHARE * length)
                )
                yield pa.record_batch(
                    {
                        "doc": batch["doc"][row_slice].take(chunks.text),
                        "start": (chunks.start - offsets[chunks.text]).astype(np.int32),
                        "size": chunks.size.astype(np.int32),
                        "digest": _hash_spans(data, chunks.start, chunks.size),
                        "anchor": chunks.anchor,
                        "recurs": chunks.recurs,
                    }
                )

    eligible_texts = texts.filter(octet_length("text") >= length)
    schema = f"{_doc_field_ddl(texts)}, {_SPAN_SCHEMA}, anchor bigint, recurs boolean"
    return eligible_texts.mapInArrow(chunk_batches, schema)


def _build_shards(docs: DataFrame, unit: TextUnit) -> DataFrame:
    """Extract the chunks listed in ``places`` from each text and group them, one row per shard."""
    docs = compute_once(docs, "text", unit.split(F.col("text")))
    content = unit.part(F.col("text"), F.col("start") + 1, F.col("size")).alias(
        "content"
    )
    shard = pmod(xxhash64("digest"), F.col("shards")).alias("shard")
    return (
        docs.select("doc", "text", inline("places"))
        .select("*", content)
        .groupBy("anchor", shard, (F.col("shards") > 1).alias("is_split"))
        .agg(collect_set(struct("doc", "start", "has_copy", "content")).alias("pieces"))
        .select("is_split", "pieces")
    )


def _search_shards(shards: DataFrame, length: int, unit: TextUnit) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_sizes = byte_sizes(batch["pieces"].flatten().field("content"))
            sizes = np.bincount(
                pc.list_parent_indices(batch["pieces"]), chunk_sizes
            ).astype(int)
            # Batch shards of similar size, since the largest one determines when the sort finishes.
            size_order = np.argsort(sizes)
            for row_slice in slice_by_size(sizes[size_order]):
                index = _ShardSuffixIndex(
                    batch.take(size_order[row_slice]), length, unit
                )
                yield index.repeats()
                if index.in_split.any():
                    yield index.notes()

    fields = f"wide_anchor bigint, needed boolean, spans array<struct<{_SPAN_SCHEMA}>>"
    return shards.mapInArrow(
        search_batches, f"{_doc_field_ddl(shards.select(inline('pieces')))}, {fields}"
    )


class _ShardSuffixIndex:
    """The ``windows`` of a batch of shards in suffix array order, with their duplicate flags.

    Each result row holds ``spans`` from one ``doc``. A row not flagged as ``needed`` is relevant
    only if another row has the same ``wide_anchor``.
    """

    def __init__(self, shards: pa.RecordBatch, length: int, unit: TextUnit):
        self.length = length
        self.pieces = shards["pieces"].flatten()
        self.data, self.offsets = unit.symbols(self.pieces.field("content"))
        shard_offsets = sizes_to_offsets(
            np.asarray(pc.list_value_length(shards["pieces"]))
        )
        sizes = np.diff(self.offsets[shard_offsets])
        self.piece_at = parent_indices(np.diff(self.offsets))
        suffixes = build_suffix_arrays(self.data, sizes)
        self.windows = suffixes[
            suffixes + length <= self.offsets[self.piece_at[suffixes] + 1]
        ]
        self.like_previous = _matches_previous_window(self.data, self.windows, length)
        self.repeated = self.like_previous | np.append(self.like_previous[1:], False)
        chunk = self.piece_at[self.windows]
        self.copied = np.asarray(self.pieces.field("has_copy"))[chunk]
        self.in_split = np.asarray(shards["is_split"]).repeat(sizes)[self.windows]

    def repeats(self) -> pa.RecordBatch:
        """Return each run of duplicate windows, skipping chunks already known to be duplicates."""
        hits = np.sort(self.windows[self.repeated & ~self.copied])
        first, count = runs(hits - np.arange(len(hits)) + self.piece_at[hits])
        spans = hits[first], count + self.length - 1, pa.nulls(len(first), pa.binary())
        span_counts = np.ones(len(first), int)
        return self._report(
            *spans, span_counts, pa.nulls(len(first), pa.int64()), span_counts > 0
        )

    def notes(self) -> pa.RecordBatch:
        """Return the distinct windows of multi-shard anchors, with size 0 for known duplicates.

        To avoid hot keys, each wide anchor is set on its first row only and is null on the rest.
        """
        width = math.ceil(WIDE_ANCHOR_SHARE * self.length)
        wide_chunks = split_into_chunks(self.data, self.offsets, self.length, width)
        distinct = np.flatnonzero(self.in_split & ~self.like_previous)
        distinct = distinct[self.windows[distinct].argsort()]
        starts = self.windows[distinct]
        sizes = np.where(self.repeated | self.copied, 0, self.length)[distinct]
        chunk = np.searchsorted(wide_chunks.start, starts, side="right") - 1
        first, counts = runs(chunk)
        anchors = wide_chunks.anchor[chunk[first]]
        unique = np.unique_all(anchors)
        is_duplicate = unique.indices[unique.inverse_indices] < np.arange(len(anchors))
        return self._report(
            *(starts, sizes, _hash_spans(self.data, starts, self.length), counts),
            wide_anchors=pa.array(anchors, mask=is_duplicate),
            needed=unique.counts[unique.inverse_indices] > 1,
        )

    def _report(
        self, starts, sizes, digests, span_counts, wide_anchors, needed
    ) -> pa.RecordBatch:
        chunk = self.piece_at[starts]
        doc_offsets = (
            starts - self.offsets[chunk] + np.asarray(self.pieces.field("start"))[chunk]
        )
        spans = to_struct_array(
            start=np.int32(doc_offsets), size=np.int32(sizes), digest=digests
        )
        return pa.record_batch(
            {
                "doc": self.pieces.field("doc").take(chunk[span_counts.cumsum() - 1]),
                "wide_anchor": wide_anchors,
                "needed": needed,
                "spans": to_list_array(spans, span_counts),
            }
        )


def _matches_previous_window(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Flag each window whose bytes equal those of the previous window in ``starts``."""
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    is_match = np.zeros(len(starts), bool)
    batch_size = _COMPARISON_BATCH_BYTES // (length * data.itemsize) + 1
    for first in range(1, len(starts), batch_size):
        rows = windows[starts[first - 1 : first + batch_size]]
        is_match[first : first + batch_size] = (rows[1:] == rows[:-1]).all(axis=1)
    return is_match


def _merge_shard_reports(reports: DataFrame) -> DataFrame:
    """Return the duplicate spans within shards, plus windows reported by more than one shard."""

    def filter_needed_or_shared(needed: Column, key: str, df: DataFrame) -> DataFrame:
        # Partition null-key rows by document to avoid skew.
        window = Window.partitionBy(key, when(isnull(key), F.col("doc")))
        return df.withColumn("shared", F.count(key).over(window) > 1).filter(
            needed | col("shared")
        )

    spans = filter_needed_or_shared(col("needed"), "wide_anchor", reports).select(
        "doc", inline("spans")
    )
    duplicates = filter_needed_or_shared(isnull("digest"), "digest", spans)
    return duplicates.filter(F.col("size") > 0).select("doc", "start", "size")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans. No two share a window, so sorting by start also sorts by end."""
    span = make_struct(start=F.col("start"), end=F.col("start") + F.col("size"))
    spans_by_doc = spans.groupBy("doc").agg(
        sort_array(collect_set(span)).alias("spans")
    )

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    opening = F.filter(
        "spans", lambda span, index: has_gap(get("spans", index - 1), span)
    )
    closing = F.filter(
        "spans", lambda span, index: has_gap(span, get("spans", index + 1))
    )
    merged = zip_with(
        opening, closing, lambda a, b: make_struct(start=a["start"], end=b["end"])
    )
    return spans_by_doc.select("doc", merged)


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(content))
    parts = zip_with(starts, ends, lambda a, b: substring(content, a + 1, b - a))
    return array_join(parts.cast("array<string>"), "")


def _align_to_char_boundaries(span: Column, content: Column) -> Column:
    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = [offset + direction * distance for distance in range(4)]
        return coalesce(
            *[when(~_is_continuation_byte(content, pos), pos) for pos in candidates],
            offset,
        )

    return make_struct(
        start=find_boundary(span["start"], -1), end=find_boundary(span["end"], 1)
    )


def _is_continuation_byte(content: Column, offset: Column) -> Column:
    """Return whether the byte at ``offset`` is a UTF-8 continuation byte."""
    return substring(content, offset + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> pa.Array:
    view = memoryview(data)
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array(
        [xxhash.xxh3_128_digest(view[start:end]) for start, end in bounds], pa.binary()
    )


def _doc_field_ddl(df: DataFrame) -> str:
    return f"doc {df.schema['doc'].dataType.simpleString()}"
