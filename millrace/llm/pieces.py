"""Split texts into overlapping chunks so that equal windows fall in chunks with the same anchor.

A window is any fixed-length substring of a text. Its anchor is its minimizer (Roberts et al.,
2004): the minimum hash of its k-grams, which depends only on the window's bytes. Adjacent windows
usually share an anchor. A chunk is the text covered by a run of such windows, and every window
belongs to exactly one chunk.
"""

from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import concat_ranges, runs

MAX_WINDOWS = 4096
_HASHES_PER_BATCH = 1 << 15
# Any odd number will do; this one is 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TextChunks(NamedTuple):
    """Each chunk's source text index, start offset in the data buffer, size and anchor.

    A chunk can contain duplicate windows only if its anchor ``recurs`` within it.
    """

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, length: int, width: int
) -> TextChunks:
    """Chunk the texts delimited by ``offsets`` in ``data``, using windows of ``length`` bytes.

    Each anchor hashes ``width`` bytes. Wider anchors are shared less often but yield more chunks.
    """
    batch_runs = [
        _find_anchor_runs(
            data[start : start + _HASHES_PER_BATCH + length - 1], start, length, width
        )
        for start in range(0, len(data) - length + 1, _HASHES_PER_BATCH)
    ]
    run_start, anchor, last_match = np.hstack([np.empty((3, 0), np.int64), *batch_runs])
    merged_starts = runs(anchor)[0]
    run_start = run_start[merged_starts]
    anchor = anchor[merged_starts]
    last_match = np.maximum.reduceat(last_match, merged_starts)

    windows_end = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([run_start, offsets, windows_end]))
    chunk_counts = -(-np.diff(boundaries) // MAX_WINDOWS)
    start = boundaries[:-1].repeat(chunk_counts) + MAX_WINDOWS * concat_ranges(
        0, chunk_counts
    )
    size = np.diff(start, append=len(data)) + length - 1
    text_idx = np.searchsorted(offsets, start, side="right") - 1
    valid = start < windows_end[text_idx]
    start = start[valid]
    run = np.searchsorted(run_start, start, side="right") - 1
    return TextChunks(
        text_idx[valid], start, size[valid], anchor[run], last_match[run] > start
    )


def _find_anchor_runs(
    data: np.ndarray, offset: int, length: int, width: int
) -> np.ndarray:
    """Return each run's first window, its anchor, and its last window that ends in the anchor."""
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(width):
        mixed = hashes[:-step] * np.uint64(_HASH_MULTIPLIER)
        mixed ^= mixed >> 29
        hashes = np.add(mixed, hashes[step:], out=mixed)
    minimizers = hashes = (hashes * np.uint64(_HASH_MULTIPLIER)).view(np.int64)
    for step in _doubling_steps(length - width + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    starts = runs(minimizers)[0]
    matches = np.flatnonzero(hashes[length - width :] == minimizers)
    last_match = np.full(len(starts), -1)
    np.maximum.at(
        last_match, np.searchsorted(starts, matches, "right") - 1, offset + matches
    )
    return np.stack([offset + starts, minimizers[starts], last_match])


def _doubling_steps(span: int) -> list[int]:
    """Return the shifts that grow a sliding window from 1 to ``span`` positions by doubling."""
    return [
        min(1 << power, span - (1 << power)) for power in range((span - 1).bit_length())
    ]
