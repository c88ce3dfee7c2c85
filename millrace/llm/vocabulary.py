"""A byte-level BPE vocabulary, with tokens ranked by merge order."""

import base64
import heapq
from pathlib import Path

Ranks = dict[bytes, int]

# Pre-tokenizes text into words that are encoded separately; the vocabulary was built with this pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is shipped to every task, so the total size of its tokens is capped.
MAX_VOCABULARY_BYTES = 16 << 20


def read_ranks(path: str | Path) -> Ranks:
    """Read a local file with one base64-encoded token and its rank (also its token id) per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def validate_ranks(ranks: Ranks) -> None:
    """Raise ``ValueError`` if the vocabulary lacks a single-byte token or exceeds the size limit."""
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if sum(map(len, ranks)) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"the tokens have more than {MAX_VOCABULARY_BYTES} bytes")


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """BPE-encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Candidate merges are kept in a heap, so even a one-megabyte word takes only seconds.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = (
        (ranks.get(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    merge_heap = [pair for pair in pairs if pair[0] is not None]
    heapq.heapify(merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = token_ends[start]
        if middle == size or token_ends[middle] != end:
            continue
        # Set the right token's end to the word length to invalidate its pending merges.
        token_ends[start], token_ends[middle], prev_starts[end] = end, size, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merge_heap, (rank, prev_starts[start], end))
        if (
            end < size
            and (rank := ranks.get(word[start : token_ends[end]])) is not None
        ):
            heapq.heappush(merge_heap, (rank, start, token_ends[end]))
    token_ids, start = [], 0
    while start < size:
        token_ids.append(ranks[word[start : token_ends[start]]])
        start = token_ends[start]
    return token_ids
