"""Suffix array construction by grouping, based on Baier, "Linear-time Suffix Sorting" (2016).

Phase one groups suffixes by Lyndon prefix. It starts by grouping on the first byte and finalizes
groups in descending order. Each member of a finalized group appends its prefix to that of its
previous smaller suffix, which is promoted to a new group. Phase two emits the groups in ascending
order. Members of a group differ only in what follows their prefix, which is a smaller suffix whose
rank is already known. The algorithm needs no lexicographic renaming or recursion.

The groups of a single text must be processed sequentially, so the work is vectorized across texts:
each step finalizes one group per text with a few array operations.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from millrace.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges, runs


def build_suffix_arrays(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a suffix array for each of the texts concatenated in ``data``.

    Returns the suffix arrays concatenated in text order, as indices into ``data``. Suffixes do not
    cross text boundaries. Values wider than a byte are rank-encoded before sorting.
    """
    symbol_ranks = (
        data if data.dtype == np.uint8 else np.unique(data, return_inverse=True)[1]
    )
    # Insert a sentinel smaller than any byte before each text and after the last one.
    sentinel_positions = sizes_to_offsets(sizes + 1)
    symbols = np.insert(symbol_ranks.astype(np.int32), sizes_to_offsets(sizes), -1)
    text_ids = parent_indices(np.append(sizes + 1, 1))
    steps = list(
        _finalize_groups(
            _SuffixGroups(text_ids * (symbols.max() + 2) + symbols), sentinel_positions
        )
    )

    suffix_ranks = np.full(len(symbols), -1, np.int32)
    for step in reversed(steps):
        sort_keys = (step.group + step.repeats).astype(np.int64) * len(
            suffix_ranks
        ) + suffix_ranks[step.follower]
        suffix_ranks[step.members[sort_keys.argsort()]] = step.places
    output_indices = np.delete(suffix_ranks - text_ids - 1, sentinel_positions)
    suffix_arrays = np.empty(len(data), np.int64)
    suffix_arrays[output_indices] = np.arange(len(data))
    return suffix_arrays


class _FinalizedGroups(NamedTuple):
    """Groups finalized in one step; ``places`` holds the suffix array slots they occupy.

    Each member consists of its prefix, ``repeats`` more copies of it, and the ``follower`` suffix.
    """

    members: np.ndarray
    group: np.ndarray
    repeats: np.ndarray
    follower: np.ndarray
    places: np.ndarray


class _SuffixGroups:
    """Suffix groups, each covering a range of the suffix array and identified by its start index.

    Members are recorded in text order when a group is created. Promoted members are recorded again
    under their new group, and their stale entries are skipped when the old list is read.
    """

    def __init__(self, keys: np.ndarray):
        self.of, self.size, self.ending_at, self.list_start, self.list_size = np.zeros(
            (5, len(keys)), np.int64
        )
        # Each promotion is caused by a finalized suffix, so there are fewer promotions than suffixes.
        self.lists = np.empty(2 * len(keys), np.int64)
        self.listed = 0
        order = keys.argsort(kind="stable")
        starts, sizes = runs(keys[order])
        self._make(starts, order, starts, sizes)

    def members(self, groups: np.ndarray) -> np.ndarray:
        sizes = self.list_size[groups]
        candidates = self.lists[concat_ranges(self.list_start[groups], sizes)]
        return candidates[self.of[candidates] == groups.repeat(sizes)]

    def promote(self, suffixes: np.ndarray, extension_counts: np.ndarray) -> None:
        """Move suffixes to new groups at the end of their old ones, by ascending extension count."""
        keys = self.of[suffixes] * len(self.of) + extension_counts
        order = keys.argsort(kind="stable")
        suffixes = suffixes[order]
        old_groups = self.of[suffixes]
        starts, moved_counts = runs(old_groups)
        old_groups = old_groups[starts]
        self.size[old_groups] -= moved_counts
        freed_starts = old_groups + self.size[old_groups]
        is_nonempty = freed_starts > old_groups
        self.ending_at[freed_starts[is_nonempty] - 1] = old_groups[is_nonempty]
        starts, sizes = runs(keys[order])
        self._make(
            concat_ranges(freed_starts, moved_counts)[starts], suffixes, starts, sizes
        )

    def _make(
        self,
        groups: np.ndarray,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[suffixes] = groups.repeat(sizes)
        self.size[groups] = self.list_size[groups] = sizes
        self.ending_at[groups + sizes - 1] = groups
        self.list_start[groups] = self.listed + starts
        self.lists[self.listed : self.listed + len(suffixes)] = suffixes
        self.listed += len(suffixes)


def _finalize_groups(
    groups: _SuffixGroups, sentinel_positions: np.ndarray
) -> Iterator[_FinalizedGroups]:
    """Repeatedly finalize the highest group of each text until only the sentinels remain.

    Pending suffixes form a doubly linked list in text order. All finalized suffixes are greater, so
    the nodes before and after a run of group members are its previous and next smaller suffixes.
    """
    prev_pointers = np.arange(len(groups.of)) - 1
    next_pointers = np.arange(len(groups.of)) + 1
    lower = sentinel_positions[:-1]
    upper = sentinel_positions[1:] - 1
    while (is_active := upper > lower).any():
        highest_groups = groups.ending_at[upper[is_active]]
        members = groups.members(highest_groups)
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = prev_pointers[members[1:]] != members[:-1]
        run_starts, run_lengths = runs(is_run_start.cumsum())
        run_ends = run_starts + run_lengths - 1
        prev_smaller = prev_pointers[members[run_starts]]
        next_smaller = next_pointers[members[run_ends]]
        next_pointers[prev_smaller], prev_pointers[next_smaller] = (
            next_smaller,
            prev_smaller,
        )

        repeats = run_ends.repeat(run_lengths) - np.arange(len(members))
        slots = concat_ranges(highest_groups, groups.size[highest_groups])
        fields = (
            members,
            groups.of[members],
            repeats,
            next_smaller.repeat(run_lengths),
            slots,
        )
        yield _FinalizedGroups(*np.array(fields, np.int32))
        groups.promote(prev_smaller, run_lengths)
        lower = lower[is_active]
        upper = highest_groups - 1
