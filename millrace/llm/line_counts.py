"""Per-line character, word and repetition counts for a batch of texts.

Words are delimited by ASCII whitespace and lines by line feeds; lines without words are ignored.
Words and lines are compared by value, so hash collisions cannot affect the counts.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import raw_bytes

REPEAT_WINDOW = 5

# Classes of characters within words, identified by their leading UTF-8 byte.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": b"#*$%&|<>",
    "stops": b".,;:",
    "shouts": b"!?",
    "non_ascii": bytes(range(0xC0, 0x100)),
}
_IGNORED_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class LineStats:
    """Per-line counts keyed by name, with the index of the text that each line belongs to.

    In addition to the ``CHARACTER_CLASSES``, the counts are ``chars`` (code points in words),
    ``words``, ``new_words`` (first occurrences in the text), ``stutters`` (words equal to the
    previous word), ``repeat_words`` (words in an n-gram that occurs more than once in the text) and
    ``duplicates`` (1 if the line equals an earlier line of the text).
    """

    texts: int
    owner: np.ndarray
    counts: dict[str, np.ndarray]

    def __getitem__(self, name: str) -> np.ndarray:
        return self.counts[name]

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-line ``values`` by text, or count each text's lines if they are omitted."""
        return np.bincount(self.owner, values, self.texts).astype(np.int64)


def compute_line_stats(texts: pa.Array) -> LineStats:
    """Compute per-line counts for ``texts``, which must not contain nulls."""
    lines, line_to_text = _flatten_with_parents(pc.split_pattern(texts, "\n"))
    counts = _character_counts(lines)
    has_word = counts["chars"] > 0
    lines = lines.filter(has_word)
    line_to_text = line_to_text[has_word]
    counts = {name: values[has_word] for name, values in counts.items()}

    words, word_to_line = _flatten_with_parents(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lines))
    )
    word_to_text = line_to_text[word_to_line]
    word_codes, is_first_occurrence = _factorize_per_text(words, word_to_text)
    word_selectors = {
        "words": slice(None),
        "new_words": is_first_occurrence,
        "stutters": np.flatnonzero(word_codes[1:] == word_codes[:-1]) + 1,
        "repeat_words": _flag_repeated_windows(word_codes, word_to_text),
    }
    for name, selector in word_selectors.items():
        counts[name] = np.bincount(word_to_line[selector], minlength=len(lines))
    counts["duplicates"] = 1 - _factorize_per_text(lines, line_to_text)[1]
    return LineStats(len(texts), line_to_text, counts)


def _flatten_with_parents(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    return lists.flatten(), pc.list_parent_indices(lists).to_numpy()


def _character_counts(lines: pa.Array) -> dict[str, np.ndarray]:
    byte_classes = [_IGNORED_BYTES, *CHARACTER_CLASSES.values()]
    byte_to_class = np.full(256, len(byte_classes), np.uint8)
    for class_id, class_bytes in enumerate(byte_classes):
        byte_to_class[list(class_bytes)] = class_id
    n_classes = len(byte_classes) + 1
    data, offsets = raw_bytes(lines)
    bins = (np.arange(len(lines)) * n_classes).repeat(np.diff(offsets))
    bins += np.frombuffer(data.tobytes().translate(byte_to_class), np.uint8)
    counts = np.bincount(bins, minlength=len(lines) * n_classes).reshape(-1, n_classes)[
        :, 1:
    ]
    return {"chars": counts.sum(axis=1), **dict(zip(CHARACTER_CLASSES, counts.T))}


def _factorize_per_text(
    values: pa.Array, text_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign an integer code to each distinct (text, value) pair and flag its first occurrence."""
    value_codes = pc.dictionary_encode(values).indices.to_numpy()
    pair_codes = _factorize(text_index * len(values) + value_codes)
    return pair_codes, np.diff(np.maximum.accumulate(pair_codes), prepend=-1) > 0


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes in order of first appearance."""
    return pc.dictionary_encode(pa.array(keys)).indices.to_numpy().astype(np.int64)


def _flag_repeated_windows(
    word_codes: np.ndarray, text_index: np.ndarray
) -> np.ndarray:
    """Flag words in repeated n-grams by extending prefixes word by word and pruning unique ones."""
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(text_index[:-last_offset] == text_index[last_offset:])
    prefix_codes = word_codes[starts]
    for offset in range(REPEAT_WINDOW):
        if offset:
            prefix_codes = _factorize(
                prefix_codes * len(word_codes) + word_codes[starts + offset]
            )
        is_repeated = np.bincount(prefix_codes)[prefix_codes] > 1
        starts = starts[is_repeated]
        prefix_codes = prefix_codes[is_repeated]
    in_repeated_window = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_window[starts + offset] = True
    return in_repeated_window
