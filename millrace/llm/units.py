"""Represent text as a sequence of bytes or words, so both can share one repeated-substring search."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, lit, regexp_extract_all, substring

from millrace.llm.arrays import byte_sizes, sizes_to_offsets, raw_bytes
from millrace.llm.mixing import WORD_PATTERN


class TextUnit(NamedTuple):
    """The unit in which text positions and lengths are measured.

    ``symbols`` encodes a batch of texts as a flat array with one integer per unit, plus each text's
    offset into it. ``split`` converts a text column to units, and ``part`` extracts a span of text
    from that result, given a 1-based start position and a length.
    """

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[Column], Column]
    part: Callable[[Column, Column, Column], Column]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, and the offsets at which texts start and end."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = byte_sizes(words) > 0
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    offsets = sizes_to_offsets(is_word)[
        sizes_to_offsets(np.asarray(pc.list_value_length(word_lists)))
    ]
    return hashes[np.asarray(encoded.indices)[is_word]], offsets


BYTES = TextUnit(raw_bytes, lambda text: text.cast("binary"), substring)
WORDS = TextUnit(
    word_hashes,
    lambda text: regexp_extract_all(text, lit(WORD_PATTERN), 0),
    lambda words, start, length: array_join(F.slice(words, start, length), " "),
)
