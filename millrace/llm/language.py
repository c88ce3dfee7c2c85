"""Language identification with a byte-level recurrent network.

As in Kocmi and Bojar, "LanideNN: Multilingual Language Identification on Character Window" (2017),
each text is split into consecutive windows of the length used in training, so that texts of any
length can be batched together. The per-byte probabilities are then averaged over the text.
"""

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from millrace.functions.columns import col, make_struct
from millrace.llm.arrays import (
    to_struct_array,
    map_texts,
    parent_indices,
    concat_ranges,
    raw_bytes,
    safe_divide,
)
from millrace.llm.gru import PADDING, Network, fit_network
from millrace.llm.rows import collect_training_sample, with_struct_fields

UNDETERMINED = "und"
_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class LanguageModel:
    """The languages seen in training and their classifier, which is None if there were none."""

    languages: tuple[str, ...]
    network: Network | None
    window: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the mean per-byte probability by text and language; 0 for an empty text."""
        data, offsets = raw_bytes(texts)
        sizes = np.diff(offsets)
        window_counts = -(-sizes // self.window)
        text_index = parent_indices(window_counts)
        starts = offsets[text_index] + self.window * concat_ranges(0, window_counts)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            windows = _extract_windows(
                data, starts[batch], offsets[text_index[batch] + 1], self.window
            )
            np.add.at(
                sums,
                text_index[batch],
                self.network.probabilities(windows).sum(axis=0).T,
            )
        return np.minimum(safe_divide(sums, sizes[:, None]), 1)


def fit_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 1000,
    windows_per_document: int = 8,
    window: int = 64,
    text: str = "text",
    lang: str = "lang",
    **options: Any,
) -> LanguageModel:
    """Train on windows sampled from at most ``max_documents`` documents per language.

    Rows with a null language or no letters are ignored. Document and window sampling is
    deterministic and depends only on the texts. ``options`` are passed to :func:`fit_network`.
    """
    rows = docs.select(col(lang).cast("string"), col(text)).toDF("lang", "text")
    valid_rows = rows.filter(isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN))
    text_bytes = F.col("text").cast("binary")
    n_positions = greatest(octet_length("text") - window + 1, lit(1))
    starts = [
        pmod(xxhash64("text", lit(n)), n_positions) + 1
        for n in range(windows_per_document)
    ]
    sampled_windows = array(
        *[substring(text_bytes, start.cast("int"), lit(window)) for start in starts]
    )
    sample = collect_training_sample(
        valid_rows,
        xxhash64("text"),
        max_documents,
        col("lang"),
        lang=col("lang"),
        cuts=sampled_windows,
    )
    if not sample.num_rows:
        return LanguageModel((), None, window)
    languages, labels = np.unique(np.asarray(sample["lang"]), return_inverse=True)
    data, offsets = raw_bytes(pc.list_flatten(sample["cuts"]).combine_chunks())
    windows = _extract_windows(data, offsets[:-1], offsets[1:], window)
    network = fit_network(windows, labels.repeat(windows_per_document), **options)
    return LanguageModel(tuple(languages), network, window)


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and its probability ``score``.

    Ties go to the language that sorts first. Null texts and texts without letters get ``und`` and
    0, as do all texts if the model has no languages. Rows are scored independently, without a
    shuffle or truncation, so duplicate rows get the same result and empty input gives empty output.
    Existing columns with the output names are replaced; others pass through, including nulls.
    """
    undetermined = make_struct(lang_pred=UNDETERMINED, score=0.0)
    if not model.languages:
        return with_struct_fields(docs, undetermined)

    def predict_batch(texts: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        predicted_languages = pa.array(model.languages).take(
            probabilities.argmax(axis=1)
        )
        return to_struct_array(
            lang_pred=predicted_languages, score=probabilities.max(axis=1)
        )

    prediction = map_texts(predict_batch, "lang_pred string, score double", text)
    return with_struct_fields(
        docs, when(col(text).rlike(_LETTER_PATTERN), prediction).otherwise(undetermined)
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )
