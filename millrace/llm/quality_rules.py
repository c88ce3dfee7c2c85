"""Flag documents that pass two base quality rules and consist mostly of content lines.

A linear-chain conditional random field (CRF) with Viterbi decoding labels each line as content or
boilerplate. Training is weakly supervised: seed rules label the clear cases in a sample, and the
CRF learns from those how to weigh a line's features against the labels of adjacent lines.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from millrace.functions.columns import col
from millrace.llm.arrays import (
    to_list_array,
    to_padded_matrix,
    to_struct_array,
    map_texts,
    matrix_to_list_array,
    concat_ranges,
    safe_divide,
)
from millrace.llm.crf import BOILERPLATE, CONTENT, UNKNOWN, TreeCRF, Forest, fit_crf
from millrace.llm.line_counts import LineStats, compute_line_stats
from millrace.llm.rows import collect_training_sample, with_struct_fields

_PER_WORD_FEATURES = ("symbols", "shouts", "stops", "stutters", "repeat_words")
_PER_CHARACTER_FEATURES = ("upper", "digits")
_NUM_FEATURES = 3 + len(_PER_WORD_FEATURES) + len(_PER_CHARACTER_FEATURES)


def seed_labels(lines: LineStats) -> np.ndarray:
    """Label obvious content and boilerplate lines heuristically, leaving the rest ``UNKNOWN``."""
    noise_ratio = safe_divide(
        lines["symbols"] + lines["shouts"] + lines["stutters"], lines["words"]
    )
    upper_digit_ratio = safe_divide(lines["upper"] + lines["digits"], lines["chars"])
    is_noisy = (lines["words"] >= 3) & (
        (noise_ratio >= 0.4) | (upper_digit_ratio >= 0.6)
    )
    is_prose = (
        (lines["words"] >= 5) & (noise_ratio <= 0.15) & (upper_digit_ratio <= 0.25)
    )
    is_duplicate = lines["duplicates"] > 0
    return np.select(
        [is_noisy | is_duplicate, is_prose], [BOILERPLATE, CONTENT], UNKNOWN
    )


def fit_line_model(
    docs: DataFrame,
    *,
    label: Callable[[LineStats], np.ndarray] = seed_labels,
    max_documents: int = 1000,
    max_lines: int = 32,
    text: str = "text",
) -> TreeCRF:
    """Train the CRF on ``max_lines`` consecutive lines from each of ``max_documents`` documents.

    The lines are concatenated and split into new sequences, so the CRF sees transitions between
    content and boilerplate even if no single document has both. If ``label`` labels no lines, as
    with empty input, the model predicts content for every line.
    """

    def extract_labelled_lines(texts: pa.Array) -> pa.Array:
        lines = compute_line_stats(texts)
        sizes = lines.per_text()
        sample_sizes = np.minimum(sizes, max_lines)
        middle_indices = concat_ranges(
            sizes.cumsum() - (sizes + sample_sizes) // 2, sample_sizes
        )
        labelled = to_struct_array(
            features=matrix_to_list_array(_build_line_features(lines)),
            label=label(lines),
        )
        return to_list_array(labelled.take(middle_indices), sample_sizes)

    chain = map_texts(
        extract_labelled_lines,
        "array<struct<features: array<double>, label: bigint>>",
        text,
    )
    chains = collect_training_sample(
        docs, xxhash64(col(text)), max_documents, chain=chain
    )["chain"]
    features, labels = pc.list_flatten(chains).flatten()
    sizes = np.bincount(np.arange(len(labels)) // max_lines)
    return fit_crf(
        _build_linear_chains(to_padded_matrix(features, _NUM_FEATURES), sizes),
        np.asarray(labels),
    )


def apply_quality_rules(
    docs: DataFrame,
    model: TreeCRF,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_content_share: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add per-document counts, line labels and a ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, as defined by :class:`LineStats`. ``base_failed`` means too few words or too
    many repeated words. ``content_lines`` has a flag for each line that contains a word, and
    ``content_share`` is the fraction of word characters in content lines.

    Rows are evaluated independently, without a shuffle or truncation, so duplicate rows get the
    same result and empty input gives empty output. Null or empty text has all-zero counts and
    fails. Thresholds are inclusive. Existing columns with the same names are replaced.
    """
    count_columns = {
        "n_words": "words",
        "word_chars": "chars",
        "n_symbols": "symbols",
        "n_dup_lines": "duplicates",
        "n_repeat_words": "repeat_words",
    }

    def evaluate_rules(texts: pa.Array) -> pa.Array:
        lines = compute_line_stats(texts)
        totals = {
            name: lines.per_text(lines[stat]) for name, stat in count_columns.items()
        }
        is_content = (
            model.viterbi(
                _build_linear_chains(_build_line_features(lines), lines.per_text())
            )
            == CONTENT
        )
        content_share = safe_divide(
            lines.per_text(lines["chars"] * is_content), totals["word_chars"]
        )
        num_words = totals["n_words"]
        num_repeated = totals["n_repeat_words"]
        failed = (num_words < min_words) | (
            100 * num_repeated > max_repeat_percent * num_words
        )
        return to_struct_array(
            **totals,
            base_failed=failed,
            kept=~failed & (content_share >= min_content_share),
            content_share=content_share,
            content_lines=to_list_array(is_content, lines.per_text()),
        )

    fields = [f"{name} bigint" for name in count_columns]
    fields += ["base_failed boolean", "kept boolean"]
    fields += ["content_share double", "content_lines array<boolean>"]
    return with_struct_fields(docs, map_texts(evaluate_rules, ", ".join(fields), text))


def _build_line_features(lines: LineStats) -> np.ndarray:
    columns = [
        np.ones(len(lines.owner)),
        np.minimum(lines["words"] / 20, 1),
        lines["duplicates"],
    ]
    ratios = [
        np.minimum(2 * safe_divide(lines[name], lines["words"]), 1)
        for name in _PER_WORD_FEATURES
    ]
    ratios += [
        safe_divide(lines[name], lines["chars"]) for name in _PER_CHARACTER_FEATURES
    ]
    # Ratios are noisy on short lines, so give them more weight as the word count grows.
    weights = np.sqrt(np.minimum(lines["words"], 20))
    return np.column_stack([*columns, *(weights * values for values in ratios)])


def _build_linear_chains(features: np.ndarray, sizes: np.ndarray) -> Forest:
    """Link each line to the previous line in its chain; all edges share one transition matrix."""
    position = concat_ranges(0, sizes)
    parent = np.where(position > 0, np.arange(len(position)) - 1, -1)
    return Forest(parent, position, features, (position > 0)[:, None].astype(float))
