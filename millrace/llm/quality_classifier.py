"""Score document quality with gradient-boosted trees trained on text statistics.

The statistics are a separate column, so one pass over the texts can serve both training and
scoring. They are computed from the full text alone, and null text is treated as empty.
"""

from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, isnotnull, xxhash64

from millrace.functions.columns import ColumnOrName, col
from millrace.llm.arrays import (
    to_padded_matrix,
    map_texts,
    matrix_to_list_array,
    safe_divide,
)
from millrace.llm.boosting import BoostedTrees, fit_trees
from millrace.llm.line_counts import CHARACTER_CLASSES, compute_line_stats
from millrace.llm.rows import collect_training_sample

# Each statistic is a ratio of two per-document counts: (numerator, denominator).
STATISTICS = (
    ("words", "documents"),
    ("words", "lines"),
    ("duplicates", "lines"),
    ("chars", "words"),
    ("new_words", "words"),
    ("stutters", "words"),
    ("repeat_words", "words"),
    *((char_class, "chars") for char_class in CHARACTER_CLASSES),
)


def text_statistics(text: ColumnOrName = "text") -> Column:
    """Return the ``STATISTICS`` of a text as an array; all are 0 for a text without words."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        lines = compute_line_stats(texts)
        totals = {name: lines.per_text(counts) for name, counts in lines.counts.items()}
        totals |= {"lines": lines.per_text(), "documents": 1}
        ratios = [safe_divide(totals[num], totals[denom]) for num, denom in STATISTICS]
        return matrix_to_list_array(np.column_stack(ratios).astype(np.float32))

    return map_texts(compute_statistics, "array<float>", text)


def fit_quality_model(
    labelled_df: DataFrame,
    statistics: ColumnOrName,
    label: ColumnOrName,
    *,
    max_rows: int = 20_000,
    **options: Any,
) -> BoostedTrees:
    """Train on at most ``max_rows`` distinct rows, passing ``options`` to :func:`fit_trees`.

    Rows with null statistics or a label other than 0 or 1 are ignored. A model trained on no rows
    scores every document 0.5.
    """
    df = labelled_df.select(
        col(statistics).alias("row"), col(label).cast("double").alias("label")
    )
    valid_df = df.filter(F.col("label").isin(0, 1) & isnotnull("row"))
    columns = {name: col(name) for name in valid_df.columns}
    sample = collect_training_sample(valid_df, xxhash64("row"), max_rows, **columns)
    features = to_padded_matrix(sample["row"], len(STATISTICS))
    return fit_trees(features, np.asarray(sample["label"]), **options)


def quality_score(model: BoostedTrees, statistics: ColumnOrName) -> Column:
    """Return the probability of label 1; null statistics are scored like an empty text.

    Rows are scored independently and no other column is read, so duplicate rows get the same score,
    column names cannot collide, and empty input gives empty output. A statistic equal to a split
    threshold takes the lower branch.
    """

    def score(rows: pa.Array) -> pa.Array:
        return pa.array(
            model.predict(to_padded_matrix(rows.fill_null([]), len(STATISTICS)))
        )

    return arrow_udf(score, "double")(col(statistics))
