"""Mix sources to target weights using only DataFrame operations.

Each source first contributes as many full epochs as fit in its target. The remainder is a weighted
sample without replacement, following Efraimidis and Spirakis, "Weighted random sampling with a
reservoir" (2006): each document gets an exponentially distributed key divided by its quality
weight, and documents are selected in key order until their cumulative size reaches the budget.

To avoid sorting a source in a single task, keys are bucketed into narrow bands. A running total of
band sizes resolves every band of a source except the boundary band, where its budget runs out. Only
that band needs a per-document sort and running total, over as many range partitions as required.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from millrace.functions.columns import ColumnOrName, col, cols
from millrace.llm.rows import hash_to_uniform
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import with_row_number, with_running_total
from millrace.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_QUALITY = 1e-9
_OUTPUT_COLUMNS = ("size", "source_size", "target", "copies")
_BAND_KEYS = ("source", "band")


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text, returning 0 for null."""
    return zeroifnull(regexp_count(col(text), lit(WORD_PATTERN))).cast("bigint")


def plain_text_score(text: ColumnOrName) -> Column:
    """Score a text in (0, 1], penalizing markup: one symbol per 50 bytes halves the score."""
    n_symbols = regexp_count(col(text), lit(SYMBOL_PATTERN))
    return 1 / (1 + 50 * try_divide(n_symbols, octet_length(col(text))))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    quality: ColumnOrName | None = None,
    seed: int = 0,
    bands: int = 256,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size``, ``target`` and ``copies``.

    ``budget`` times the total word count is allocated to sources by ``weights``: either a mapping,
    where unlisted sources have weight 0, or a sequence assigned round-robin to the sorted sources.
    Targets are capped at ``max_epochs`` times the source size. Documents are never split, so a
    source misses its target by at most half a document. ``quality`` defaults to
    :func:`plain_text_score`. For any quality distribution, a band is expected to contain less than
    1 / (2.7 * ``bands``) of its source.

    Every row is returned and counted separately, without truncation, so empty input gives empty
    output. Rows with the same id and text share a sampling key and are selected consecutively; ids
    may be null. A null source is treated as its own source and sorts last. Null texts and texts
    without words get zero copies. A null, NaN or non-positive quality is treated as
    ``MIN_QUALITY``. Existing columns with the output names are replaced.
    """
    quality = plain_text_score(text) if quality is None else col(quality)
    uniform = hash_to_uniform(xxhash64(lit(seed), col(doc_id), col(text)))
    banded = docs.select(
        struct(*cols(docs.drop(*_OUTPUT_COLUMNS).columns)).alias("row"),
        col(source).alias("source"),
        word_count(text).alias("size"),
        (-log(uniform) / _clamp_quality(quality)).alias("key"),
    ).withColumn("band", floor(log("key") * bands))

    band_totals = materialize(
        banded.groupBy(*_BAND_KEYS).agg(F.sum("size").alias("size"))
    )
    sources = band_totals.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = with_target_sizes(
        _with_source_weights(sources, weights), budget, max_epochs
    )
    # Materialize the quotas so their size is known; if small, a broadcast avoids shuffling texts.
    quotas = materialize(_allocate_band_quotas(band_totals, targets))
    resolved_docs, boundary_docs = (
        lookup_join(
            banded, subset, _BAND_KEYS, "inner", match_nulls=True, hot_in=banded
        )
        for subset in (
            quotas.filter("words_left = 0"),
            materialize(quotas.filter("words_left > 0")),
        )
    )
    mixed = resolved_docs.unionByName(_sample_extra_copies(boundary_docs))
    copies = when(F.col("size") > 0, F.col("copies")).otherwise(0)
    return mixed.withColumn("copies", copies).select("row.*", *_OUTPUT_COLUMNS)


def explode_epochs(mixed: DataFrame) -> DataFrame:
    """Explode :func:`mix_sources` output into one row per copy, with a zero-based ``epoch``."""
    sampled = mixed.filter(F.col("copies") > 0)
    return sampled.withColumn("epoch", explode(sequence(lit(0), F.col("copies") - 1)))


def with_target_sizes(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` column computed from ``source_size`` and ``weight``.

    Allocations above a source's cap are redistributed by weight until no target exceeds its cap.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = (size * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    numbered = with_row_number(sources, asc_nulls_last("source"))
    weight_index = (F.col("position") - 1) % len(weights)
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    )


def _allocate_band_quotas(band_totals: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each band's base ``copies`` per document and the ``words_left`` to sample."""
    band_window = Window.partitionBy("source").orderBy("band")
    preceding_bands = band_window.rowsBetween(Window.unboundedPreceding, -1)
    band_offsets = band_totals.withColumn(
        "before", zeroifnull(F.sum("size").over(preceding_bands))
    )
    source_size = F.col("source_size")
    target = F.col("target")
    epochs = zeroifnull(floor(try_divide(target, source_size))).cast("int")
    words_left = target - epochs * source_size - F.col("before")
    fits_budget = words_left >= F.col("size")
    return lookup_join(
        band_offsets, targets, "source", "inner", match_nulls=True
    ).select(
        *_BAND_KEYS,
        source_size,
        target,
        (epochs + fits_budget.cast("int")).alias("copies"),
        when(~fits_budget & (words_left > 0), words_left)
        .otherwise(0.0)
        .alias("words_left"),
    )


def _sample_extra_copies(boundary_docs: DataFrame) -> DataFrame:
    """Add one copy per document, in sampling key order, until ``words_left`` is exhausted."""
    # The tiebreaker lets duplicate rows span range partitions; materializing keeps it stable.
    numbered = materialize(
        boundary_docs.withColumn("tie", monotonically_increasing_id())
    )
    sort_keys = ["key", "size", xxhash64(F.col("row").cast("string")), "tie"]
    running_totals = with_running_total(numbered, "size", sort_keys, "source")
    is_sampled = F.col("below") + F.col("size") / 2 < F.col("words_left")
    result = running_totals.withColumn(
        "copies", F.col("copies") + is_sampled.cast("int")
    )
    return result.select(boundary_docs.columns)


def _clamp_quality(quality: Column) -> Column:
    positive = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY))
    return least(positive, lit(1 / MIN_QUALITY))
