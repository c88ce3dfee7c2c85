"""Exact order statistics: quantiles, trimmed means and quantile scores.

Spark's exact ``percentile`` merges all distinct values of a group into one buffer in one task.
To avoid that, whole-column quantiles first use a sketch to narrow the search to a few values.
Grouped statistics count each value, rank the values with a distributed running total, and derive
the result from the ranks. In both cases, memory use is independent of the row count.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    ceil,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile,
    percentile_approx,
    struct,
    when,
)

from millrace.functions.columns import (
    ColumnOrName,
    Names,
    alias_columns,
    col,
    cols,
    count_true,
    make_struct,
)
from millrace.functions.numbers import nan_to_null
from millrace.operators.frames import explode_records
from millrace.operators.ordering import with_running_total
from millrace.operators.skew import is_broadcastable

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY. A bracket extends three times
# that on each side of its quantile, and is searched in one task only up to MAX_BRACKET_SIZE rows.
SKETCH_ACCURACY = 10_000
MAX_BRACKET_SIZE = 1_000_000
_REACH = 3 / SKETCH_ACCURACY


def rank_distinct_values(
    df: DataFrame, number: ColumnOrName, by: Names = ()
) -> DataFrame:
    """Rank the distinct numeric values in each group, ignoring null and NaN.

    Each row holds a ``value``, its frequency (``copies``), its zero-based starting position in
    sort order (``below``), and the number of values in the group (``total``).
    """
    counts = (
        df.select(*cols(by), _as_double(number).alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy(*cols(by), "value")
        .agg(count("*").alias("copies"))
    )
    return with_running_total(counts, "copies", "value", by)


def quantiles(
    df: DataFrame,
    number: ColumnOrName,
    probabilities: Mapping[str, float],
    by: Names = (),
    method: str = "linear",
) -> DataFrame:
    """Return the named exact quantiles, with one row per group that has non-missing values."""
    ranks = rank_distinct_values(df, number, by)
    return ranks.groupBy(*cols(by)).agg(
        *[
            _quantile_from_ranks(p, method).alias(name)
            for name, p in probabilities.items()
        ]
    )


def quantile_from_counts(
    counts: DataFrame, probability: float, by: Names, name: str
) -> DataFrame:
    """Return each group's exact quantile from a frequency table of ``value`` and ``copies``.

    A table small enough to broadcast fits in one task, so the distributed sort is skipped.
    """
    _validate_quantile_args(probability, "linear")
    if is_broadcastable(counts):
        exact_quantile = percentile("value", float(probability), F.col("copies"))
        return counts.groupBy(*cols(by)).agg(exact_quantile.alias(name))
    ranks = with_running_total(counts, "copies", "value", by)
    return ranks.groupBy(*cols(by)).agg(_quantile_from_ranks(probability).alias(name))


def quantile_values(
    df: DataFrame,
    wanted: Mapping[str, tuple[ColumnOrName, float]],
    method: str = "linear",
    max_bracket: int = MAX_BRACKET_SIZE,
) -> dict[str, float | None]:
    """Compute the exact quantile for each (column, probability) pair, or None if it has no values.

    The first scan brackets each quantile. The second replaces values outside the bracket with -inf
    or inf, which preserves the quantile and leaves few distinct values to rank. Input rows are not
    shuffled.
    """
    if not wanted:
        return {}
    value_columns = {
        f"x{index}": _as_double(x) for index, (x, _) in enumerate(wanted.values())
    }
    probabilities = dict(
        zip(value_columns, [probability for _, probability in wanted.values()])
    )
    for probability in probabilities.values():
        _validate_quantile_args(probability, method)
    values_df = df.select(*alias_columns(value_columns))
    sketches = values_df.agg(
        *[
            _approx_quantile_bounds(name, p).alias(name)
            for name, p in probabilities.items()
        ]
    )
    brackets = {
        name: _Bracket.of(*stats) for name, stats in sketches.first().asDict().items()
    }
    narrowed_df = values_df.withColumns(
        {name: brackets[name].narrow(F.col(name)) for name in value_columns}
    )

    def compute_by_rank(source_df: DataFrame, name: str) -> DataFrame:
        return quantiles(source_df, name, {name: probabilities[name]}, method=method)

    def build_quantile_expr(name: str) -> Column:
        row_count = brackets[name].rows
        probability = probabilities[name]
        if row_count * 3 * _REACH > max_bracket:
            return compute_by_rank(narrowed_df, name).scalar()
        if method == "linear" or not row_count:
            return percentile(name, probability)
        rank_midpoint = (math.ceil((row_count - 1) * probability) + 0.5) / row_count
        return expr(
            f"percentile_disc({rank_midpoint!r}D) WITHIN GROUP (ORDER BY {name})"
        )

    def verify_or_recompute(name: str, value: float | None) -> float | None:
        in_bracket = value is None or brackets[name].low <= value <= brackets[name].high
        return value if in_bracket else compute_by_rank(values_df, name).first()[0]

    _, *candidates = narrowed_df.agg(
        count("*"), *map(build_quantile_expr, value_columns)
    ).first()
    return dict(
        zip(wanted, map(verify_or_recompute, value_columns, candidates), strict=True)
    )


def median_value(df: DataFrame, number: ColumnOrName) -> Column:
    """Compute a column's exact, interpolated median and return it as a literal."""
    return lit(quantile_values(df, {"median": (number, 0.5)})["median"]).cast("double")


def trimmed_mean(
    df: DataFrame,
    number: ColumnOrName,
    percent: int,
    by: Names = (),
    name: str = "trimmed_mean",
) -> DataFrame:
    """Average each group after trimming ``percent`` of its values, rounded down, from each tail."""
    if not 0 <= percent < 50:
        raise ValueError("trim less than 50 percent at each end")
    below, total = F.col("below"), F.col("total")
    trim_count = call_function("div", total * percent, lit(100))
    retained_count = least(below + F.col("copies"), total - trim_count) - greatest(
        below, trim_count
    )
    trimmed = (
        rank_distinct_values(df, number, by)
        .withColumn("kept", retained_count)
        .filter(F.col("kept") > 0)
    )
    return trimmed.groupBy(*cols(by)).agg(
        (F.sum(F.col("value") * F.col("kept")) / F.sum("kept")).alias(name)
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Score each measure by quantile, from 1 (lowest) to ``levels``; ties share a score.

    A score is ``1 + floor(levels * w / n)`` where ``w`` of the ``n`` rows have a lower value. Only
    each level's minimum value is collected to the driver, so the input rows are never shuffled.
    """
    unpivoted = explode_records(
        df,
        [
            make_struct(measure=name, number=value.cast("double"))
            for name, value in measures.items()
        ],
    )
    thresholds = [
        F.min(when(F.col("below") * levels >= F.col("total") * level, F.col("value")))
        for level in range(1, levels)
    ]
    ranks = rank_distinct_values(unpivoted, "number", "measure")
    cutoffs = dict(
        ranks.groupBy("measure").agg(array_compact(array(*thresholds))).collect()
    )

    def score_measure(name: str) -> Column:
        value = _as_double(measures[name])
        cutoffs_met = count_true(value >= cutoff for cutoff in cutoffs.get(name, []))
        return when(value.isNotNull(), 1 + cutoffs_met)

    return df.withColumns({name: score_measure(name) for name in measures})


def _quantile_from_ranks(probability: float, method: str = "linear") -> Column:
    """Aggregate :func:`rank_distinct_values` output to the value at ``probability * (total - 1)``.

    Between two positions, ``linear`` interpolates and ``higher`` takes the upper value.
    """
    _validate_quantile_args(probability, method)

    def get_value_at(index: Column) -> Column:
        covers_index = (F.col("below") <= index) & (
            index < F.col("below") + F.col("copies")
        )
        return F.max(when(covers_index, F.col("value")))

    position = (F.col("total") - 1) * float(probability)
    low = get_value_at(floor(position))
    high = get_value_at(ceil(position))
    if method == "higher":
        return high
    fraction = F.max(position - floor(position))
    return when(low == high, low).otherwise(low * (1 - fraction) + high * fraction)


def _validate_quantile_args(probability: float, method: str) -> None:
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies from 0 to 1, unlike {probability}")
    if method not in ("linear", "higher"):
        raise ValueError(f"method must be 'linear' or 'higher', not {method!r}")


def _as_double(number: ColumnOrName) -> Column:
    return nan_to_null(col(number).cast("double"))


def _approx_quantile_bounds(number: str, probability: float) -> Column:
    probability_bounds = [
        max(probability - _REACH, 0.0),
        min(probability + _REACH, 1.0),
    ]
    return struct(
        count(number), percentile_approx(number, probability_bounds, SKETCH_ACCURACY)
    )


class _Bracket(NamedTuple):
    rows: int
    low: float = -math.inf
    high: float = math.inf

    @classmethod
    def of(cls, rows: int, bounds: list[float] | None) -> "_Bracket":
        # With few rows, the bounds might exclude the adjacent value needed for interpolation.
        return cls(rows, *bounds) if rows > SKETCH_ACCURACY else cls(rows)

    def narrow(self, number: Column) -> Column:
        sentinel = when(number < self.low, -math.inf).when(number > self.high, math.inf)
        return sentinel.otherwise(number)
