"""Scale numeric columns and remove outliers. Statistics are computed once, over finite values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    lit,
    nanvl,
    stddev_samp,
    try_divide,
    when,
)

from millrace.functions.columns import col
from millrace.functions.numbers import finite, is_finite, nan_to_null
from millrace.operators.frames import require_columns, table_statistics
from millrace.operators.quantiles import quantile_values


def scale_column(
    df: DataFrame,
    column: str,
    method: str = "minmax",
    output_column: str | None = None,
    *,
    finite_only: bool = True,
) -> DataFrame:
    """Normalize a column to 0..1 (``minmax``) or standardize it using sample stddev (``zscore``).

    The result replaces the column unless ``output_column`` is given. It is null for a constant
    column and for infinite values. If ``finite_only`` is false, the statistics include infinities.
    """
    require_columns(df, column)
    value = (finite if finite_only else nan_to_null)(col(column).cast("double"))
    if method == "minmax":
        offset = F.min(value)
        scale = F.max(value) - F.min(value)
    elif method == "zscore":
        # Rounding in merged partial aggregates can give a constant column a tiny nonzero stddev.
        offset = avg(value)
        scale = when(F.min(value) < F.max(value), stddev_samp(value))
    else:
        raise ValueError(f"method must be 'minmax' or 'zscore', not {method!r}")
    stats = table_statistics(df, origin=offset, unit=scale)
    scaled = try_divide(value - stats["origin"], stats["unit"])
    return df.withColumn(output_column or column, nanvl(scaled, lit(None)))


def iqr_bounds(
    q1: Column, q3: Column, factor: float | Column = 1.5
) -> tuple[Column, Column]:
    """Return the bounds that lie ``factor`` interquartile ranges outside the quartiles."""
    margin = (q3 - q1) * factor
    return q1 - margin, q3 + margin


def within_fences(df: DataFrame, column: str, factor: float = 1.5) -> DataFrame:
    """Keep rows within the exact IQR bounds, added as ``lower_fence`` and ``upper_fence``."""
    require_columns(df, column)
    finite_df = df.filter(is_finite(column))
    quartiles = quantile_values(finite_df, {"q1": (column, 0.25), "q3": (column, 0.75)})
    q1, q3 = (lit(value).cast("double") for value in quartiles.values())
    lower, upper = iqr_bounds(q1, q3, factor)
    return finite_df.filter(col(column).between(lower, upper)).withColumns(
        {"lower_fence": lower, "upper_fence": upper}
    )


def within_deviations(df: DataFrame, column: str, limit: float = 3.0) -> DataFrame:
    """Keep rows within ``limit`` standard deviations of the mean and add ``z_score``.

    If the variance is zero, no value is an outlier and the score is null.
    """
    scored = scale_column(df.filter(is_finite(column)), column, "zscore", "z_score")
    return scored.filter(coalesce(F.abs("z_score") <= limit, lit(True)))


def remove_outliers(
    df: DataFrame, column: str, method: str = "iqr", threshold: float = 1.5
) -> DataFrame:
    """Drop ``iqr`` or ``zscore`` outliers and rows without a finite value, keeping the schema."""
    methods = {"iqr": within_fences, "zscore": within_deviations}
    if method not in methods:
        raise ValueError(f"method must be 'iqr' or 'zscore', not {method!r}")
    return methods[method](df, column, threshold).select(*map(col, df.columns))
