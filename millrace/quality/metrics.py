"""Data quality metrics as aggregate expressions, so that many can be computed in one pass.

Rates range from 0 to 1 and are 0 for empty input. Only null counts as missing: an empty string is a
value, and NaN should first be converted with :func:`millrace.operators.frames.nans_to_nulls`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from millrace.functions.columns import (
    ColumnOrName,
    Names,
    alias_columns,
    all_of,
    as_list,
    col,
    cols,
    count_true,
    holds,
    make_struct,
    sum_of,
)
from millrace.functions.numbers import rounded_ratio, safe_divide, total
from millrace.functions.text import matches
from millrace.operators.frames import nans_to_nulls, aggregate_to_rows
from millrace.quality.checks import Checks


def completeness(columns: Names) -> Column:
    """Aggregate: the fraction of non-null values in one or more columns."""
    return safe_divide(
        sum_of(map(count, cols(columns))), count("*") * len(as_list(columns))
    )


def count_nulls(columns: Names) -> Column:
    """Aggregate: the number of null values in one or more columns."""
    return count("*") * len(as_list(columns)) - sum_of(map(count, cols(columns)))


def count_distinct_keys(keys: Names) -> Column:
    """Aggregate: the number of distinct keys, counting null as a value."""
    return count_distinct(struct(*cols(keys)))


def uniqueness(keys: Names) -> Column:
    """Aggregate: the ratio of distinct keys to rows, counting null as a value."""
    return safe_divide(count_distinct_keys(keys), count("*"))


def duplicate_rate(columns: Names) -> Column:
    """Aggregate: the fraction of rows that duplicate an earlier row on the given columns."""
    return safe_divide(count("*") - count_distinct_keys(columns), count("*"))


def validity(check: Column) -> Column:
    """Aggregate: the fraction of rows that pass a check."""
    return safe_divide(count_if(check), count("*"))


def consistency(column: ColumnOrName, pattern: str, whole: bool = False) -> Column:
    """Aggregate: the fraction of rows matching a pattern at the start, or in full if ``whole``."""
    return validity(matches(column, pattern, whole))


def mean_score(scores: Sequence[Column]) -> Column:
    """Return the row-wise mean of the scores."""
    return sum_of(scores) / len(scores)


def weighted_score(
    scores: Mapping[str, Column], weights: Mapping[str, float]
) -> Column:
    """Return the weighted sum of the named scores."""
    return sum_of(scores[name] * weight for name, weight in weights.items())


def grade(score: Column, min_good: float, min_warn: float) -> Column:
    """Grade a score as GOOD, WARN or BAD."""
    return (
        when(score >= min_good, "GOOD").when(score >= min_warn, "WARN").otherwise("BAD")
    )


def row_scores(columns: Sequence[str], checks: Sequence[Column]) -> dict[str, Column]:
    """Score a row from 0 to 100 as the mean of its fill rate and its check pass rate.

    The pass rate is 1 if there are no checks.
    """
    fill_rate = count_true(column.isNotNull() for column in cols(columns)) / len(
        columns
    )
    pass_rate = count_true(checks) / len(checks) if checks else lit(1.0)
    return {
        "filled_share": fill_rate,
        "passed_share": pass_rate,
        "quality_score": (fill_rate + pass_rate) * 50,
    }


def compute_metrics(
    df: DataFrame, metrics: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute aggregates in one pass, as one ``metric_value`` per ``metric`` and ``subject``."""
    metric_structs = [
        make_struct(metric=metric, subject=subject, metric_value=value.cast("double"))
        for metric, subjects in metrics.items()
        for subject, value in subjects.items()
    ]
    return aggregate_to_rows(df, metric_structs)


def quality_report(
    df: DataFrame, dataset: str, checks: Checks | None = None, **metrics: Column
) -> DataFrame:
    """Summarize a table in one row: shape, types, nulls, duplicates and any extra ``metrics``.

    The ``report_score`` is the mean of the completeness, the fraction of non-duplicate rows and,
    if checks are given, the fraction of rows that pass them all.
    """
    columns = df.columns
    scores = [completeness(columns), 1 - duplicate_rate(columns)]
    if checks:
        metrics = {"pass_rate": validity(all_of(checks.values())), **metrics}
        scores.append(metrics["pass_rate"])
    summary = {
        "dataset": lit(dataset),
        "total_records": count("*"),
        "total_columns": lit(len(columns)),
        "column_types": make_struct(**dict(df.dtypes)),
        "missing_values": make_struct(**{name: count_nulls(name) for name in columns}),
        "completeness": make_struct(**{name: completeness(name) for name in columns}),
        "overall_completeness": completeness(columns),
        "duplicate_rows": count("*") - count_distinct_keys(columns),
        "duplicate_share": duplicate_rate(columns),
        "report_score": mean_score(scores),
    }
    return nans_to_nulls(df).agg(*alias_columns({**summary, **metrics}))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return each column's position, type, row count and null count, computed in one pass."""
    column_profiles = [
        make_struct(
            position=position,
            column_name=field.name,
            data_type=field.dataType.simpleString(),
            is_nullable=field.nullable,
            row_count=count("*"),
            null_count=count_nulls(field.name),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return aggregate_to_rows(nans_to_nulls(df), column_profiles)


def quality_by_group(
    df: DataFrame,
    by: Mapping[str, Column],
    checks: Checks,
    dedup_keys: Names | None = None,
) -> DataFrame:
    """Compute validity, duplicate and null counts and rates per group, such as per arrival date.

    Group keys are column expressions; rows with a null key are excluded. ``error_details`` holds
    the failure count per check. If rows that match on certain columns are always duplicates, pass
    those as ``dedup_keys`` to avoid shuffling the other columns.
    """
    pass_flags = {f"_passes_{name}": holds(check) for name, check in checks.items()}
    derived_cols = {
        **by,
        **pass_flags,
        "_gaps": count_true(col(name).isNull() for name in df.columns),
    }
    dedup_cols = {
        f"_cell_{name}": col(name) for name in as_list(dedup_keys) or df.columns
    }
    counts_df = (
        nans_to_nulls(df)
        .filter(all_of(key.isNotNull() for key in by.values()))
        .groupBy(*alias_columns({**derived_cols, **dedup_cols}))
        .agg(count("*").alias("_copies"))
    )

    def count_where(condition: Column) -> Column:
        return total(when(condition, F.col("_copies")))

    row_count = F.sum("_copies")
    valid_count = count_where(all_of(cols(pass_flags)))
    cell_count = row_count * len(df.columns)
    null_count = F.sum(F.col("_copies") * F.col("_gaps"))
    failure_counts = make_struct(
        **{name: count_where(~col(f"_passes_{name}")) for name in checks}
    )
    metrics = {
        "total_records": row_count,
        "valid_records": valid_count,
        "invalid_records": row_count - valid_count,
        "duplicate_records": row_count - count("*"),
        "null_values_count": null_count,
        "completeness_rate": rounded_ratio(cell_count - null_count, cell_count, 5, 4),
        "validity_rate": rounded_ratio(valid_count, row_count, 5, 4),
        "uniqueness_rate": rounded_ratio(count("*"), row_count, 5, 4),
        "error_details": to_json(failure_counts),
    }
    return counts_df.groupBy(*cols(by)).agg(*alias_columns(metrics))
