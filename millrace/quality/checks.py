"""Schema checks, row-level checks and validation reports.

A row-level check is a named predicate, usually from :mod:`millrace.functions.predicates`. A null
result counts as a failure. All checks in a report are aggregated in a single pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import NumericType

from millrace.functions.columns import Names, all_of, as_list, col, holds, make_struct
from millrace.functions.numbers import safe_divide, total
from millrace.functions.predicates import all_not_null
from millrace.operators.duplicates import find_duplicate_keys
from millrace.operators.frames import (
    explode_records,
    require_columns,
    aggregate_to_rows,
)
from millrace.operators.joins import flag_key_exists, lookup_join
from millrace.operators.ordering import top_rows
from millrace.operators.unions import union_by_name
from millrace.storage import checkpoint

Checks = Mapping[str, Column]

ALL_CHECKS = "all"


class CheckFailedError(RuntimeError):
    """Raised when a table fails a check that must pass for the job to continue."""


@dataclass(frozen=True)
class SchemaCheckResult:
    """Result of schema validation. Errors make the schema invalid; warnings do not."""

    errors: Sequence[str] = ()
    warnings: Sequence[str] = ()

    @property
    def is_valid(self) -> bool:
        """Whether there are no errors."""
        return not self.errors

    def require_valid(self) -> None:
        """Raise :class:`CheckFailedError` if there are errors."""
        if self.errors:
            raise CheckFailedError("; ".join(self.errors))


def check_schema(
    df: DataFrame,
    required: Sequence[str],
    expected_types: Mapping[str, str] | None = None,
    numeric: Sequence[str] = (),
) -> SchemaCheckResult:
    """Report ``required`` and ``numeric`` violations as errors; warn on other type mismatches."""
    actual_types = dict(df.dtypes)
    errors = [
        f"column {name} is missing" for name in required if name not in actual_types
    ]
    errors += [
        f"column {name} is {actual_types[name]}, not numeric"
        for name in numeric
        if name in actual_types
        and not isinstance(df.schema[name].dataType, NumericType)
    ]
    warnings = [
        f"column {name} is {actual_types[name]}, not {expected}"
        for name, expected in (expected_types or {}).items()
        if actual_types.get(name, expected) != expected
    ]
    return SchemaCheckResult(errors, warnings)


def flag_unique(
    df: DataFrame, keys: Names, flag_column: str = "is_unique"
) -> DataFrame:
    """Add a flag that is false for every row with a duplicate key; nulls compare as equal."""
    duplicate_keys = find_duplicate_keys(df, keys).withColumnRenamed(
        "copies", flag_column
    )
    flagged = lookup_join(df, duplicate_keys, keys, match_nulls=True, hot_in=df)
    return flagged.withColumn(flag_column, col(flag_column).isNull())


def flag_known_keys(df: DataFrame, **parents: DataFrame) -> DataFrame:
    """Add a flag per parent, named after its keyword, for whether the row's key exists in it.

    Each parent must contain only the join key columns, named as in ``df``. Matching is null-safe.
    """
    flagged = df
    for name, parent in parents.items():
        flagged = flag_key_exists(
            flagged, parent, parent.columns, name, match_nulls=True, hot_in=df
        )
    return flagged


def require_unique(df: DataFrame, keys: Names) -> None:
    """Raise :class:`CheckFailedError` on duplicate keys, ignoring keys that contain a null."""
    duplicate_count = find_duplicate_keys(df.filter(all_not_null(keys)), keys).count()
    if duplicate_count:
        raise CheckFailedError(
            f"{duplicate_count} values of {as_list(keys)} occur more than once"
        )


def with_checks(
    df: DataFrame, checks: Checks, result_column: str = "is_valid"
) -> DataFrame:
    """Add one flag per check, and a ``result_column`` that is true where all checks pass."""
    flags = {name: holds(check) for name, check in checks.items()}
    return df.withColumns({**flags, result_column: all_of(flags.values())})


def split_valid(df: DataFrame, checks: Checks) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames, adding ``failed_checks`` to invalid rows."""
    is_valid = all_of(map(holds, checks.values()))
    failed_checks = array_compact(
        array(*[when(~holds(c), name) for name, c in checks.items()])
    )
    return df.filter(is_valid), df.filter(~is_valid).withColumn(
        "failed_checks", failed_checks
    )


def find_invalid_values(df: DataFrame, column: str, check: Column) -> DataFrame:
    """Return a column's distinct values in rows that fail a check, with their ``row_count``."""
    return (
        df.filter(~holds(check)).groupBy(col(column)).agg(count("*").alias("row_count"))
    )


def validation_report(df: DataFrame, checks: Checks) -> DataFrame:
    """Count valid and invalid rows per ``check_name``, and for ``all`` checks combined."""
    return aggregate_to_rows(df, _check_aggregates(checks))


@dataclass(frozen=True)
class ValidationLayer:
    """A group of checks and the weight of their combined pass rate in the overall score."""

    weight: float
    checks: Checks


def layered_report(
    df: DataFrame,
    schema_result: SchemaCheckResult,
    schema_weight: float,
    layers: Mapping[str, ValidationLayer],
    pass_threshold: float,
) -> DataFrame:
    """Report each layer's checks, with an ``overall_score`` and a ``verdict`` on every row.

    The verdict is PASSED if the schema is valid and every layer's combined pass rate exceeds
    ``pass_threshold``.
    """
    aggregates = [
        agg
        for name, layer in layers.items()
        for agg in _check_aggregates(layer.checks, layer=name)
    ]
    score = lit(schema_weight if schema_result.is_valid else 0.0)
    passed = lit(schema_result.is_valid)
    for layer in layers.values():
        pass_rate = safe_divide(count_if(all_of(layer.checks.values())), count("*"))
        score += layer.weight * pass_rate
        passed &= pass_rate > pass_threshold
    return df.agg(
        array(*aggregates).alias("checks"),
        score.alias("overall_score"),
        when(passed, "PASSED").otherwise("FAILED").alias("verdict"),
    ).select(inline("checks"), "overall_score", "verdict")


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every value in a child column exists in a parent column."""

    child: DataFrame
    column: str
    parent: DataFrame
    parent_column: str


def foreign_key_report(
    foreign_keys: Mapping[str, ForeignKey], max_examples: int = 10
) -> DataFrame:
    """Count valid and orphan rows for each foreign key and list its smallest orphan values.

    Rows are pre-aggregated by value before the shuffle, so a hot key shuffles one row per task.
    """
    key_dfs = []
    for name, key in foreign_keys.items():
        require_columns(key.child, key.column)
        require_columns(key.parent, key.parent_column)
        child_record = make_struct(
            child_column=name, value=col(key.column), rows=1, known=False
        )
        parent_record = make_struct(
            child_column=name, value=col(key.parent_column), rows=0, known=True
        )
        # A placeholder row keeps the foreign key in the report when both tables are empty.
        placeholder = make_struct(child_column=name, value=None, rows=0, known=False)
        key_dfs += [
            explode_records(key.child, [child_record]),
            explode_records(key.parent, [parent_record]),
            explode_records(
                key.child.sparkSession.range(1, numPartitions=1), [placeholder]
            ),
        ]
    row_count = F.sum("rows").alias("rows")
    in_parent = bool_or("known").alias("known")
    value_counts = (
        union_by_name(key_dfs)
        .groupBy("child_column", "value")
        .agg(row_count, in_parent)
    )
    # Collapse matched values into a count so the checkpoint shared by both summaries stays small.
    orphan_value = when(~F.col("known"), F.col("value")).alias("value")
    value_counts = checkpoint(
        value_counts.groupBy("child_column", "known", orphan_value).agg(row_count)
    )
    is_orphan = isnotnull("value")
    totals = value_counts.groupBy("child_column").agg(
        F.sum("rows").alias("total_rows"),
        total(when(F.col("known"), F.col("rows"))).alias("valid_rows"),
        total(when(~F.col("known"), F.col("rows"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )
    orphan_examples = (
        top_rows(value_counts.filter(is_orphan), "value", max_examples, "child_column")
        .groupBy("child_column")
        .agg(sort_array(collect_list("value")).alias("first_orphans"))
    )
    report = totals.join(orphan_examples, "child_column", "left")
    return report.withColumn("first_orphans", coalesce("first_orphans", array()))


def _check_aggregates(checks: Checks, **labels: str) -> list[Column]:
    row_count = count("*")
    return [
        make_struct(
            **labels,
            check_name=name,
            valid_rows=count_if(check),
            invalid_rows=row_count - count_if(check),
            pass_rate=safe_divide(count_if(check), row_count),
        )
        for name, check in {**checks, ALL_CHECKS: all_of(checks.values())}.items()
    ]
