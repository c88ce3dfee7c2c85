"""Build slowly changing dimension (SCD) Type 2 versions at daily grain from entity states.

States are first deduplicated to one per key and day. This limits every later window partition to
one row per day, regardless of how many states a key has.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    date_sub,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StringType

from millrace.functions.columns import col, holds, literal
from millrace.functions.dates import to_calendar_date
from millrace.functions.numbers import total
from millrace.functions.predicates import all_not_null
from millrace.operators.duplicates import get_latest_records
from millrace.operators.frames import require_columns

# Sentinel expiration date for current versions.
OPEN_END_DATE = dt.date(9999, 12, 31)
ACTIONS = ("inserted", "updated", "unchanged")


@dataclass(frozen=True)
class VersioningSpec:
    """SCD Type 2 configuration for one entity type.

    ``time`` determines a state's date, and the highest ``order_by`` value marks the latest state
    on that date. Only a change in a ``tracked`` column creates a new version.
    """

    key: str
    surrogate_key: str
    tracked: Sequence[str]
    time: str
    order_by: str


def get_snapshot_at(
    states: DataFrame, spec: VersioningSpec, cutoff: dt.datetime
) -> DataFrame:
    """Return each key's latest values strictly before ``cutoff``."""
    require_columns(states, [spec.key, spec.time, spec.order_by, *spec.tracked])
    prior_states = states.filter(
        col(spec.key).isNotNull() & (col(spec.time) < literal(cutoff))
    )
    return get_latest_records(prior_states, spec.key, spec.order_by).drop(
        spec.time, spec.order_by
    )


def get_latest_daily_states(states: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Return the latest state per key and day, with that day as its ``effective_date``."""
    require_columns(states, [spec.key, spec.time, spec.order_by, *spec.tracked])
    dated_states = states.filter(all_not_null([spec.key, spec.time])).withColumn(
        "effective_date", to_calendar_date(spec.time)
    )
    return get_latest_records(dated_states, [spec.key, "effective_date"], spec.order_by)


def with_change_actions(daily_states: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Add an ``action`` column by comparing each daily state with the key's previous state.

    Nulls and empty strings are treated as equal.
    """
    tracked_values = struct(
        *[
            (
                coalesce(col(name), lit(""))
                if isinstance(daily_states.schema[name].dataType, StringType)
                else col(name)
            )
            for name in spec.tracked
        ]
    )
    previous = lag(tracked_values).over(_history_window(spec.key))
    action = when(previous.isNull(), "inserted").when(
        previous != tracked_values, "updated"
    )
    return daily_states.withColumn("action", action.otherwise("unchanged"))


def build_versions(daily_states: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Convert daily states into versions with contiguous, non-overlapping date ranges."""
    next_start = lead("effective_date").over(_history_window(spec.key))
    return (
        with_change_actions(daily_states, spec)
        .filter(F.col("action") != "unchanged")
        .withColumns(
            {
                "expiration_date": coalesce(
                    date_sub(next_start, 1), lit(OPEN_END_DATE)
                ),
                "is_current": next_start.isNull(),
            }
        )
        .drop("action", spec.time, spec.order_by)
    )


def count_changes(daily_states: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Count the inserted, updated and unchanged keys for each ``batch_date``."""
    return (
        with_change_actions(daily_states, spec)
        .groupBy(F.col("effective_date").alias("batch_date"))
        .agg(*[count_if(F.col("action") == action).alias(action) for action in ACTIONS])
    )


def filter_changed_histories(versions: DataFrame, key: str) -> DataFrame:
    """Keep keys with multiple versions, adding ``version_status`` and ``is_latest_closed``."""
    window = _history_window(key)
    flagged = versions.withColumns(
        {
            "version_status": when(F.col("is_current"), "Current").otherwise(
                "Historical"
            ),
            "is_latest_closed": holds(lead("is_current").over(window)),
            "_is_only": F.col("is_current") & (row_number().over(window) == 1),
        }
    )
    return flagged.filter(~F.col("_is_only")).drop("_is_only")


def build_integrity_report(
    versions: DataFrame, key: str, min_versions: int = 1
) -> DataFrame:
    """Count each key's total, current, inverted (end before start) and overlapping versions.

    ``is_sound`` is true for keys with exactly one current version and no invalid ones. Identical
    ranges are grouped, and overlaps are detected with one sorted window instead of a self-join.
    """
    start = F.col("effective_date")
    end = F.col("expiration_date")
    copies = F.col("copies")
    ranges = versions.groupBy(col(key), start, end).agg(
        count("*").alias("copies"), count_if("is_current").alias("current")
    )
    is_inverted = holds(end < start)
    # Inverted ranges are empty; sort them first so lead() never returns one for a valid range.
    window = Window.partitionBy(col(key)).orderBy(~is_inverted, start, end)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    max_prior_end = F.max(when(~is_inverted, end)).over(preceding_rows)
    has_overlap = (
        (copies > 1) | (max_prior_end >= start) | (lead(start).over(window) <= end)
    )
    report = (
        ranges.withColumn("overlaps", ~is_inverted & has_overlap)
        .groupBy(col(key))
        .agg(
            F.sum(copies).alias("versions"),
            F.sum("current").alias("current_versions"),
            total(when(is_inverted, copies)).alias("backward_versions"),
            total(when(F.col("overlaps"), copies)).alias("overlapping_versions"),
        )
        .filter(F.col("versions") >= min_versions)
    )
    invalid_count = F.col("backward_versions") + F.col("overlapping_versions")
    return report.withColumn(
        "is_sound", (F.col("current_versions") == 1) & (invalid_count == 0)
    )


def _history_window(key: str):
    return Window.partitionBy(col(key)).orderBy("effective_date")
