"""Classify errors, apply fixes, quarantine unfixable rows and keep an audit trail."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    size,
    struct,
)

from millrace.functions.columns import Names, as_list, col, cols, make_struct
from millrace.operators.frames import explode_records
from millrace.storage import checkpoint

CLEAN = "clean"
FIXED = "fixed"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class TriageRule:
    """An error ``tag``, the affected ``column``, a ``when`` condition and an optional ``fix``."""

    tag: str
    column: str
    when: Column
    fix: Column | None = None


@dataclass(frozen=True)
class Triage:
    """All input ``rows`` with their ``errors``, ``fixes``, ``remaining`` errors and ``status``."""

    rows: DataFrame
    input_columns: Sequence[str]

    def checkpointed(self) -> "Triage":
        """Checkpoint the rows, so each is evaluated once and the outputs reconcile to the input."""
        return replace(self, rows=checkpoint(self.rows))

    def passed(self) -> DataFrame:
        """Return the clean and fixed rows, with the input columns only."""
        return self.rows.filter(F.col("status") != QUARANTINED).select(
            *cols(self.input_columns)
        )

    def quarantined(self) -> DataFrame:
        """Return the rows that could not be fixed, unchanged, with their errors."""
        quarantined_df = self.rows.filter(F.col("status") == QUARANTINED)
        return quarantined_df.select(
            *cols(self.input_columns), array_join("errors", ",").alias("errors")
        )

    def audit(self, keys: Names) -> DataFrame:
        """Return an entry per fixed or quarantined row: errors, fixes, old and new values."""
        target_columns = self.rows.schema["old_values"].dataType.names
        return self.rows.filter(F.col("status") != CLEAN).select(
            *cols(keys),
            *["status", "errors", "fixes", "old_values"],
            struct(*cols(target_columns)).alias("new_values"),
        )

    def changes(self, keys: Names) -> DataFrame:
        """Return each change to a fixed row: the column name and old and new values as strings."""
        change_structs = [
            make_struct(
                column_name=name,
                old_value=F.col("old_values")[name].cast("string"),
                new_value=col(name).cast("string"),
            )
            for name in self.rows.schema["old_values"].dataType.names
        ]
        fixed_df = self.rows.filter(F.col("status") == FIXED)
        formatted_df = fixed_df.withColumn("fixes", array_join("fixes", ","))
        long_df = explode_records(
            formatted_df, change_structs, keep=[*as_list(keys), "fixes"]
        )
        return long_df.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def triage(
    df: DataFrame, rules: Sequence[TriageRule], tidy: Mapping[str, Column] | None = None
) -> Triage:
    """Apply the rules' fixes, then revalidate against all rules.

    A row is ``clean`` if it has no errors, ``fixed`` if none remain, and otherwise ``quarantined``
    with its original values. ``tidy`` maps columns to cleanup expressions, which are applied to
    non-quarantined rows without affecting their status.
    """
    tidy = dict(tidy or {})
    target_columns = list(dict.fromkeys([*(rule.column for rule in rules), *tidy]))
    fixable_rules = [rule for rule in rules if rule.fix is not None]
    errors = array_compact(array(*[F.when(rule.when, rule.tag) for rule in rules]))
    tagged_df = df.withColumns(
        {"errors": errors, "old_values": struct(*cols(target_columns))}
    )
    for rule in fixable_rules:
        fixed_value = F.when(array_contains("errors", rule.tag), rule.fix)
        tagged_df = tagged_df.withColumn(
            rule.column, fixed_value.otherwise(col(rule.column))
        )
    status = (
        F.when(size("errors") == 0, CLEAN)
        .when(size("remaining") > 0, QUARANTINED)
        .otherwise(FIXED)
    )
    is_quarantined = F.col("status") == QUARANTINED
    final_values = {
        name: F.when(is_quarantined, F.col("old_values")[name]).otherwise(
            tidy.get(name, col(name))
        )
        for name in target_columns
    }
    fixable_tags = [rule.tag for rule in fixable_rules]
    fixes = F.filter("errors", lambda tag: tag.isin(fixable_tags) & ~is_quarantined)
    classified_df = tagged_df.withColumn("remaining", errors).withColumn(
        "status", status
    )
    return Triage(
        classified_df.withColumns({**final_values, "fixes": fixes}), df.columns
    )
