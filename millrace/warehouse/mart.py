"""A data mart with one row per day, whose columns are maintained by multiple jobs."""

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.columns import any_of, cols, literal
from millrace.operators.filters import filter_time_range
from millrace.operators.frames import create_empty_df, other_columns
from millrace.operators.merge import upsert
from millrace.sinks.store import Load, LoadStore

DATE_COLUMN = "analytics_date"
AUDIT_COLUMNS = ("created_at", "updated_at")


class DailyMart:
    """Measures by ``analytics_date``. The daily grain keeps it small, so each load rewrites it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = LoadStore(spark, path)

    def upsert(self, updates: DataFrame, days: DataFrame | None = None) -> Load:
        """Upsert the measures in ``updates`` by date, leaving other dates and columns unchanged.

        ``days`` optionally lists all dates the measures were computed for. A listed date missing
        from ``updates`` has those measures set to null, and its row is deleted once the measures
        of all jobs are null. An updated row keeps its ``created_at`` and gets a new ``updated_at``.
        """
        measures = other_columns(updates, DATE_COLUMN)
        if days is not None:
            updates = days.select(DATE_COLUMN).join(updates, DATE_COLUMN, "full")
        now = literal(dt.datetime.now(dt.UTC).replace(tzinfo=None))
        batch = updates.withColumns(dict.fromkeys(AUDIT_COLUMNS, now))
        with self.store.new_load() as load:
            stored = (
                self.read()
                if load.number
                else create_empty_df(self.store.spark, batch.schema)
            )
            merged = upsert(stored, batch, DATE_COLUMN, [*measures, "updated_at"])
            load.write(
                "days",
                _drop_rows_without_measures(
                    merged, other_columns(merged, DATE_COLUMN, *AUDIT_COLUMNS)
                ),
            )
        return load

    def restate(
        self,
        measure_dfs: Sequence[DataFrame],
        first_day: dt.date | None = None,
        last_day: dt.date | None = None,
    ) -> Load:
        """Upsert several DataFrames in one load, fully replacing their measures in a date range."""
        updates = reduce(
            lambda left, right: left.join(right, DATE_COLUMN, "full"), measure_dfs
        )
        stored = (
            filter_time_range(self.read(), DATE_COLUMN, first_day, last_day)
            if self.store.loads()
            else None
        )
        return self.upsert(updates, stored)

    def read(self, measures: Sequence[str] | None = None) -> DataFrame:
        """Return the full mart, or the given measures for dates where any of them is non-null."""
        mart = self.store.read_latest("days")
        if measures is None:
            return mart
        measures = [name for name in measures if name != DATE_COLUMN]
        return _drop_rows_without_measures(mart, measures).select(
            DATE_COLUMN, *cols(measures)
        )


def _drop_rows_without_measures(mart: DataFrame, measures: Sequence[str]) -> DataFrame:
    return mart.filter(any_of(measure.isNotNull() for measure in cols(measures)))
