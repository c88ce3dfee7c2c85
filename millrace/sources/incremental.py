"""Incrementally extract new rows using a stored high watermark."""

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    count,
    greatest,
    isnull,
    lit,
    when,
)

from millrace.functions.columns import col, literal
from millrace.functions.parsing import parse_timestamp
from millrace.operators.frames import Schema, create_small_df
from millrace.sinks.store import Load, LoadStore
from millrace.sources.contents import FileContents, get_cell
from millrace.storage import exists

log = logging.getLogger(__name__)

_RUNS_SCHEMA = (
    "run_no int, row_count bigint, old_mark timestamp_ntz, new_mark timestamp_ntz"
)


@dataclass(frozen=True)
class ExtractRun:
    """Report for one run: its 1-based number, row count, and old and new watermarks."""

    run_no: int
    row_count: int
    old_mark: dt.datetime | None
    new_mark: dt.datetime | None


class IncrementalExtract:
    """Incremental extract of one source, using the latest extracted timestamp as its watermark.

    A run's rows and new watermark are committed atomically, so restarting an interrupted run
    neither loses nor duplicates rows. The watermark comes from the data, never the system clock.
    """

    def __init__(
        self, spark: SparkSession, folder: str, source_name: str, column: str
    ) -> None:
        self.store = LoadStore(spark, f"{folder}/{source_name}")
        self.column = column

    def run(
        self,
        source: DataFrame | Callable[[Column], DataFrame],
        name: str | None = None,
        lookback: dt.timedelta = dt.timedelta(),
    ) -> ExtractRun | None:
        """Append rows strictly after the watermark, or all if there is none, and advance it.

        ``source`` is a DataFrame, or a function that reads only the rows matching a predicate.
        If a run with this ``name`` has already completed, its report is returned without rerunning.
        ``lookback`` also captures late-arriving rows within that window, at the cost of duplicates.
        """
        if completed_load := self.store.find(name):
            return self._report(completed_load)
        watermark = self.mark()
        is_new = (
            col(self.column) > literal(watermark - lookback) if watermark else lit(True)
        )
        new_df = (
            source.filter(is_new) if isinstance(source, DataFrame) else source(is_new)
        )
        max_time = greatest(
            F.max(col(self.column)).cast("timestamp_ntz"), literal(watermark)
        )
        with self.store.new_load(name) as load:
            rows = new_df.select(lit(load.number + 1).alias("run_no"), "*")
            metrics = load.write("rows", rows, mark=max_time.cast("string"))
            new_watermark = metrics["mark"] and dt.datetime.fromisoformat(
                metrics["mark"]
            )
            run = ExtractRun(load.number + 1, metrics["rows"], watermark, new_watermark)
            load.write(
                "runs", create_small_df(self.store.spark, [astuple(run)], _RUNS_SCHEMA)
            )
        log.info("%s: %s", self.store.root, run)
        return run

    def mark(self) -> dt.datetime | None:
        """Return the stored watermark, or None (forcing a full load) if missing or unreadable."""
        loads = self.store.loads()
        last_run = self._report(loads[-1]) if loads else None
        return last_run.new_mark if last_run else None

    def rows(self, schema: Schema | None = None) -> DataFrame:
        """Return all rows extracted so far, each with the ``run_no`` that loaded it."""
        return self.store.read_all("rows", schema)

    def runs(self) -> DataFrame:
        """Return each run's row count and watermarks, rebuilding lost reports from the data."""
        loads, runs = self.store.loads(), []
        stored_runs = {run.run_no: run for run in self._reports(loads)}
        for load in loads:
            old_watermark = runs[-1].new_mark if runs else None
            runs.append(
                stored_runs.get(load.number + 1) or self._rebuilt(load, old_watermark)
            )
        return create_small_df(self.store.spark, map(astuple, runs), _RUNS_SCHEMA)

    def _report(self, load: Load) -> ExtractRun | None:
        return next(iter(self._reports([load])), None)

    def _reports(self, loads: Sequence[Load]) -> list[ExtractRun]:
        """Read each load's single-row report, skipping missing and unreadable ones."""
        spark = self.store.spark
        folders = [
            load.folder("runs") for load in loads if exists(spark, load.folder("runs"))
        ]
        reader = spark.read.schema(_RUNS_SCHEMA).option("ignoreCorruptFiles", True)
        rows = reader.parquet(*folders).collect() if folders else []
        if len(rows) < len(loads):
            log.warning(
                "cannot read %d marks in %s", len(loads) - len(rows), self.store.root
            )
        return [ExtractRun(*row) for row in rows]

    def _rebuilt(self, load: Load, old_watermark: dt.datetime | None) -> ExtractRun:
        max_time = F.max(col(self.column)).cast("timestamp_ntz")
        row_count, watermark = (
            self.store.read("rows", [load]).agg(count("*"), max_time).first()
        )
        watermarks = filter(None, (old_watermark, watermark))
        return ExtractRun(
            load.number + 1, row_count, old_watermark, max(watermarks, default=None)
        )


def filter_after_watermark(
    contents: FileContents, watermark: dt.datetime | None, time_columns: Sequence[str]
) -> DataFrame:
    """Keep file records strictly after the watermark, adding ``time_column`` and ``row_time``.

    Each file is filtered on the first of ``time_columns`` present in its header. A file with none
    of them cannot be filtered and keeps all its records.
    """
    match = coalesce(
        *[when(array_contains("header", name), name) for name in time_columns]
    )
    records = (
        contents.records()
        .withColumn("time_column", match)
        .withColumn(
            "row_time", parse_timestamp(get_cell(F.col("time_column")), allow_date=True)
        )
    )
    if watermark is None:
        return records
    return records.filter(
        isnull("time_column") | (F.col("row_time") > literal(watermark))
    )
