"""Extract several sources so that one failure does not stop the others."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.frames import create_small_df
from millrace.session import run_concurrently
from millrace.storage import checkpoint, get_shared_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractionResult:
    """A source's checkpointed ``rows`` and record count, or its ``error`` if extraction failed."""

    source: str
    rows: DataFrame | None = None
    records: int = 0
    error: str | None = None

    @property
    def status(self) -> str:
        """Return ``error`` on failure, ``no_data`` for an empty source, otherwise ``success``."""
        if self.rows is None:
            return "error"
        return "success" if self.records else "no_data"


def extract_all(
    spark: SparkSession, sources: Mapping[str, Callable[[], DataFrame]]
) -> list[ExtractionResult]:
    """Extract the sources concurrently and return a result for each.

    DataFrames are evaluated lazily, so each source is checkpointed to surface any errors before
    it is reported as successful.
    """
    get_shared_dir(spark)
    return run_concurrently(
        spark, *[partial(_try_extract, name, read) for name, read in sources.items()]
    )


def summarize_extractions(
    spark: SparkSession, extractions: list[ExtractionResult]
) -> DataFrame:
    """Return a DataFrame with each source's record count, status and error."""
    rows = [(e.source, e.records, e.status, e.error) for e in extractions]
    return create_small_df(
        spark, rows, "source string, records bigint, status string, error string"
    )


def _try_extract(name: str, read: Callable[[], DataFrame]) -> ExtractionResult:
    try:
        df = checkpoint(read())
        return ExtractionResult(name, df, df.count())
    except Exception as error:
        log.warning("source %s failed and adds no rows", name, exc_info=True)
        summary = " ".join(str(error).splitlines()[:2])
        return ExtractionResult(name, error=f"{type(error).__name__}: {summary}")
