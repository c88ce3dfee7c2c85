"""Read relational tables over JDBC in parallel, with predicate pushdown and column pruning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.columns import cols
from millrace.operators.filters import filter_sql
from millrace.operators.ordering import Order, sort_limit


@dataclass(frozen=True)
class DatabaseTable:
    """A database table, or a parenthesised subquery with an alias.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``. If ``split_by`` names
    an integer or date column, the read is partitioned across up to ``connections`` tasks.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_by: str | None = None
    connections: int = 16
    fetch_rows: int = 10_000

    def jdbc_options(self) -> dict[str, Any]:
        """Return the options for Spark's JDBC source."""
        return {
            "url": self.url,
            "dbtable": self.table,
            "fetchsize": self.fetch_rows,
            "preferTimestampNTZ": True,
            **self.options,
        }


def read_database(spark: SparkSession, source: DatabaseTable) -> DataFrame:
    """Return the table as a lazy scan; Spark pushes down later filters and projections.

    A partitioned read returns each row exactly once: the first and last ranges are open-ended,
    and one partition includes the nulls.
    """
    options = source.jdbc_options()
    if source.split_by:
        min_max = f"MIN({source.split_by}) AS least_value, MAX({source.split_by}) AS greatest_value"
        bounds_options = {
            **options,
            "dbtable": f"(SELECT {min_max} FROM {source.table}) bounds",
        }
        bounds = spark.read.load(format="jdbc", **bounds_options)
        lower, upper = bounds.select(
            [c.cast("string") for c in cols(bounds.columns)]
        ).first()
        if lower is not None:
            options |= {
                "partitionColumn": source.split_by,
                "lowerBound": lower,
                "upperBound": upper,
                "numPartitions": source.connections,
            }
    return spark.read.load(format="jdbc", **options)


def extract(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    condition: str | None = None,
    parameters: Mapping[str, Any] | None = None,
    order_by: Order = (),
    limit: int | None = None,
) -> DataFrame:
    """Filter by a SQL condition with ``:name`` parameters, then sort, limit and select columns."""
    if condition:
        df = filter_sql(df, condition, parameters)
    df = sort_limit(df, order_by, limit)
    return df.select(*cols(columns)) if columns else df
