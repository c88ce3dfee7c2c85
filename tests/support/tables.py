"""Helpers for creating, reading and comparing small test DataFrames."""

import math
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.operators.frames import create_small_df
from millrace.plans.tables import SCHEMAS
from millrace.session import run_concurrently
from millrace.sinks.store import LoadStore


def table(schema: str, *rows) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return create_small_df(SparkSession.active(), tuples, schema)


def make_partitioned_df(schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame with its rows distributed across several partitions."""
    return table(schema, *rows).repartition(5)


def apply_column_function(
    function: Callable[[str], Column], data_type: str, values: Iterable
) -> list:
    """Apply a column function to the given values and return the results as a list."""
    df = table(f"x {data_type}", *[(value,) for value in values])
    return df.select(function("x")).toArrow().column(0).to_pylist()


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as sorted tuples with nulls first."""
    return _sort_rows(_to_tuples((df.select(*columns) if columns else df).toArrow()))


def values(df: DataFrame, column) -> list:
    """Return the sorted values of one column."""
    return [value for (value,) in rows(df, column)]


def read_source_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a source table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def count_rows_per_load(store: LoadStore, table_name: str) -> list[int]:
    """Count the rows each load wrote to a table, using Parquet metadata instead of Spark."""
    load_dirs = [Path(load.folder(table_name)) for load in store.loads()]
    files_per_load = [load_dir.rglob("*.parquet") for load_dir in load_dirs]
    return [
        sum(pq.read_metadata(file).num_rows for file in files)
        for files in files_per_load
    ]


def run_in_duckdb(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the source tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that a DataFrame has the expected rows in any order, with a tolerance for floats."""
    actual, expected = rows(df), _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert _values_match(row, expected_row), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame's schema and rows match the result of a DuckDB query."""
    expected = run_in_duckdb(query, data_dir)
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(df, _to_tuples(expected))


def check_in_parallel(check: Callable[[str], None], data_dirs: Iterable[str]) -> None:
    """Run a check against several data directories concurrently."""

    def run_check(data_dir: str) -> None:
        try:
            check(data_dir)
        except Exception as error:
            error.add_note(f"with the tables in {data_dir}")
            raise

    run_concurrently(
        SparkSession.active(), *[partial(run_check, path) for path in data_dirs]
    )


def _to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def _sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        if value is None:
            return (0,)
        if isinstance(value, (list, tuple, dict)):
            return (
                1,
                list(
                    map(sort_key, value.values() if isinstance(value, dict) else value)
                ),
            )
        return (2,) if value != value else (1, value)

    return sorted(map(tuple, tuples), key=sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, (int, float)):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_values_match, one, other))
    return one == other
