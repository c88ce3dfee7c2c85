"""Reference DuckDB queries that the tests use to verify the output of some jobs."""

from pathlib import Path


def load_sql(name: str) -> str:
    """Read the named query from the ``sql`` directory."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
