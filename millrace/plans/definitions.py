"""Reference DuckDB SQL queries that define each job's expected output.

Each query is named after its job and stored in the ``sql`` directory next to it. Queries favour
readability over performance, and the tests compare job output against them. A query may select from
source tables and from other queries, such as the shared ones next to this module.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping of query name to SQL file path."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def get_sql_with_dependencies(name: str) -> str:
    """Return the named query with the queries it depends on prepended as CTEs."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    sources = dict.fromkeys(re.findall(r"\b(?:FROM|JOIN) (\w+)", sql))
    ctes = [
        f"{view} AS (\n{get_sql_with_dependencies(view)})"
        for view in sources
        if view in statement_files()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})\n" if ctes else sql
