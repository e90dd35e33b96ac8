"""Load and assemble the brute-force reference queries in the ``.sql`` files next to the jobs.

The queries run on DuckDB, with the input tables as views, and compare every student with every
record. They define the expected results for tests and are not meant to run at scale. A query
declares its dependencies in a ``-- uses: first, second`` line. An entry ``replacement as original``
substitutes one query for another in all subsequent CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def list_query_names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_load_statements())


def build_sql_query(name: str) -> str:
    """Build the SQL for the named query, including all of its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add_cte(ctes, name, name)
    clauses = ",\n".join(
        f"{alias} AS (\n{statement})" for alias, statement in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _add_cte(ctes: dict[str, str], name: str, alias: str) -> None:
    if alias in ctes:
        return
    statement = _load_statements()[name]
    uses_match = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    for entry in uses_match[1].split(", ") if uses_match else ():
        dependency, _, dependency_alias = entry.partition(" as ")
        _add_cte(ctes, dependency, dependency_alias or dependency)
    ctes[alias] = statement
