"""Reference SQL definitions of the jobs, used to verify their results with DuckDB.

Each `<job>.sql` is stored next to the job's code and reads the input tables as views with the same names.
A `-- uses: a, b` directive inlines `a.sql` and `b.sql` as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_definition(name: str) -> bool:
    return name in _load_sql_files()


def get_sql_definition(name: str) -> str:
    """Return a self-contained query that computes the result of the job `name`."""
    return inline_dependencies(_load_sql_files()[name])


def inline_dependencies(query: str) -> str:
    """Return the query with its direct and transitive dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql_files()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(query))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(query: str) -> list[str]:
    direct_deps = [
        name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
    ]
