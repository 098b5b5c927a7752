"""Reference DuckDB SQL for validating each job's output with its default arguments.

The statements are stored in the `sql` directories next to the plans. They favour readability over
scalability, and declare their dependencies on other statements in a `-- uses: ...` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def statement_names() -> list[str]:
    return list(_SQL_FILES)


def plain_sql(name: str) -> str:
    """Build a single query, with its dependencies as CTEs, over views named after the tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return a statement and its transitive dependencies by name, in dependency order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for dependency in " ".join(
        re.findall(r"^-- uses: (.*)", sql, re.MULTILINE)
    ).split():
        statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}
