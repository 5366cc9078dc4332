"""Load the DuckDB statements in the ``sql`` directories, an independent reference implementation of each query."""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    package_dir = Path(__file__).parent.parent
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in sorted(package_dir.rglob("*.sql"))
    }


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> dict[str, str]:
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            if name not in dependencies:
                _collect_dependencies(_load_sql_files()[name], dependencies)
                dependencies[name] = _load_sql_files()[name]
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Prepend the statements named in ``-- uses:`` lines, and their own dependencies, as common table expressions."""
    ctes = [
        f"{name} AS (\n{body}\n)"
        for name, body in _collect_dependencies(sql, {}).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def get_statement(name: str) -> str:
    """Return the statement in ``<name>.sql`` with dependencies inlined, ready to run against views of the raw tables."""
    return inline_dependencies(_load_sql_files()[name])


def list_statement_names() -> list[str]:
    return list(_load_sql_files())
