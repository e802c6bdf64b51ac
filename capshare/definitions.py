"""Reference queries in DuckDB SQL that define each job's expected output from the input tables.

Each definition is a ``.sql`` file next to the job of the same name. The queries favour readability over speed, and the
tests compare each job's output against them. A first line of ``-- uses: a, b`` lists the definitions a query depends on.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def list_definitions() -> list[str]:
    return list(_files())


def build_definition_sql(name: str) -> str:
    """Build a self-contained query for the named definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_USES_PREFIX).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    main_query = ctes.pop(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{main_query})" if ctes else main_query
