"""Reference SQL queries that document job outputs and provide expected results for tests.

The ``.sql`` files are stored alongside the jobs. They are written for DuckDB, with the input tables
as views, and favour clarity over speed. Three header fields are supported:

    -- job: build_form_features     the job whose output the query reproduces
    -- uses: race_history           other SQL files that the query references as tables
    -- last season: 2026            overrides the default last season of the history
"""

import re
from functools import cache
from pathlib import Path

from gridform.domain import HISTORY_SEASONS


def build_query(name: str) -> str:
    """Build the complete query for ``<name>.sql``, with its dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    [last_season] = _parse_header_field(name, "last season") or [HISTORY_SEASONS.last]
    return f"WITH RECURSIVE last_season AS (SELECT {last_season}),\n{ctes}\nSELECT * FROM {name}"


def build_queries_by_job() -> dict[str, str]:
    """Build the complete reference query for each job that has one."""
    return {
        job: build_query(name)
        for name in _read_sql_files()
        for job in _parse_header_field(name, "job")
    }


@cache
def _read_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _parse_header_field(name: str, field: str) -> list[str]:
    lines = re.findall(rf"^-- {field}: (.+)$", _read_sql_files()[name], re.MULTILINE)
    return [item for line in lines for item in line.split(", ")]


def _resolve_dependencies(name: str) -> list[str]:
    deps = [
        dep
        for direct_dep in _parse_header_field(name, "uses")
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*deps, name]))
