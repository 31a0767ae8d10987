"""Reference implementations of the jobs in plain SQL for DuckDB.

Each `NAME.sql` is stored next to the job of the same name. The statements are written for clarity,
share no code with the jobs and are never run by them; the tests compare their results. A statement
can reference raw tables and other statements by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name."""
    sql_files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in sql_files}


def build_standalone_query(sql: str) -> str:
    """Prepend the query's transitive dependencies as CTEs, so it only requires base tables."""
    dependencies = {}
    pending = _find_dependencies(sql)
    while pending:
        name = pending.pop()
        dependencies[name] = _find_dependencies(statements()[name])
        pending += [
            dependency
            for dependency in dependencies[name]
            if dependency not in dependencies
        ]
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = [f"{name} AS (\n{statements()[name]})" for name in cte_order]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def build_job_query(job_name: str) -> str:
    """Build the standalone reference query for a job run with its default parameters."""
    return build_standalone_query(statements()[job_name])


def _find_dependencies(sql: str) -> list[str]:
    return [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)
        if name in statements()
    ]
