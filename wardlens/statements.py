"""Reference SQL for each query, in the DuckDB dialect.

A ``.sql`` file next to each query's code defines its expected result, favoring clarity over
scalability. Tests compare every query against its reference SQL. A file can declare dependencies
on other files in a ``-- uses:`` line and then query them as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statements() -> dict[str, str]:
    """Return all SQL statements keyed by file stem, with dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                x for dep in direct_deps for x in (*resolve_dependencies(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}
