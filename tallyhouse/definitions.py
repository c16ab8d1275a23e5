"""Reference definitions of job outputs in plain DuckDB SQL.

Each package keeps these statements in its ``sql`` directory. They favor readability over performance, and the
tests validate the Spark jobs against them. A ``-- uses: a, b`` line declares dependencies on other statements,
which can then be queried as tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by file name without the extension."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def get_definition_sql(name: str) -> str:
    """Build a self-contained query over the source tables, with the statement's dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        uses_match = re.search(r"^-- uses: (.+)$", statements()[current], re.MULTILINE)
        dependencies[current] = uses_match[1].split(", ") if uses_match else []
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte} AS MATERIALIZED (\n{statements()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
