"""Reference SQL definitions of each job's expected result.

The ``.sql`` files next to the jobs are written for DuckDB and query views named after the tables in
a data directory. They favor simplicity over scalability and share no code with the jobs. The tests
compare each job's output with its reference query.

A file declares its dependencies on other files in a line such as ``-- uses: changes``.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _get_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    return match[1].split(", ") if match else []


def has_definition(name: str) -> bool:
    return name in _load_statements()


def build_definition(name: str) -> str:
    """Build a self-contained query from the named file, with its transitive dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _get_dependencies(current)
        pending += dependencies[current]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
