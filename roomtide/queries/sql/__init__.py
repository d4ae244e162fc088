"""Reference implementations of the queries in DuckDB SQL.

Each file defines one query at the row level, without the performance optimizations of the Spark
version. A file may reference the source tables and other files by name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def load_sql_statements() -> dict[str, str]:
    """Load the contents of every SQL file, keyed by query name."""
    sql_files = (
        path for path in files(__name__).iterdir() if path.name.endswith(".sql")
    )
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8").strip()
        for path in sql_files
    }


def build_standalone_sql(name: str) -> str:
    """Build a standalone statement for a query, with its dependencies as common table expressions."""
    statements = load_sql_statements()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"(?:FROM|JOIN) (\w+)", statements[current]))
            & set(statements)
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte_name} AS (\n{statements[cte_name]}\n)"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
