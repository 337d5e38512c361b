"""DuckDB reference queries for the deterministic jobs.

Each package stores its queries in its ``sql`` folder. They favour clear correctness over speed, and
the tests compare the Spark jobs against them. A query reads a data folder's tables as views and can
declare dependencies on other queries in its first line, e.g. ``-- uses: messages, reports``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"\A-- uses: (.*)\n")


@cache
def _load_statements() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def list_sql_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    match = _USES_PATTERN.match(_load_statements()[name])
    direct_deps = match[1].split(", ") if match else []
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def load_sql(name: str) -> str:
    """Return the named query as self-contained SQL, with its dependencies inlined as CTEs."""
    ctes = (
        f"{cte} AS (\n{_load_statements()[cte]}\n)"
        for cte in (*_resolve_dependencies(name), name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
