"""Reference queries in plain DuckDB SQL, which the tests compare with the Spark jobs.

Each ``sql`` folder holds one file per query, written for clarity rather than scale. A query can
reference other queries by name; this module prepends those dependencies as CTEs.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Return the contents of every SQL file, keyed by query name."""
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def build_standalone_query(name: str, given: Mapping[str, str] | None = None) -> str:
    """Build the named query as a single statement over the raw tables."""
    return prepend_ctes(definitions()[name], given)


def prepend_ctes(statement: str, given: Mapping[str, str] | None = None) -> str:
    """Prepend the statement's direct and transitive dependencies as CTEs.

    ``given`` adds definitions, overriding any existing definition or raw table of the same name.
    """
    available = {**definitions(), **(given or {})}
    ctes: list[str] = []

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_NAME.findall(sql):
            if name in available and f"{name} AS (" not in sql:
                body = available.pop(name)
                collect_dependencies(body)
                ctes.append(f"{name} AS (\n{body}\n)")

    collect_dependencies(statement)
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )
