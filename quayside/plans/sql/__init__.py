"""Reference DuckDB queries for the plans, written for clarity rather than scale.

The tests compare each plan with the SQL file of the same name. The queries share the CTEs in
``terms`` and expect the export's tables to be registered as views with the same names.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    sql_files = (entry for entry in folder.iterdir() if entry.name.endswith(".sql"))
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def _resolve_cte_dependencies(sql: str, ctes: dict[str, str]) -> dict[str, str]:
    """Return the CTEs that ``sql`` references, directly or transitively, in dependency order."""
    resolved: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in ctes:
            resolved |= _resolve_cte_dependencies(ctes[name], ctes) | {name: ctes[name]}
    return resolved


def prepend_ctes(query: str) -> str:
    """Build a complete statement by prepending the CTEs that ``query`` depends on."""
    ctes = _resolve_cte_dependencies(
        query, _read_sql_files(files(__name__) / "terms")
    ) | {"result": query}
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM result"


def load_statements() -> dict[str, str]:
    """Load the complete SQL statement for each plan that has one, keyed by plan name."""
    return {
        name: prepend_ctes(query)
        for name, query in sorted(_read_sql_files(files(__name__)).items())
    }
