"""Reference SQL queries for cross-checking job results in DuckDB.

Each query lives in the ``sql`` folder of the package whose job it checks. The queries are written
for clarity, not for scale, and can reference each other by file name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every query, keyed by name."""
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text("utf-8") for path in paths}


def load_cross_check_sql(name: str) -> str:
    """Return the named query with its dependencies inlined, so it needs only the source tables."""
    return prepend_ctes(statements()[name])


def prepend_ctes(query: str) -> str:
    """Prepend a query's transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in statements() and name not in ctes:
                collect_dependencies(statements()[name])
                ctes[name] = statements()[name]

    collect_dependencies(query)
    ctes["result"] = query
    cte_definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM result"
