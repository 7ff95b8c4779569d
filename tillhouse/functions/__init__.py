"""SQL expression builders based on Spark built-in functions.

The helpers take and return Spark SQL expression strings, so an expression of any size reaches the
JVM in one call. String literals must be escaped with :func:`sql_literals`.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Escape $ because Spark applies ${name} variable substitution even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def sql_literals(values: Iterable[str]) -> str:
    """Format arbitrary strings as a comma-separated list of escaped SQL literals."""
    return ", ".join(f"'{value.translate(_ESCAPES)}'" for value in values)


def first_matching_label(
    conditions: Mapping[str, str], default: str | None = None
) -> str:
    """Build a CASE expression that returns the first label whose condition is true."""
    cases = (
        f"WHEN {condition} THEN {sql_literals([label])}"
        for label, condition in conditions.items()
    )
    return f"CASE {' '.join(cases)} ELSE {sql_literals([default]) if default else 'NULL'} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Build an array of the labels whose condition is true, in order; empty, not null, if none."""
    entries = (
        f"if({condition}, {sql_literals([label])}, '')"
        for label, condition in conditions.items()
    )
    # Unlike array_compact, array_remove supports whole-stage code generation.
    return f"array_remove(array({', '.join(entries)}), '')"
