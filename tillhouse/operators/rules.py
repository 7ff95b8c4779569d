"""Apply declarative, row-level data quality rules.

A rule set maps each code to a SQL predicate that is true when a row violates the rule. A row's
codes are reported in declaration order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.functions import (
    all_matching_labels,
    first_matching_label,
    aliased_columns,
)
from tillhouse.operators.frames import with_expressions

Rules = Mapping[str, str]

REASON_CODES = "_quality_reason_codes"
FLAG_CODES = "_quality_flag_codes"
STATUS = "_quality_status"
ACCEPTED = "ACCEPTED"
QUARANTINED = "QUARANTINED"


def exclude_rules(rules: Rules, *codes: str) -> Rules:
    """Return the rule set without the given codes."""
    return {code: predicate for code, predicate in rules.items() if code not in codes}


def passes_rules_expr(rules: Rules) -> str:
    """Build a SQL predicate matching valid rows, for callers that do not need reason codes."""
    return " AND ".join(f"({predicate}) IS NOT TRUE" for predicate in rules.values())


def validate(df: DataFrame, rules: Rules) -> DataFrame:
    """Add reason codes and a quality status; any rule violation quarantines the row."""
    checked_df = with_expressions(df, **{REASON_CODES: all_matching_labels(rules)})
    status_expr = first_matching_label(
        {ACCEPTED: f"size({REASON_CODES}) = 0"}, QUARANTINED
    )
    return with_expressions(checked_df, **{STATUS: status_expr})


def flag(df: DataFrame, warning_rules: Rules) -> DataFrame:
    """Add the codes of all matching warning rules without rejecting any rows."""
    return with_expressions(df, **{FLAG_CODES: all_matching_labels(warning_rules)})


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(f"{STATUS} = '{ACCEPTED}'")


def count_codes(validated_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``row_count`` by group, ``kind`` (status, reason, flag) and ``code`` in one pass."""
    flags_expr = FLAG_CODES if FLAG_CODES in validated_df.columns else "array()"
    codes_df = validated_df.selectExpr(
        *group_cols,
        f"size({REASON_CODES}) AS reasons",
        f"posexplode(concat(array({STATUS}), {REASON_CODES}, {flags_expr})) AS (place, code)",
    )
    kind_expr = first_matching_label(
        {"status": "place = 0", "reason": "place <= reasons"}, "flag"
    )
    return codes_df.groupBy(*group_cols, *aliased_columns(kind=kind_expr), "code").agg(
        *aliased_columns(row_count="count(*)")
    )
