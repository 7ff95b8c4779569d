"""Skew-tolerant detection of duplicate keys and orphaned foreign keys.

Keys are always counted by aggregation, never by a window, so the rows of a hot key are
partially aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions import aliased_columns
from tillhouse.operators.joins import (
    broadcast_if_small,
    prepare_lookup_with_stats,
    with_membership,
)


def key_not_null_expr(key: Sequence[str]) -> str:
    """Return a SQL predicate that is true when every key column is non-null."""
    return f"({' AND '.join(f'{column} IS NOT NULL' for column in key)})"


def with_duplicate_flag(df: DataFrame, key: Sequence[str], flag_col: str) -> DataFrame:
    """Add a boolean column flagging rows whose key is duplicated and contains no nulls."""
    return with_membership(
        df, broadcast_if_small(_find_duplicate_keys(df, key)), flag_col
    )


def filter_unique_valid_rows(
    df: DataFrame, key: Sequence[str], valid_expr: str, in_place: bool = False
) -> DataFrame:
    """Return valid rows whose key contains no nulls and is unique among all rows, valid or not.

    The result is partitioned by the key. Callers that do not need that can set ``in_place``: then
    only the keys are shuffled, eagerly, unless there are too many duplicate keys to broadcast.
    """
    if in_place:
        duplicate_keys, stats = prepare_lookup_with_stats(_find_duplicate_keys(df, key))
        if stats["is_small"]:
            return (
                df.filter(key_not_null_expr(key))
                .filter(valid_expr)
                .join(duplicate_keys, list(key), "left_anti")
            )
    return (
        deduplicate_by_key(df, key, valid_expr, "_is_sole")
        .filter("_is_sole")
        .drop("_is_sole")
    )


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], valid_expr: str, flag_col: str
) -> DataFrame:
    """Keep an arbitrary row per fully non-null key, flagging whether it was unique and valid.

    This takes one scan and one shuffle, of only the columns that are used downstream.
    """
    non_key_aggs = {
        column: f"any_value({column})" for column in df.columns if column not in key
    }
    weighted = df.filter(key_not_null_expr(key)).selectExpr(
        "*", f"if({valid_expr}, 1, 2) AS _strikes"
    )
    return weighted.groupBy(*key).agg(
        *aliased_columns(**non_key_aggs, **{flag_col: "sum(_strikes) = 1"})
    )


def compute_foreign_key_stats(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``child_rows`` and ``has_parent`` per key in either table, grouping nulls together."""
    tagged_keys = child_df.selectExpr(*key, "false AS _is_parent").union(
        parent_df.filter(key_not_null_expr(key)).selectExpr(*key, "true")
    )
    return tagged_keys.groupBy(*key).agg(
        *aliased_columns(
            child_rows="count_if(NOT _is_parent)", has_parent="bool_or(_is_parent)"
        )
    )


def _find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        df.filter(key_not_null_expr(key))
        .groupBy(*key)
        .count()
        .filter("count > 1")
        .drop("count")
    )
