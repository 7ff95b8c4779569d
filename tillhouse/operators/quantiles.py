"""Scalable, exact quantile buckets and medians."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions import aliased_columns, sql_literals
from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ordering import (
    Running,
    with_global_row_number,
    with_preceding_aggregates,
)
from tillhouse.storage.scratch import checkpoint_with_metrics


def tile_starts(row_count: int, groups: int = 5) -> list[int]:
    """Return the 0-based start offset of each ``ntile`` bucket after the first."""
    bucket_size, remainder = divmod(row_count, groups)
    offsets = (
        bucket * bucket_size + min(bucket, remainder) for bucket in range(1, groups)
    )
    return [offset for offset in offsets if offset < row_count]


def score_starts(row_count: int, groups: int = 5) -> list[int]:
    """Return the 0-based start offsets of equal-width ``percent_rank`` buckets after the first."""
    if row_count < 2:
        return []
    return [-(-bucket * (row_count - 1) // groups) for bucket in range(1, groups)]


@dataclass(frozen=True)
class Ranking:
    """A count or amount to rank in ascending order, and a function giving bucket start offsets."""

    value: str
    starts: Callable[[int], list[int]]


def with_rank_groups(
    rows: DataFrame, tiebreak_col: str, /, **rankings: Ranking
) -> DataFrame:
    """Add a column with the 1-based bucket number for each ranking.

    A single range sort finds the bucket boundaries for all rankings. Each row is then compared
    with those boundaries, which avoids shuffling or joining the wide rows. ``tiebreak_col`` must
    be a unique string column. Rows with a null value are excluded from that ranking.
    """
    value_exprs = {
        name: f"CAST({ranking.value} AS {MONEY_TYPE})"
        for name, ranking in rankings.items()
    }
    count_exprs = {name: f"count({expr})" for name, expr in value_exprs.items()}
    rows, non_null_counts = checkpoint_with_metrics(rows, **count_exprs)

    stack_args = ", ".join(
        f"{index}, {expr}" for index, expr in enumerate(value_exprs.values())
    )
    unpivoted_df = rows.selectExpr(
        f"stack({len(value_exprs)}, {stack_args}) AS (ranking, value)", tiebreak_col
    )
    ranked_df = with_global_row_number(
        unpivoted_df.filter("value IS NOT NULL"), unpivoted_df.columns, "position"
    )

    bucket_starts, base_position = {}, 1
    for name, ranking in rankings.items():
        bucket_starts[name] = [
            base_position + offset for offset in ranking.starts(non_null_counts[name])
        ]
        base_position += non_null_counts[name]
    is_boundary = col("position").isin(
        [start for starts in bucket_starts.values() for start in starts]
    )
    boundaries = {row.position: row for row in ranked_df.filter(is_boundary).collect()}

    def build_boundary_indicator(expr: str, position: int) -> str:
        boundary = boundaries[position]
        tiebreak_literal = sql_literals([boundary[tiebreak_col]])
        return f"int(if({expr} = {boundary.value}, {tiebreak_col} >= {tiebreak_literal}, {expr} > {boundary.value}))"

    def build_bucket_expr(name: str) -> str:
        indicators = [
            build_boundary_indicator(value_exprs[name], position)
            for position in bucket_starts[name]
        ]
        return " + ".join([f"if({value_exprs[name]} IS NULL, NULL, 1)", *indicators])

    return with_expressions(
        rows, **{name: build_bucket_expr(name) for name in rankings}
    )


def compute_exact_medians(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``row_count`` and ``minimum``, ``maximum`` and exact ``median`` price.

    Spark's ``median`` buffers a group's values in one task and uses doubles. This builds a
    histogram of distinct values instead, and locates the median from its cumulative counts.
    """
    histogram_df = rows.groupBy(*group_cols, value_col).agg(
        *aliased_columns(_copies="count(*)")
    )
    cumulative_df = with_preceding_aggregates(
        histogram_df, group_cols, [value_col], _below=Running.sum("_copies")
    )
    summary_df = cumulative_df.groupBy(*group_cols).agg(
        *aliased_columns(
            row_count="sum(_copies)",
            minimum=f"min({value_col})",
            maximum=f"max({value_col})",
        )
    )
    return (
        cumulative_df.join(broadcast_if_small(summary_df), list(group_cols))
        .filter("row_count BETWEEN 2 * _below AND 2 * (_below + _copies)")
        .groupBy(*summary_df.columns)
        .agg(*aliased_columns(median=f"CAST(avg({value_col}) AS decimal(19,3))"))
    )
