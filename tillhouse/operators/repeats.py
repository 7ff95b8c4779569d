"""Number duplicate rows without using a window function."""

from pyspark.sql import DataFrame

from tillhouse.functions import aliased_columns
from tillhouse.operators.frames import distribute_rows

COPIES_PER_CHUNK = 10_000


def collapse_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Deduplicate rows, treating nulls as equal, and add the occurrence count as ``count_col``."""
    return df.groupBy(*df.columns).agg(*aliased_columns(**{count_col: "count(*)"}))


def expand_duplicates(
    collapsed_df: DataFrame, count_col: str, index_col: str, at_most: int
) -> DataFrame:
    """Reverse :func:`collapse_duplicates`, numbering each row's copies from 1 in ``index_col``.

    ``at_most`` is an upper bound on the group size. Small groups are exploded without a shuffle.
    Very large groups are first chunked and repartitioned, so no task explodes an entire group.
    """

    def explode_range(df: DataFrame, start: str, end: str) -> DataFrame:
        return df.selectExpr(
            *collapsed_df.columns, f"explode(sequence({start}, {end})) AS {index_col}"
        )

    if at_most <= COPIES_PER_CHUNK:
        return explode_range(collapsed_df, "1L", count_col)

    chunk_start_expr = (
        f"explode(sequence(1L, {count_col}, {COPIES_PER_CHUNK}L)) AS _first"
    )
    chunks_df = distribute_rows(
        collapsed_df.filter(f"{count_col} > {COPIES_PER_CHUNK}").selectExpr(
            "*", chunk_start_expr
        )
    )
    return explode_range(
        collapsed_df.filter(f"{count_col} <= {COPIES_PER_CHUNK}"), "1L", count_col
    ).union(
        explode_range(
            chunks_df, "_first", f"least(_first + {COPIES_PER_CHUNK - 1}, {count_col})"
        )
    )
