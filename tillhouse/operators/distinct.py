"""Exact distinct counts that do not shuffle a copy of every row for every count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions import aliased_columns
from tillhouse.operators.gathering import measure_key_skew
from tillhouse.operators.joins import prepare_lookup_with_stats

# Maximum group size, in rows, whose values fit in a task's memory as sets.
ROWS_PER_SET = 250_000


class DistinctCount(str):
    """A column name used as a measure that counts the column's distinct non-null values."""


def aggregate_small_groups(
    rows: DataFrame, group_cols: Sequence[str], keys_df: DataFrame, /, **measures: str
) -> DataFrame:
    """Aggregate by group, optimizing for multiple :class:`DistinctCount` measures.

    Spark's default plan spreads a group over many tasks, which is wasteful for small groups.
    This uses ``collect_set`` instead, in a single shuffle. ``keys_df`` bounds the group sizes: it
    must have at least one row per input row, and only non-null grouping columns. Groups that it
    shows to be too large for sets fall back to ``count(DISTINCT ...)``.
    """

    def aggregate(df: DataFrame, count_template: str) -> DataFrame:
        agg_exprs = {
            name: (
                count_template.format(measure)
                if isinstance(measure, DistinctCount)
                else measure
            )
            for name, measure in measures.items()
        }
        return df.groupBy(*group_cols).agg(*aliased_columns(**agg_exprs))

    set_size_template = "bigint(size(collect_set({})))"
    max_key_count, _ = measure_key_skew(keys_df)
    if max_key_count <= ROWS_PER_SET:
        return aggregate(rows, set_size_template)
    key_counts = keys_df.groupBy(*keys_df.columns).count()
    hot_keys, stats = prepare_lookup_with_stats(
        key_counts.filter(f"count > {ROWS_PER_SET}"), groups="count(*)"
    )
    if not stats["groups"]:
        return aggregate(rows, set_size_template)
    small_groups, large_groups = (
        rows.join(hot_keys, keys_df.columns, how) for how in ("left_anti", "left_semi")
    )
    return aggregate(small_groups, set_size_template).union(
        aggregate(large_groups, "count(DISTINCT {})")
    )
