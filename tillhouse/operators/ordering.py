"""Global row numbers and running aggregates that avoid single-task sorts.

Spark processes each window partition in a single task, which does not scale to a global customer
ranking or a skewed key, such as one customer with a third of the orders. These operators
range-partition the sorted rows evenly, compute within each partition, and propagate only
per-partition aggregates to later partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tillhouse.functions import aliased_columns
from tillhouse.operators.frames import with_expressions
from tillhouse.storage.scratch import checkpoint

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row number within a partition in the lower 33 bits.
_ROW_NUMBER_MASK = 2**33 - 1


def _sort_and_number_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort and number rows per partition, checkpointing so both are stable after executor loss."""
    numbered_df = with_expressions(
        df.orderBy(*order_by),
        _slice="spark_partition_id()",
        _row=f"monotonically_increasing_id() & {_ROW_NUMBER_MASK}",
    )
    return checkpoint(numbered_df)


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based global row number in the given sort order."""
    partitioned_df = _sort_and_number_partitions(df, order_by)
    sizes = dict(partitioned_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return partitioned_df.selectExpr(
        *df.columns, f"{offset_expr} + _row AS {output_col}"
    )


@dataclass(frozen=True)
class Running:
    """A running aggregate whose partial results can be merged across partitions."""

    value: str
    aggregate: str
    combination: str

    @classmethod
    def sum(cls, value: str) -> "Running":
        """Define a running sum, which is 0 for an empty window frame."""
        return cls(value, "sum", "coalesce({}, 0) + coalesce({}, 0)")

    @classmethod
    def least(cls, value: str) -> "Running":
        """Define a running minimum that ignores nulls and is null for an empty window frame."""
        return cls(value, "min", "least({}, {})")

    @classmethod
    def greatest(cls, value: str) -> "Running":
        """Define a running maximum that ignores nulls and is null for an empty window frame."""
        return cls(value, "max", "greatest({}, {})")


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    /,
    **agg_specs: Running,
) -> DataFrame:
    """Add aggregates over each row's preceding rows within its group, for groups of any size."""
    partitioned_df = _sort_and_number_partitions(df, [*group_cols, *order_by])
    keys = ", ".join(group_cols)
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    local_window = f"OVER (PARTITION BY _slice, {keys} ORDER BY _row {window_frame})"
    prefix_window = f"OVER (PARTITION BY {keys} ORDER BY _slice {window_frame})"
    agg_exprs = {
        name: f"{spec.aggregate}({spec.value})" for name, spec in agg_specs.items()
    }

    local_df = with_expressions(
        partitioned_df,
        **{name: f"{expr} {local_window}" for name, expr in agg_exprs.items()},
    )
    prefix_exprs = {
        f"_carried_{name}": f"{spec.aggregate}({name}) {prefix_window}"
        for name, spec in agg_specs.items()
    }
    join_key = f"struct(_slice, {keys})"
    # Only one group can span a partition boundary, so this has at most one row per partition.
    prefix_df = (
        partitioned_df.groupBy("_slice", *group_cols)
        .agg(*aliased_columns(**agg_exprs))
        .select(
            *aliased_columns(
                _to=join_key, _earlier=f"count(*) {prefix_window}", **prefix_exprs
            )
        )
        .filter("_earlier > 0")
    )
    merge_exprs = {
        name: spec.combination.format(f"_carried_{name}", name)
        for name, spec in agg_specs.items()
    }
    joined_df = local_df.join(broadcast(prefix_df), F.expr(f"{join_key} = _to"), "left")
    return joined_df.select(*df.columns, *aliased_columns(**merge_exprs))
