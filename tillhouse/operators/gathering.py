"""Repartitions rows by key once, so that several steps share a single shuffle.

That is safe only without hot keys, so key skew is measured first. Skewed data is not
repartitioned, and each step pre-aggregates or splits the hot keys in its own shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import total
from tillhouse.operators.frames import union_by_name
from tillhouse.storage.buckets import BucketSpec

# Number of rows that a task can sort in memory.
ROWS_PER_BUCKET = 500_000

FEWEST_ROWS_PER_BUCKET = 10_000
_NUM_HASH_SLOTS = 4096


def measure_key_skew(keys_df: DataFrame) -> tuple[int, int]:
    """Return an upper bound on the row count of any one key, and the total row count.

    Rows are counted in a fixed number of hash slots, so only partial counts are shuffled.
    """
    slot_counts = (
        keys_df.selectExpr(f"pmod(xxhash64(*), {_NUM_HASH_SLOTS}) AS slot")
        .groupBy("slot")
        .count()
    )
    return tuple(
        slot_counts.agg(
            *aliased_columns(most="coalesce(max(count), 0)", rows=total("count"))
        ).first()
    )


def plan_balanced_buckets(key: Sequence[str], *dfs: DataFrame) -> BucketSpec | None:
    """Plan buckets of bounded size across all the DataFrames; return ``None`` if a key is hot."""
    max_key_count, row_count = measure_key_skew(
        union_by_name(rows.select(*key) for rows in dfs)
    )
    if max_key_count > ROWS_PER_BUCKET + row_count / _NUM_HASH_SLOTS:
        return None
    cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    parallelism = min(cores, row_count // FEWEST_ROWS_PER_BUCKET)
    return BucketSpec(tuple(key), max(parallelism, row_count // ROWS_PER_BUCKET + 1))


def repartition_by_bucket(rows: DataFrame, buckets: BucketSpec | None) -> DataFrame:
    """Repartition to one partition per bucket; do nothing if ``buckets`` is ``None``."""
    return rows.repartition(buckets.count, *buckets.key) if buckets else rows
