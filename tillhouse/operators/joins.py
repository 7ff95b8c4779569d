"""Join helpers that choose a strategy from measured data size rather than estimates."""

from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tillhouse.functions.numbers import total
from tillhouse.storage import files
from tillhouse.storage.scratch import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.tillhouse.broadcastLimitBytes"

_DEFAULT_BROADCAST_LIMIT = 32 * 2**20

# In-memory size per value, excluding string data, and the expansion factor allowed for files.
_BYTES_PER_CELL = 24
_COMPRESSION_ALLOWANCE = 100


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it is within the size limit.

    Otherwise a shuffle join is used. Checkpointing makes it a plain shuffle input, which
    adaptive execution needs in order to split the other side's hot keys.
    """
    return prepare_lookup_with_stats(df)[0]


def broadcast_stored_if_small(df: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small` for stored data, using file sizes to avoid a Spark job."""
    spark, paths = df.sparkSession, df.inputFiles()
    cumulative_sizes = accumulate(
        files.get_size_bytes(spark, unquote(path)) for path in paths
    )
    limit = _get_broadcast_limit(spark) / _COMPRESSION_ALLOWANCE
    return (
        broadcast(df)
        if paths and all(size <= limit for size in cumulative_sizes)
        else df
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` with the much smaller ``keys_df``.

    A range predicate on the first key column is pushed down to the scan, so that Parquet skips
    most rows when that column increases over time.
    """
    first_key = keys_df.columns[0]
    lookup, stats = prepare_lookup_with_stats(
        keys_df, low=f"min({first_key})", high=f"max({first_key})"
    )
    in_range = df.filter(col(first_key).between(stats["low"], stats["high"]))
    return in_range.join(lookup, keys_df.columns, "left_semi")


def with_membership(df: DataFrame, keys_df: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column flagging rows with a match in ``keys_df``, which must be distinct."""
    joined = df.join(
        keys_df.selectExpr("*", f"true AS {flag_col}"), keys_df.columns, "left"
    )
    return joined.selectExpr(*df.columns, f"{flag_col} IS NOT NULL AS {flag_col}")


def prepare_lookup_with_stats(
    df: DataFrame, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`broadcast_if_small`, plus ``is_small`` and metrics computed in the same pass."""
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    array_cols = (name for name, dtype in df.dtypes if dtype.startswith("array"))
    size_exprs = [str(_BYTES_PER_CELL * len(df.columns))]
    size_exprs += [f"coalesce(octet_length({name}), 0)" for name in string_cols]
    size_exprs += [
        f"coalesce(array_size({name}), 0) * {_BYTES_PER_CELL}" for name in array_cols
    ]
    lookup, stats = checkpoint_with_metrics(
        df, bytes=total(" + ".join(size_exprs)), **metrics
    )
    is_small = stats["bytes"] <= _get_broadcast_limit(df.sparkSession)
    return broadcast(lookup) if is_small else lookup.hint("merge"), {
        **stats,
        "is_small": is_small,
    }


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))
