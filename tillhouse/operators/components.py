"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter, and each step is an
aggregation and a join, so adjacency lists are never collected.
"""

from itertools import count

from pyspark.sql import DataFrame

from tillhouse.functions import aliased_columns
from tillhouse.storage import files
from tillhouse.storage.scratch import checkpoint, get_shared_folder, materialize_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node in its ``component``.

    The smallest nodes themselves, and nodes with only self-loops, are omitted.
    """
    endpoint_cols = ", ".join(edges.columns)
    oriented_edges = edges.select(
        *aliased_columns(
            high=f"greatest({endpoint_cols})", low=f"least({endpoint_cols})"
        )
    )
    spark = edges.sparkSession
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        # Truncate lineage via Parquet: a checkpoint's size estimate would grow with every join.
        paths = (files.join(folder, str(iteration)) for iteration in count())
        current_edges = materialize_parquet(
            oriented_edges.filter("high <> low").distinct(), next(paths)
        )
        while not _is_star_forest(current_edges):
            current_edges = materialize_parquet(
                _small_star(_large_star(current_edges)), next(paths)
            )
        return checkpoint(current_edges.selectExpr("high AS node", "low AS component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        *aliased_columns(is_unsettled="bool_or(is_high) AND count(*) > 1")
    )
    return nodes.filter("is_unsettled").isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find the smallest neighbour of each ``high`` node.

    The rebalance ends the aggregation's stage, so a downstream join can split skewed partitions.
    """
    return (
        edges.groupBy("high").agg(*aliased_columns(parent="min(low)")).hint("rebalance")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbour, if smaller."""
    joined = edges.join(
        _find_min_neighbours(edges).toDF("low", "parent"), "low", "left"
    )
    return joined.select("high", *aliased_columns(low="coalesce(parent, low)"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of those neighbours."""
    joined = edges.join(_find_min_neighbours(edges), "high")
    return joined.select(
        *aliased_columns(high="if(low = parent, high, low)", low="parent")
    ).distinct()
