"""Tests for the scalable operators against naive reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.compare import assert_same_rows, get_physical_plan, collect_tuples
from tillhouse.errors import ValidationError
from tillhouse.operators.components import connected_components
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.guards import require
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.keys import (
    compute_foreign_key_stats,
    filter_unique_valid_rows,
    with_duplicate_flag,
)
from tillhouse.operators.ordering import (
    Running,
    with_global_row_number,
    with_preceding_aggregates,
)
from tillhouse.operators.quantiles import (
    Ranking,
    compute_exact_medians,
    score_starts,
    tile_starts,
    with_rank_groups,
)
from tillhouse.operators.repeats import collapse_duplicates, expand_duplicates

pytestmark = pytest.mark.usefixtures("cluster_like")


def make_skewed_df(spark, count=600):
    """Return rows and their DataFrame, with unique ids, many tied values and one hot key."""
    rng = random.Random(count)
    rows = [
        (
            rng.choice(["hot"] * 12 + list("abcxyz")),
            f"id'{i}é",
            Decimal(rng.randint(-9, 30)) / 4,
        )
        for i in range(count)
    ]
    return rows, spark.createDataFrame(
        rows, "team string, id string, amount decimal(18,2)"
    )


def largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_global_row_numbers_match_sort_order(spark):
    rows, df = make_skewed_df(spark)
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[1]))
    numbered_df = with_global_row_number(df, [desc("amount"), "id"], "place")
    assert_same_rows(
        collect_tuples(numbered_df), [(*row, i) for i, row in enumerate(sorted_rows, 1)]
    )


def test_running_aggregates_match_window_functions_without_partition_skew(spark):
    _, df = make_skewed_df(spark)
    actual_df = with_preceding_aggregates(
        df,
        ["team"],
        ["id"],
        seen=Running.sum("1L"),
        low=Running.least("if(amount > 5, amount, NULL)"),
        high=Running.greatest("amount"),
    )
    window = "OVER (PARTITION BY team ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    aggregates = ("count(*)", "min(if(amount > 5, amount, NULL))", "max(amount)")
    expected_df = df.selectExpr(
        "*", *[f"{aggregate} {window}" for aggregate in aggregates]
    )
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))
    assert (
        largest_partition_fraction(actual_df)
        < 0.5
        < largest_partition_fraction(expected_df)
    )


@pytest.mark.parametrize("count", [0, 1, 2, 4, 5, 6, 11, 603])
def test_rank_groups_match_ntile_and_percent_rank(spark, count):
    _, df = make_skewed_df(spark, count)
    actual_df = with_rank_groups(
        df,
        "id",
        fifth=Ranking("amount", tile_starts),
        score=Ranking("-amount", score_starts),
    )
    expected_df = df.selectExpr(
        "*",
        "ntile(5) OVER (ORDER BY amount, id)",
        "least(5, 1 + floor(5 * percent_rank() OVER (ORDER BY amount DESC, id)))",
    )
    assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))


def test_null_values_are_not_ranked(spark):
    df = spark.createDataFrame(
        [("a", None), ("b", 7), ("c", 3)], "id string, amount int"
    )
    ranked_df = with_rank_groups(df, "id", fifth=Ranking("amount", tile_starts))
    assert_same_rows(
        collect_tuples(ranked_df), [("a", None, None), ("b", 7, 2), ("c", 3, 1)]
    )


@pytest.mark.parametrize("count", [9, 600])
def test_medians_are_exact(spark, count):
    rows, df = make_skewed_df(spark, count)
    amounts = defaultdict(list)
    for team, _, amount in rows:
        amounts[team].append(amount)
    expected = [
        (k, len(v), min(v), max(v), statistics.median(v)) for k, v in amounts.items()
    ]
    assert_same_rows(
        collect_tuples(compute_exact_medians(df, ["team"], "amount")), expected
    )


def test_duplicates_are_numbered_and_hot_key_is_split_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.repeats.COPIES_PER_CHUNK", 10)
    counts = {"hot": 95, None: 10, "pair": 2, "single": 1}
    df = spark.createDataFrame(
        [(name,) for name in Counter(counts).elements()], "name string"
    )
    numbered_df = expand_duplicates(
        collapse_duplicates(df, "size"), "size", "number", at_most=95
    )
    expected = [
        (name, size, n + 1) for name, size in counts.items() for n in range(size)
    ]
    assert_same_rows(collect_tuples(numbered_df), expected)
    assert largest_partition_fraction(numbered_df) < 0.25


def test_duplicate_detection_includes_invalid_rows_and_ignores_null_keys(spark):
    rows = [
        ("a", True),
        ("b", True),
        ("b", False),
        ("c", False),
        (None, True),
        (None, True),
    ]
    df = spark.createDataFrame(rows, "id string, valid boolean")
    assert collect_tuples(filter_unique_valid_rows(df, ["id"], "valid")) == [
        ("a", True)
    ]
    flagged_df = with_duplicate_flag(df, ["id"], "repeated")
    assert_same_rows(
        collect_tuples(flagged_df), [(*row, row[0] == "b") for row in rows]
    )


def test_foreign_key_stats_compare_per_column_and_never_match_nulls(spark):
    schema = "a string, b string"
    child_df = spark.createDataFrame(
        [("x", "y"), ("xy", ""), ("xy", ""), ("x", None)], schema
    )
    parent_df = spark.createDataFrame(
        [("x", "y"), ("x", "y"), ("z", "z"), ("x", None)], schema
    )
    assert_same_rows(
        collect_tuples(compute_foreign_key_stats(child_df, parent_df, ["a", "b"])),
        [
            ("x", "y", 1, True),
            ("xy", "", 2, False),
            ("x", None, 1, False),
            ("z", "z", 0, True),
        ],
    )


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(250, leaf) for leaf in range(200, 300)],
        *[(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "left int, right int")
    )
    assert_same_rows(collect_tuples(actual_df), expected)


@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        ([(3, 1), (3, 2)], [(2, 1), (3, 1)]),
        ([(3, 2), (2, 1)], [(2, 1), (3, 1)]),
        ([(1, 1), (2, None)], []),
    ],
)
def test_connected_components_on_minimal_graphs(spark, edges, expected):
    actual_df = connected_components(
        spark.createDataFrame(edges, "left int, right int")
    )
    assert_same_rows(collect_tuples(actual_df), expected)


def test_connected_components_skips_iteration_for_star_graphs(spark, monkeypatch):
    monkeypatch.delattr("tillhouse.operators.components._large_star")
    edges_df = spark.createDataFrame(
        [(1, 2), (2, 1), (3, 1), (5, 4)], "left int, right int"
    )
    assert_same_rows(
        collect_tuples(connected_components(edges_df)), [(2, 1), (3, 1), (5, 4)]
    )


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("1000000", True), ("1000", False)]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, settings, limit, is_broadcast
):
    settings({"spark.tillhouse.broadcastLimitBytes": limit})
    _, df = make_skewed_df(spark)
    joined_df = df.join(broadcast_if_small(df.select("id")), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    df, counts = spark.range(3), []
    with pytest.raises(ValidationError, match="first"):
        run_concurrently(
            spark, lambda: require(False, "first"), lambda: counts.append(df.count())
        )
    assert counts == [3]
