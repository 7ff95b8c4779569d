"""Market basket analysis of menu items, for bundles and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.gold.facts import read_unpriced_lines
from tillhouse.operators.concurrency import run_concurrently
from tillhouse.operators.guards import require_positive
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.registry import job
from tillhouse.storage.scratch import checkpoint


def find_frequent_item_pairs(lines_df: DataFrame, min_orders: int) -> DataFrame:
    """Return item pairs that co-occur in at least ``min_orders`` orders, with confidence and lift.

    Items below this minimum support cannot be part of a frequent pair, so they are pruned first.
    Pairs are generated once per distinct basket and partially aggregated before the shuffle.
    """
    require_positive(min_orders=min_orders)
    order_items_df = checkpoint(lines_df.select("order_id", "item_name").distinct())
    frequent_items_df, total_orders = run_concurrently(
        lines_df.sparkSession,
        lambda: broadcast_if_small(
            order_items_df.groupBy("item_name").count().filter(f"count >= {min_orders}")
        ),
        order_items_df.select("order_id").distinct().count,
    )
    pairs_df = (
        order_items_df.join(frequent_items_df, "item_name", "left_semi")
        .groupBy("order_id")
        .agg(*aliased_columns(names="sort_array(collect_list(item_name))"))
        .groupBy("names")
        .count()
        .selectExpr("*", "posexplode(names) AS (place, item_a)")
        .selectExpr(
            "count", "item_a", "explode(slice(names, place + 2, size(names))) AS item_b"
        )
        .groupBy("item_a", "item_b")
        .agg(*aliased_columns(pair_orders="sum(count)"))
        .filter(f"pair_orders >= {min_orders}")
    )
    for item_col in ("item_a", "item_b"):
        pairs_df = pairs_df.join(
            frequent_items_df.toDF(item_col, f"{item_col}_orders"), item_col
        )
    metric_cols = aliased_columns(
        confidence_a_to_b="pair_orders / item_a_orders",
        confidence_b_to_a="pair_orders / item_b_orders",
        lift=f"pair_orders * {total_orders}D / (double(item_a_orders) * item_b_orders)",
    )
    count_cols = ("pair_orders", "item_a_orders", "item_b_orders")
    return pairs_df.select("item_a", "item_b", *count_cols, *metric_cols)


@job
def items_ordered_together(
    spark: SparkSession, source_dir: str, min_orders: int = 5
) -> DataFrame:
    """Find item pairs that are frequently ordered together, with their confidence and lift."""
    return find_frequent_item_pairs(read_unpriced_lines(spark, source_dir), min_orders)
