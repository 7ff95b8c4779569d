"""Approximate percentiles from quantile sketches. Results are input values, never interpolated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import money_total
from tillhouse.gold.customers import aggregate_by_customer
from tillhouse.gold.facts import read_orders
from tillhouse.registry import job
from tillhouse.silver.lines import read_accepted_lines

# The relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

VALUE_PERCENTILES = (20, 40, 50, 60, 80, 90, 99)


def estimate_revenue_percentiles(
    customers_df: DataFrame, percentiles: Sequence[int] = VALUE_PERCENTILES
) -> DataFrame:
    """Estimate customer lifetime revenue at each percentile. Empty input returns no rows."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    percentiles_expr = (
        f"percentile_approx(lifetime_revenue, array({quantiles}), {RANK_ACCURACY})"
    )
    cutoffs_df = customers_df.agg(
        *aliased_columns(customer_count="count(*)", revenues=percentiles_expr)
    ).selectExpr(
        "customer_count", "posexplode(revenues) AS (place, approx_lifetime_revenue)"
    )
    label = f"array({', '.join(map(str, percentiles))})[place] AS percentile"
    return cutoffs_df.selectExpr(label, "customer_count", "approx_lifetime_revenue")


def estimate_median_prices(lines_df: DataFrame) -> DataFrame:
    """Return the price range and approximate median price per item and quantity."""
    return lines_df.groupBy("item_name", "item_quantity").agg(
        *aliased_columns(
            line_count="count(*)",
            minimum_item_price="min(item_price)",
            maximum_item_price="max(item_price)",
            approx_median_item_price=f"percentile_approx(item_price, 0.5, {RANK_ACCURACY})",
        )
    )


@job
def approx_clv_cutoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate lifetime revenue at the tier boundaries and other percentiles, without a sort."""
    orders_df = read_orders(spark, source_dir)
    return estimate_revenue_percentiles(
        aggregate_by_customer(orders_df, lifetime_revenue=money_total("order_revenue"))
    )


@job
def approx_item_median_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median line price of every item and quantity."""
    return estimate_median_prices(read_accepted_lines(spark, source_dir))
