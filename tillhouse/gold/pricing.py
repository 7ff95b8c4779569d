"""Computes order line revenue from item and option prices.

Prices are already extended amounts for the whole line or option, so they are never multiplied by
quantity. Options are pre-aggregated per line, so the join key is unique on both sides.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import PRICE_TYPE, subtotal
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.gathering import plan_balanced_buckets, repartition_by_bucket
from tillhouse.silver.lines import ORDER_DATE, read_accepted_lines
from tillhouse.silver.options import (
    LINE_KEY,
    OCCURRENCE,
    read_clean_options,
    filter_valid_options,
)
from tillhouse.storage.buckets import BucketSpec


def aggregate_options_by_line(options: DataFrame, /, **measures: str) -> DataFrame:
    """Aggregate options to one row per order line with the given measures."""
    return options.groupBy(*LINE_KEY).agg(*aliased_columns(**measures))


def option_charges(options: DataFrame) -> DataFrame:
    """Sum valid option revenue per line. Most options are free and dropped before the shuffle."""
    paid_options = filter_valid_options(options).filter("option_price > 0")
    return aggregate_options_by_line(
        paid_options, option_revenue=subtotal("option_price")
    )


def option_totals(options: DataFrame) -> DataFrame:
    """Compute the revenue, quantity, row count and duplicate count of valid options per line."""
    if OCCURRENCE in options.columns:
        duplicate_count = f"count_if({OCCURRENCE} > 1)"
    else:
        option_columns = "option_group_name, option_name, option_price, option_quantity"
        duplicate_count = f"count(*) - count(DISTINCT {option_columns})"
    return aggregate_options_by_line(
        filter_valid_options(options),
        option_revenue=subtotal("option_price"),
        option_quantity="sum(option_quantity)",
        option_row_count="count(*)",
        repeated_option_occurrence_count=duplicate_count,
    )


def price_lines(lines: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the order date, option ``totals`` (0 without options) and revenue to each line.

    Totals with no matching line are dropped.
    """
    joined_df = lines.join(totals, LINE_KEY, "left")
    fill_exprs = {
        name: f"coalesce({name}, 0)" for name in totals.columns if name not in LINE_KEY
    }
    return with_expressions(
        with_expressions(joined_df, **fill_exprs),
        order_date=ORDER_DATE,
        item_revenue="item_price",
        line_revenue=f"CAST(item_price + option_revenue AS {PRICE_TYPE})",
    )


def price_by_order(
    lines: DataFrame,
    options: DataFrame,
    aggregate_options: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, BucketSpec | None]:
    """Bucket both inputs by ``order_id`` and return the priced lines with their bucket spec.

    Under ``stage_settings``, one shuffle per table covers the option totals, the join and the order
    roll-up. If ``order_id`` is skewed, the spec is None and lines are partitioned by line key.
    """
    buckets = plan_balanced_buckets(["order_id"], lines, options)
    # Force a sort-merge join: compressed file sizes would let Spark broadcast oversized totals.
    totals = aggregate_options(repartition_by_bucket(options, buckets)).hint("merge")
    return price_lines(repartition_by_bucket(lines, buckets), totals), buckets


def read_priced_lines(
    spark: SparkSession,
    source_dir: str,
    aggregate_options: Callable[[DataFrame], DataFrame] = option_charges,
) -> DataFrame:
    """Read a source directory's accepted lines and price them with aggregated, cleaned options."""
    totals = aggregate_options(read_clean_options(spark, source_dir))
    return price_lines(read_accepted_lines(spark, source_dir), totals)


def read_priced_by_order(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, BucketSpec | None]:
    """Read a source directory's accepted lines and price them with :func:`price_by_order`."""
    lines = read_accepted_lines(spark, source_dir, in_place=True)
    return price_by_order(lines, read_clean_options(spark, source_dir), option_totals)
