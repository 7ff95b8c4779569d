"""Checks whether source prices are unit prices or extended prices (unit price times quantity).

If the median price at quantity n is about n times the median at quantity 1, prices already include
the quantity, and revenue calculations must not multiply by it again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillhouse.assessment.extracts import LINES, OPTIONS
from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import ratio, rounded_percent
from tillhouse.functions.parsing import parse_amount, parse_integer
from tillhouse.functions.text import strip_white_space
from tillhouse.operators.frames import with_expressions, combine_summaries
from tillhouse.operators.quantiles import compute_exact_medians
from tillhouse.registry import job
from tillhouse.sources.csv_files import save_report
from tillhouse.sources.tables import read_sources, read_table
from tillhouse.storage.scratch import checkpoint

# Minimum sample sizes, at quantity 1 and at the compared quantity, for a comparison to qualify.
MIN_SINGLE_QUANTITY_ROWS = 20
MIN_MULTI_QUANTITY_ROWS = 5


def parse_price_and_quantity(
    df: DataFrame, price_col: str, quantity_col: str
) -> DataFrame:
    """Parse string price and quantity columns as numbers; invalid values become null."""
    trimmed_df = with_expressions(
        df, **{name: strip_white_space(name) for name in (price_col, quantity_col)}
    )
    return with_expressions(
        trimmed_df,
        **{
            price_col: parse_amount(price_col),
            quantity_col: parse_integer(quantity_col),
        },
    )


def compare_prices(lines_df: DataFrame) -> DataFrame:
    """Compare each item's median price at each quantity above 1 with its median at quantity 1."""
    valid_df = lines_df.filter(
        "item_name IS NOT NULL AND item_price IS NOT NULL AND item_quantity > 0"
    )
    medians_df = checkpoint(
        compute_exact_medians(valid_df, ["item_name", "item_quantity"], "item_price")
    )
    baseline_df = medians_df.filter("item_quantity = 1").selectExpr(
        "item_name",
        "row_count AS quantity_one_rows",
        "median AS quantity_one_median_price",
    )
    expected_price = "(item_quantity * quantity_one_median_price)"
    is_within_tolerance = f"{expected_price} <> 0 AND 10 * abs(median - {expected_price}) <= abs({expected_price})"
    return (
        medians_df.filter("item_quantity > 1")
        .join(baseline_df, "item_name")
        .selectExpr(
            "item_name",
            "item_quantity",
            "row_count",
            "median AS median_item_price",
            "minimum AS minimum_item_price",
            "maximum AS maximum_item_price",
            "quantity_one_rows",
            "quantity_one_median_price",
            f"{ratio('median', 'item_quantity')} AS implied_unit_amount",
            f"{ratio('median', expected_price)} AS unit_ratio",
            f"{is_within_tolerance} AS within_10_percent",
        )
    )


def summarize_pricing_evidence(lines_df: DataFrame, options_df: DataFrame) -> DataFrame:
    """Return one row summarizing the evidence for extended prices and for discounts."""
    qualified_df = compare_prices(lines_df).filter(
        f"quantity_one_rows >= {MIN_SINGLE_QUANTITY_ROWS} AND row_count >= {MIN_MULTI_QUANTITY_ROWS}"
        " AND quantity_one_median_price > 0"
    )
    quantity_aggs = aliased_columns(
        order_item_rows="count(*)",
        rows_with_quantity_above_one="count_if(item_quantity > 1)",
        rows_with_non_positive_quantity="count_if(item_quantity <= 0)",
    )
    support_aggs = aliased_columns(
        qualified_groups="count(*)",
        consistent_groups="count_if(within_10_percent)",
        support_percent=rounded_percent("count_if(within_10_percent)", "count(*)"),
    )
    option_aggs = aliased_columns(
        negative_option_price_rows="count_if(option_price < 0)",
        distinct_option_quantities="count(DISTINCT option_quantity)",
        minimum_option_quantity="min(option_quantity)",
        maximum_option_quantity="max(option_quantity)",
    )
    return combine_summaries(
        lines_df.agg(*quantity_aggs),
        qualified_df.agg(*support_aggs),
        options_df.agg(*option_aggs),
    )


@job
def price_quantity_comparison(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether each item's prices at higher quantities are multiples of its unit price."""
    raw_df = read_table(spark, source_dir, LINES)
    lines_df = parse_price_and_quantity(raw_df, "item_price", "item_quantity")
    comparison_df = compare_prices(lines_df).orderBy(
        desc("row_count"), "item_name", "item_quantity"
    )
    return save_report(comparison_df, output_dir, "item_price_quantity_comparison")


@job
def revenue_logic_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize whether prices already include the quantity and whether discounts exist."""
    tables = read_sources(spark, source_dir, [LINES, OPTIONS])
    summary_df = summarize_pricing_evidence(
        parse_price_and_quantity(tables[LINES], "item_price", "item_quantity"),
        parse_price_and_quantity(tables[OPTIONS], "option_price", "option_quantity"),
    )
    return save_report(summary_df, output_dir, "revenue_logic_summary")
