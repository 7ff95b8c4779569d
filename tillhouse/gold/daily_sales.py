"""Daily sales per location, channel, category, loyalty and currency."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import cast_money, subtotal
from tillhouse.gold.facts import CALENDAR_COLUMNS, with_calendar
from tillhouse.gold.pricing import option_totals, read_priced_lines
from tillhouse.operators.distinct import DistinctCount, aggregate_small_groups
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.gathering import plan_balanced_buckets, repartition_by_bucket
from tillhouse.registry import job
from tillhouse.silver.dates import read_accepted_dates
from tillhouse.silver.lines import ORDER_DATE, read_clean_lines

_GRAIN = (
    "order_date",
    "restaurant_id",
    "app_name",
    "item_category",
    "is_loyalty",
    "currency",
)

_MEASURES = {
    "item_revenue": cast_money(subtotal("item_revenue")),
    "option_revenue": cast_money(subtotal("option_revenue")),
    "total_revenue": cast_money(subtotal("line_revenue")),
    "order_count": DistinctCount("order_id"),
    "line_count": "count(*)",
    "units_sold": "sum(item_quantity)",
    "identified_customer_count": DistinctCount("user_id"),
    "option_row_count": "sum(option_row_count)",
    "repeated_option_occurrence_count": "sum(repeated_option_occurrence_count)",
}


def daily_sales(
    priced_lines: DataFrame,
    dates: DataFrame,
    all_lines: DataFrame | None = None,
    by_order: bool = False,
) -> DataFrame:
    """Build the ``daily_sales`` table.

    An order with several categories counts in each, so ``order_count`` and
    ``identified_customer_count`` are not additive across rows. Skewed dates are detected first;
    pass a superset as ``all_lines`` for this check if ``priced_lines`` is expensive to recompute.
    Set ``by_order`` for lines bucketed by order, to count orders without shuffling order IDs.
    """
    keys_df = (all_lines or priced_lines).select(
        "restaurant_id", *aliased_columns(order_date=ORDER_DATE)
    )
    lines, measures = priced_lines, _MEASURES
    if by_order:
        row_num = f"row_number() OVER (PARTITION BY order_id, {', '.join(_GRAIN)} ORDER BY order_id)"
        flagged_lines = with_expressions(lines, _is_first=f"{row_num} = 1")
        lines = repartition_by_bucket(
            flagged_lines, plan_balanced_buckets(keys_df.columns, keys_df)
        )
        measures = _MEASURES | {"order_count": "count_if(_is_first)"}
    sales = aggregate_small_groups(lines, _GRAIN, keys_df, **measures)
    return with_calendar(sales, dates).selectExpr(
        *_GRAIN, *CALENDAR_COLUMNS, *_MEASURES
    )


@job
def gold_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate daily sales by location, channel, category, loyalty and currency."""
    lines = read_priced_lines(spark, source_dir, option_totals)
    dates = read_accepted_dates(spark, source_dir)
    return daily_sales(lines, dates, read_clean_lines(spark, source_dir))
