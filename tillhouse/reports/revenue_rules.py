"""Sensitivity analysis of revenue under alternatives to the Gold layer's revenue rules."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import first_matching_label, aliased_columns
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.numbers import money_total, ratio, subtotal
from tillhouse.gold.facts import compute_order_totals
from tillhouse.gold.pricing import aggregate_options_by_line, read_priced_lines
from tillhouse.operators.repeats import collapse_duplicates
from tillhouse.operators.rules import passes_rules_expr, exclude_rules
from tillhouse.registry import job
from tillhouse.silver.options import ROW_LEVEL_OPTION_REASONS, filter_valid_options


def charges_under_other_rules(options: DataFrame) -> DataFrame:
    """Compute option revenue per line: as reported, deduplicated, and multiplied by quantity."""
    return aggregate_options_by_line(
        collapse_duplicates(filter_valid_options(options), "copies"),
        option_revenue=subtotal("option_price * copies"),
        distinct_options=subtotal("option_price"),
        repeats="sum(copies - 1)",
        multiplied_options="CAST(sum(option_price * option_quantity * copies) AS decimal(36,2))",
    ).filter("option_revenue > 0 OR repeats > 0")


def compare_revenue_rules(lines: DataFrame) -> DataFrame:
    """Compute monthly revenue per rule from lines priced by :func:`charges_under_other_rules`."""
    revenue_times_quantity = "sum(item_price * item_quantity + multiplied_options)"
    return lines.groupBy(
        *aliased_columns(order_month=truncate_to_month("order_date"))
    ).agg(
        *aliased_columns(
            reported_revenue=money_total("line_revenue"),
            revenue_without_repeats=money_total("item_price + distinct_options"),
            repeated_option_rows="sum(repeats)",
            revenue_times_quantity=f"CAST({revenue_times_quantity} AS decimal(38,2))",
        )
    )


def charges_and_discounts(options: DataFrame) -> DataFrame:
    """Compute option revenue and ``discount`` per line.

    Options that have a negative price but are otherwise valid are treated as discounts.
    """
    valid_options = options.filter(
        passes_rules_expr(
            exclude_rules(ROW_LEVEL_OPTION_REASONS, "NEGATIVE_OPTION_PRICE")
        )
    )
    return aggregate_options_by_line(
        valid_options.filter("option_price <> 0"),
        option_revenue=subtotal("option_price", "option_price > 0"),
        discount=subtotal("-option_price", "option_price < 0"),
    )


def compare_discounted_to_full_price(lines: DataFrame) -> DataFrame:
    """Compare discounted and full-price orders by month.

    Expects lines priced by :func:`charges_and_discounts`.
    """
    orders = compute_order_totals(lines, discount=subtotal("discount"))
    order_type = first_matching_label({"DISCOUNTED": "discount > 0"}, "FULL_PRICE")
    return orders.groupBy(
        *aliased_columns(
            order_month=truncate_to_month("order_date"), order_type=order_type
        )
    ).agg(
        *aliased_columns(
            order_count="count(*)",
            customer_count="count(DISTINCT user_id)",
            gross_revenue=money_total("order_revenue"),
            discount_amount=money_total("discount"),
            net_revenue=money_total("order_revenue - discount"),
            average_net_order_value=ratio("sum(order_revenue - discount)", "count(*)"),
        )
    )


@job
def revenue_rule_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how monthly revenue would change with deduplicated options or per-unit prices."""
    lines = read_priced_lines(spark, source_dir, charges_under_other_rules)
    return compare_revenue_rules(lines)


@job
def discount_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare discounted and full-price orders, treating negative option prices as discounts."""
    lines = read_priced_lines(spark, source_dir, charges_and_discounts)
    return compare_discounted_to_full_price(lines)
