"""Sales reports by item and category, which require data at the order line grain."""

from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import first_matching_label, aliased_columns
from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.numbers import (
    money_total,
    percent,
    rounded_percent,
    rounded_ratio,
    total,
)
from tillhouse.gold.facts import read_line_fact
from tillhouse.operators.frames import create_literal_df, union_by_name
from tillhouse.registry import job

_LINE_METRICS = {
    "line_count": "count(order_id)",
    "units_sold": total("item_quantity"),
    "total_revenue": money_total("line_revenue"),
    "order_count": "count(DISTINCT order_id)",
}

# Grouping levels of the location and category cube, excluding the grand total.
_GROUPING_LEVELS = {
    "location_category": "restaurant_id IS NOT NULL AND item_category IS NOT NULL",
    "location": "restaurant_id IS NOT NULL",
    "category": "item_category IS NOT NULL",
}

# Pre-aggregation keys for the cube: order, customer and (location, category) cell.
_ENTITY_KEYS = "order_id, user_id, concat(length(restaurant_id), ':', restaurant_id, item_category)"
_IS_ORDER, _IS_CUSTOMER, _IS_CELL = (f"kind = {position}" for position in range(3))


def compute_category_mix(lines: DataFrame) -> DataFrame:
    """Compute monthly sales per category and platform, with their share of the month's revenue."""
    group_keys = (
        *aliased_columns(order_month=truncate_to_month("order_date")),
        "item_category",
        "app_name",
    )
    category_mix = lines.groupBy(*group_keys).agg(*aliased_columns(**_LINE_METRICS))
    revenue_share = percent(
        "total_revenue", "sum(total_revenue) OVER (PARTITION BY order_month)"
    )
    return category_mix.selectExpr(
        "* EXCEPT (total_revenue)",
        "total_revenue",
        f"{revenue_share} AS revenue_share_percent",
    )


def build_location_category_cube(lines: DataFrame) -> DataFrame:
    """Build a sales cube by location and category, with exact distinct counts at every level.

    A single shuffle pre-aggregates the lines by order, by customer and by cube cell. Each order
    or customer is then counted once in every cell it appears in, at every grouping level.
    """
    cell_struct = "named_struct('restaurant_id', {}, 'item_category', {})".format
    measures = {
        "line_count": "1",
        "units_sold": "item_quantity",
        "cents": "bigint(line_revenue * 100)",
    }
    entities = (
        lines.selectExpr("*", f"posexplode(array({_ENTITY_KEYS})) AS (kind, subject)")
        .filter("subject IS NOT NULL")
        .groupBy("subject", "kind")
        .agg(
            *aliased_columns(
                cells=f"collect_set({cell_struct('restaurant_id', 'item_category')})"
            ),
            *aliased_columns(
                **{
                    name: f"sum(if({_IS_CELL}, {expr}, NULL))"
                    for name, expr in measures.items()
                }
            ),
        )
    )
    grouping_sets = product(
        ("c.restaurant_id", "string(NULL)"), ("c.item_category", "string(NULL)")
    )
    expanded_cells = f"flatten(transform(cells, c -> array({', '.join(starmap(cell_struct, grouping_sets))})))"
    entity_cells = entities.selectExpr(
        "kind", *measures, f"inline(array_distinct({expanded_cells}))"
    )

    # An all-null row affects no metric, but guarantees a grand total row even for empty input.
    null_row = create_literal_df(lines.sparkSession, [{}], "kind int")
    metrics = {
        "line_count": total("line_count"),
        "units_sold": total("units_sold"),
        "total_revenue": money_total("cents * 0.01"),
        "order_count": f"count_if({_IS_ORDER})",
        "customer_count": f"count_if({_IS_CUSTOMER})",
    }
    cube = (
        union_by_name([entity_cells, null_row])
        .groupBy("restaurant_id", "item_category")
        .agg(*aliased_columns(**metrics))
    )
    level_expr = f"{first_matching_label(_GROUPING_LEVELS, 'total')} AS level"
    return cube.selectExpr(level_expr, "restaurant_id", "item_category", *metrics)


def compute_item_metrics(lines: DataFrame) -> DataFrame:
    """Compute units, revenue, paid option attach rate and last sale date per menu item."""
    return lines.groupBy("item_category", "item_name").agg(
        *aliased_columns(
            line_count="count(*)",
            units_sold="sum(item_quantity)",
            total_revenue=money_total("line_revenue"),
            option_revenue=money_total("option_revenue"),
            revenue_per_unit=rounded_ratio("sum(line_revenue)", "sum(item_quantity)"),
            paid_option_percent=rounded_percent(
                "count_if(option_revenue > 0)", "count(*)"
            ),
            last_sold_date="max(order_date)",
        )
    )


@job
def category_platform_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly sales and revenue share by category and ordering platform."""
    return compute_category_mix(read_line_fact(spark, source_dir))


@job
def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report sales by location and category; subtotals count distinct orders and customers."""
    return build_location_category_cube(read_line_fact(spark, source_dir))


@job
def menu_item_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report units, revenue and paid option attach rate per menu item."""
    return compute_item_metrics(read_line_fact(spark, source_dir))
