"""Restaurant location performance reports: overall, by week and by day type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillhouse.functions import first_matching_label, aliased_columns
from tillhouse.functions.numbers import money_total, percent, ratio, rounded_percent
from tillhouse.functions.text import short_label
from tillhouse.gold.facts import read_orders
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.joins import broadcast_stored_if_small
from tillhouse.operators.ordering import with_global_row_number
from tillhouse.registry import job
from tillhouse.reports.sales import (
    LOYALTY_COUNT,
    ORDER_COUNT,
    ORDER_METRICS,
    with_order_count,
)
from tillhouse.silver.dates import read_accepted_dates
from tillhouse.storage.scratch import checkpoint

_DAY_TYPES = {"HOLIDAY": "is_holiday", "WEEKEND": "is_weekend", "WEEKDAY": "true"}


def compute_location_metrics(orders: DataFrame) -> DataFrame:
    """Compute orders, active days, revenue, customers and loyalty share per location."""
    return (
        with_order_count(orders)
        .groupBy("restaurant_id")
        .agg(
            *aliased_columns(
                order_count=ORDER_COUNT,
                active_sales_days="count(DISTINCT order_date)",
                total_revenue=ORDER_METRICS["total_revenue"],
                average_order_value=ORDER_METRICS["average_order_value"],
                identified_customer_count="count(DISTINCT user_id)",
                loyalty_order_count=LOYALTY_COUNT,
                loyalty_order_percent=rounded_percent(LOYALTY_COUNT, ORDER_COUNT),
            )
        )
    )


def rank_locations(orders: DataFrame) -> DataFrame:
    """Assign each location a dense rank by descending revenue."""
    locations = checkpoint(compute_location_metrics(orders))
    distinct_revenues = locations.select("total_revenue").distinct()
    ranks = with_global_row_number(distinct_revenues, [desc("total_revenue")], "place")
    return (
        locations.join(ranks, "total_revenue")
        .selectExpr(
            "restaurant_id", "int(place) AS revenue_rank", *locations.columns[1:]
        )
        .orderBy("revenue_rank", "restaurant_id")
    )


def get_top_locations(orders: DataFrame, count: int = 15) -> DataFrame:
    """Return the top ``count`` locations by revenue, each with a short chart label."""
    locations = compute_location_metrics(orders).drop("loyalty_order_count")
    label_expr = f"{short_label('restaurant_id')} AS location_label"
    labelled = locations.selectExpr("restaurant_id", label_expr, *locations.columns[1:])
    return labelled.orderBy(desc("total_revenue"), "restaurant_id").limit(count)


def sales_by_week(orders: DataFrame) -> DataFrame:
    """Aggregate sales by location and ISO week, with the change from the previous calendar week.

    Weeks without orders are omitted.
    """
    week_start = aliased_columns(week_start="date_sub(order_date, weekday(order_date))")
    weekly_sales = (
        with_order_count(orders)
        .groupBy("restaurant_id", *week_start)
        .agg(*aliased_columns(**ORDER_METRICS))
    )
    window = "OVER (PARTITION BY restaurant_id ORDER BY week_start)"
    is_consecutive = f"datediff(week_start, lag(week_start) {window}) = 7"
    week_over_week = with_expressions(
        weekly_sales, before=f"if({is_consecutive}, lag(total_revenue) {window}, 0)"
    )
    return week_over_week.selectExpr(
        "restaurant_id",
        "week_start",
        "extract(YEAROFWEEK FROM week_start) AS iso_year",
        "weekofyear(week_start) AS iso_week",
        "order_count",
        "total_revenue",
        "before AS previous_week_revenue",
        f"{percent('total_revenue - before', 'before')} AS revenue_change_percent",
    )


def sales_by_day_type(orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute each location's holiday, weekend and weekday revenue over the accepted ``dates``."""
    days = dates.select(
        *aliased_columns(
            order_date="date_key", day_type=first_matching_label(_DAY_TYPES)
        )
    )
    day_counts = days.groupBy("day_type").agg(
        *aliased_columns(calendar_days="count(*)")
    )

    def build_metrics_struct(day_type: str) -> str:
        matches_day_type = f"day_type = '{day_type}'"
        revenue = money_total("order_revenue", matches_day_type)
        return f"struct('{day_type}', count_if({matches_day_type}), {revenue})"

    # Use conditional aggregation so a location also gets rows for day types with no sales.
    sales = (
        orders.join(broadcast_stored_if_small(days), "order_date")
        .groupBy("restaurant_id")
        .agg(
            *aliased_columns(
                types=f"array({', '.join(map(build_metrics_struct, _DAY_TYPES))})"
            )
        )
        .selectExpr(
            "restaurant_id", "inline(types) AS (day_type, order_count, total_revenue)"
        )
    )
    return sales.join(broadcast_stored_if_small(day_counts), "day_type").selectExpr(
        "restaurant_id",
        "day_type",
        "calendar_days",
        "order_count",
        "total_revenue",
        f"{ratio('total_revenue', 'calendar_days')} AS revenue_per_day",
    )


@job
def location_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all locations by revenue, with orders, active days, customers and loyalty share."""
    return rank_locations(read_orders(spark, source_dir))


@job
def dashboard_top_locations(
    spark: SparkSession, source_dir: str, count: int = 15
) -> DataFrame:
    """Report the top locations by revenue, with chart labels."""
    return get_top_locations(read_orders(spark, source_dir), count)


@job
def weekly_sales_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each location's weekly orders and revenue, with the week-over-week change."""
    return sales_by_week(read_orders(spark, source_dir))


@job
def holiday_sales_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each location's sales on holidays, weekends and weekdays."""
    return sales_by_day_type(
        read_orders(spark, source_dir), read_accepted_dates(spark, source_dir)
    )
