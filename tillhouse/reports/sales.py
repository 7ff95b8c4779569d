"""Sales reports overall and by month, channel and loyalty, plus discount data availability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillhouse.functions import first_matching_label, aliased_columns
from tillhouse.functions.numbers import (
    cast_money,
    money_total,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
    subtotal,
    total,
)
from tillhouse.gold.customers import IS_CUSTOMER
from tillhouse.gold.facts import read_orders
from tillhouse.operators.frames import (
    with_expressions,
    union_by_name,
    with_grand_totals,
)
from tillhouse.registry import job

ORDER_COUNT = total("orders")
LOYALTY_COUNT = total("orders", "is_loyalty")

ORDER_METRICS = {
    "order_count": ORDER_COUNT,
    "total_revenue": money_total("order_revenue"),
    "average_order_value": rounded_ratio("sum(order_revenue)", ORDER_COUNT),
}


def with_order_count(orders: DataFrame) -> DataFrame:
    """Add per-row order counts, unless :func:`preaggregate_orders` has already added them."""
    if "orders" in orders.columns:
        return orders
    return with_expressions(orders, orders="1", identified_orders=f"int({IS_CUSTOMER})")


def preaggregate_orders(orders: DataFrame) -> DataFrame:
    """Pre-aggregate orders into a much smaller, equivalent input for reuse across sales reports.

    The result contains sums per location, channel, date and loyalty flag, plus rows with null
    measures that only record the distinct customers of each location and channel.
    """
    group_keys = ("restaurant_id", "app_name")
    sum_exprs = {
        name: f"sum({name})"
        for name in ("orders", "identified_orders", "item_quantity")
    }
    by_day = with_order_count(orders).groupBy(*group_keys, "order_date", "is_loyalty")
    customers = orders.select(*group_keys, "user_id").distinct()
    return union_by_name(
        [
            by_day.agg(
                *aliased_columns(**sum_exprs, order_revenue=subtotal("order_revenue"))
            ),
            customers,
        ]
    )


def overview(orders: DataFrame) -> DataFrame:
    """Return a single row of KPIs for the whole business."""
    location_count = "count(DISTINCT restaurant_id)"
    return with_order_count(orders).agg(
        *aliased_columns(
            total_revenue=cast_money("sum(order_revenue)"),
            total_orders=ORDER_COUNT,
            units_sold="sum(item_quantity)",
            average_order_value=ORDER_METRICS["average_order_value"],
            first_order_date="min(order_date)",
            last_order_date="max(order_date)",
            total_locations=location_count,
            average_revenue_per_location=rounded_ratio(
                "sum(order_revenue)", location_count
            ),
        )
    )


def sales_by_month(orders: DataFrame) -> DataFrame:
    """Compute orders, revenue and average order value per calendar month, oldest first."""
    month_keys = aliased_columns(
        order_year="year(order_date)", order_month="month(order_date)"
    )
    metrics = aliased_columns(
        order_count="count(*)",
        item_revenue=money_total("item_revenue"),
        option_revenue=money_total("option_revenue"),
        total_revenue=ORDER_METRICS["total_revenue"],
        average_order_value=ORDER_METRICS["average_order_value"],
        identified_customer_orders="count(user_id)",
        loyalty_orders="count_if(is_loyalty)",
    )
    return (
        with_order_count(orders)
        .groupBy(*month_keys)
        .agg(*metrics)
        .orderBy("order_year", "order_month")
    )


def sales_by_channel(orders: DataFrame) -> DataFrame:
    """Compute orders, revenue and customers per ordering platform, by descending revenue."""
    metrics = aliased_columns(
        **ORDER_METRICS, identified_customer_count="count(DISTINCT user_id)"
    )
    channels = with_order_count(orders).groupBy("app_name").agg(*metrics)
    return channels.orderBy(desc("total_revenue"), "app_name")


def compare_loyalty_orders(orders: DataFrame) -> DataFrame:
    """Compare loyalty and non-loyalty orders; customer metrics are null for a guest-only group."""
    customer_totals = orders.groupBy("is_loyalty", "user_id").agg(
        *aliased_columns(orders="count(*)", revenue=money_total("order_revenue"))
    )
    loyalty_group = first_matching_label(
        {"LOYALTY_ORDER": "is_loyalty"}, "NON_LOYALTY_ORDER"
    )
    group_metrics = customer_totals.groupBy(
        *aliased_columns(loyalty_group=loyalty_group)
    ).agg(
        *aliased_columns(
            order_count="sum(orders)",
            total_revenue=money_total("revenue"),
            average_order_value=rounded_ratio("sum(revenue)", "sum(orders)"),
            orders_without_user_id=total("orders", "user_id IS NULL"),
            identified_customer_count=f"sum(if({IS_CUSTOMER}, 1, NULL))",
            repeat_customer_count=f"sum(if({IS_CUSTOMER}, int(orders > 1), NULL))",
            average_orders_per_customer=rounded_mean(
                f"if({IS_CUSTOMER}, orders, NULL)"
            ),
            average_revenue_per_customer=rounded_mean(
                f"if({IS_CUSTOMER}, revenue, NULL)"
            ),
        )
    )
    return group_metrics.orderBy("loyalty_group")


def compute_loyalty_shares(orders: DataFrame) -> DataFrame:
    """Compute the loyalty and non-loyalty shares of total orders and revenue."""
    order_type = first_matching_label({"Loyalty": "is_loyalty"}, "Non-Loyalty")
    metrics = aliased_columns(
        **ORDER_METRICS, identified_customer_orders="sum(identified_orders)"
    )
    sales = with_order_count(orders).filter("orders > 0")
    group_metrics = sales.groupBy(*aliased_columns(order_type=order_type)).agg(*metrics)
    shares = with_expressions(
        with_grand_totals(
            group_metrics, _orders="sum(order_count)", _revenue="sum(total_revenue)"
        ),
        order_share_percent=rounded_percent("order_count", "_orders"),
        revenue_share_percent=rounded_percent("total_revenue", "_revenue"),
    )
    return shares.drop("_orders", "_revenue").orderBy("order_type")


def check_discount_data_availability(orders: DataFrame) -> DataFrame:
    """Return a one-row summary of whether the order fact supports discount or profit analysis."""
    conclusion = "The source fields support neither discount nor profit metrics."
    return orders.agg(
        *aliased_columns(
            order_count="count(*)",
            orders_with_negative_item_revenue="count_if(item_revenue < 0)",
            orders_with_negative_option_revenue="count_if(option_revenue < 0)",
            orders_with_negative_total_revenue="count_if(order_revenue < 0)",
            explicit_discount_field_available="'NO'",
            standard_price_field_available="'NO'",
            product_cost_field_available="'NO'",
            supported_conclusion=f"'{conclusion}'",
        )
    )


@job
def dashboard_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report overall revenue, orders, units, date range and location count."""
    return overview(read_orders(spark, source_dir))


@job
def monthly_sales_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders, revenue and average order value per calendar month."""
    return sales_by_month(read_orders(spark, source_dir))


@job
def dashboard_sales_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders, revenue and customers per ordering platform."""
    return sales_by_channel(read_orders(spark, source_dir))


@job
def loyalty_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare loyalty and non-loyalty orders on revenue, order value and repeat customers."""
    return compare_loyalty_orders(read_orders(spark, source_dir))


@job
def dashboard_loyalty_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the loyalty and non-loyalty shares of total orders and revenue."""
    return compute_loyalty_shares(read_orders(spark, source_dir))


@job
def discount_data_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether the order fact contains any discount or profit data."""
    return check_discount_data_availability(read_orders(spark, source_dir))
