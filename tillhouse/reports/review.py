"""Summary metrics and recent monthly sales, for review ahead of the full business reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import money_total, total
from tillhouse.gold.customers import read_purchases
from tillhouse.operators.frames import combine_summaries
from tillhouse.operators.guards import require_positive
from tillhouse.registry import job
from tillhouse.reports.customer_value import get_top_customer_history_from_orders
from tillhouse.reports.sales import sales_by_month

_MONTH_LABEL = "format_string('%04d-%02d', order_year, order_month)"


def summarize_recent_months(orders: DataFrame, months: int) -> DataFrame:
    """Return sales for the latest months with orders, including any partial month, oldest first."""
    require_positive(months=months)
    sort_keys = ["order_year", "order_month"]
    recent_sales = (
        sales_by_month(orders).orderBy(sort_keys, ascending=False).limit(months)
    )
    return recent_sales.orderBy(sort_keys).selectExpr(
        f"{_MONTH_LABEL} AS month",
        "order_count",
        "item_revenue",
        "option_revenue",
        "total_revenue",
        "average_order_value",
    )


def digest(top_customer_history: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Summarize the date range and totals of the top customer's history and of monthly sales."""
    customer_summary = top_customer_history.agg(
        *aliased_columns(
            user_id="max(user_id)",
            active_order_dates="count(*)",
            first_order_date="min(order_date)",
            latest_order_date="max(order_date)",
            final_cumulative_orders="max_by(cumulative_order_count, order_date)",
            final_customer_lifetime_value="max_by(customer_lifetime_value, order_date)",
        )
    )
    sales_summary = monthly_sales.agg(
        *aliased_columns(
            first_month=f"min({_MONTH_LABEL})",
            last_month=f"max({_MONTH_LABEL})",
            months_present="count(*)",
            total_orders=total("order_count"),
            total_revenue=money_total("total_revenue"),
        )
    )
    return combine_summaries(customer_summary, sales_summary)


@job
def business_results_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the top customer's history and monthly sales coverage."""
    orders, _ = read_purchases(
        spark, source_dir, "item_revenue", "option_revenue", "is_loyalty"
    )
    return digest(get_top_customer_history_from_orders(orders), sales_by_month(orders))
