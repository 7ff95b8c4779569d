"""Customer lifecycle reports: order intervals, month-end snapshots and cohort retention."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.dates import (
    date_literal,
    truncate_to_month,
    calendar_month_diff,
)
from tillhouse.functions.numbers import cast_money, money_total, percent, ratio
from tillhouse.gold.customers import (
    IS_CUSTOMER,
    ProfileSettings,
    churn_status,
    find_analysis_date,
)
from tillhouse.gold.facts import read_orders, read_unpriced_lines, aggregate_orders
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.ordering import Running, with_preceding_aggregates
from tillhouse.registry import job


def build_order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's orders and add the previous order and the calendar days since it.

    Avoids a window partitioned by customer because of skew: a house account can hold a large
    share of all orders.
    """
    customer_orders = orders.filter(IS_CUSTOMER).selectExpr(
        "order_id", "user_id", "creation_time_utc"
    )
    sequenced = with_preceding_aggregates(
        customer_orders,
        ["user_id"],
        ["creation_time_utc", "order_id"],
        earlier=Running.sum("1L"),
        previous=Running.greatest("struct(creation_time_utc, order_id)"),
    )
    return sequenced.selectExpr(
        *customer_orders.columns,
        "earlier + 1 AS order_number",
        "previous.order_id AS previous_order_id",
        "previous.creation_time_utc AS previous_order_timestamp",
        "datediff(date(creation_time_utc), date(previous.creation_time_utc)) AS gap_days",
    )


def compute_month_end_states(orders: DataFrame, settings: ProfileSettings) -> DataFrame:
    """Compute each customer's month-end lifetime value and churn status up to the analysis date."""
    customer_months, analysis_date = find_analysis_date(
        _aggregate_customer_months(orders), "last_order_date"
    )
    analysis_date_expr = date_literal(analysis_date)
    customer_window = "PARTITION BY user_id ORDER BY month"
    # Forward-fill each month's state until the customer's next month with orders.
    states = with_expressions(
        customer_months.filter(IS_CUSTOMER),
        cumulative_order_count=f"sum(orders) OVER ({customer_window})",
        customer_lifetime_value=cast_money(f"sum(revenue) OVER ({customer_window})"),
        holds_until=f"coalesce(date_sub(lead(month) OVER ({customer_window}), 1), {analysis_date_expr})",
    )
    month_offsets = f"explode(sequence(0, {calendar_month_diff('holds_until', 'month')})) AS months_later"
    snapshots = with_expressions(
        states.selectExpr("*", month_offsets),
        as_of_date=f"least(last_day(add_months(month, months_later)), {analysis_date_expr})",
    )
    history = snapshots.selectExpr(
        "user_id",
        "as_of_date",
        "cumulative_order_count",
        "customer_lifetime_value",
        "datediff(as_of_date, last_order_date) AS days_since_last_order",
    )
    return with_expressions(
        history, churn_status=churn_status(settings.churn_threshold_days)
    )


def build_cohorts(orders: DataFrame) -> DataFrame:
    """Compute retention and cumulative value by first-order month and cohort age in months."""
    customer_months = with_expressions(
        _aggregate_customer_months(orders.filter(IS_CUSTOMER)),
        cohort_month="min(month) OVER (PARTITION BY user_id)",
    )
    cohort_age = aliased_columns(
        months_since_first=calendar_month_diff("month", "cohort_month")
    )
    cohort_metrics = customer_months.groupBy("cohort_month", *cohort_age).agg(
        *aliased_columns(active_customers="count(*)", revenue=money_total("revenue"))
    )
    cohort_window = "OVER (PARTITION BY cohort_month ORDER BY months_since_first)"
    cumulative_metrics = with_expressions(
        cohort_metrics,
        cohort_size=f"first(active_customers) {cohort_window}",
        value=f"sum(revenue) {cohort_window}",
    )
    return cumulative_metrics.selectExpr(
        "cohort_month",
        "months_since_first",
        "cohort_size",
        "active_customers",
        "revenue",
        f"{percent('active_customers', 'cohort_size')} AS retention_percent",
        f"{ratio('value', 'cohort_size')} AS cumulative_value_per_customer",
    )


@job
def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number each customer's orders and compute the days since their previous order."""
    return build_order_sequence(
        aggregate_orders(read_unpriced_lines(spark, source_dir))
    )


@job
def customer_month_end_history(
    spark: SparkSession,
    source_dir: str,
    churn_threshold_days: int = ProfileSettings.churn_threshold_days,
) -> DataFrame:
    """Report month-end lifetime value and churn status per customer, including inactive months."""
    settings = ProfileSettings(churn_threshold_days=churn_threshold_days)
    return compute_month_end_states(read_orders(spark, source_dir), settings)


@job
def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report retention and value per customer for cohorts defined by first-order month."""
    return build_cohorts(read_orders(spark, source_dir))


def _aggregate_customer_months(orders: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and month, keeping per-customer window partitions small."""
    return orders.groupBy(
        "user_id", *aliased_columns(month=truncate_to_month("order_date"))
    ).agg(
        *aliased_columns(
            orders="count(*)",
            revenue=money_total("order_revenue"),
            last_order_date="max(order_date)",
        )
    )
