"""Reports on customer lifetime value (CLV), RFM segments and churn risk."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from tillhouse.functions import aliased_columns
from tillhouse.functions.dates import date_literal
from tillhouse.functions.numbers import money_total, rounded_mean, rounded_percent
from tillhouse.gold.customers import (
    IS_CUSTOMER,
    LIFETIME_TOTALS,
    ProfileSettings,
    churn_status,
    aggregate_customer_days,
    find_analysis_date,
    gold_customer_profile,
    aggregate_by_customer,
    read_purchases,
    with_running_totals,
    with_value_tier,
)
from tillhouse.gold.facts import read_orders
from tillhouse.operators.frames import with_expressions, with_grand_totals
from tillhouse.registry import job
from tillhouse.sources.tables import read_gold

AT_RISK_COUNT = "count_if(churn_status = 'AT_RISK')"


def summarize_tiers(customers_df: DataFrame) -> DataFrame:
    """Return customer count, mean orders, revenue and revenue share per CLV tier, highest first."""
    tiers_df = customers_df.groupBy("clv_tier").agg(
        *aliased_columns(
            customer_count="count(*)",
            average_orders=rounded_mean("lifetime_order_count"),
            average_lifetime_revenue=rounded_mean("lifetime_revenue"),
            total_lifetime_revenue=money_total("lifetime_revenue"),
        )
    )
    shares_df = with_expressions(
        with_grand_totals(tiers_df, _all="sum(total_lifetime_revenue)"),
        identified_revenue_percent=rounded_percent("total_lifetime_revenue", "_all"),
    )
    tier_order = expr("array_position(array('HIGH', 'MEDIUM', 'LOW'), clv_tier)")
    return shares_df.drop("_all").orderBy(tier_order)


def get_top_customers(customers_df: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` customers by lifetime revenue, breaking ties by ``user_id``."""
    return customers_df.orderBy(desc("lifetime_revenue"), "user_id").limit(count)


def top_customers(profile_df: DataFrame, count: int = 20) -> DataFrame:
    """Report the top customers by CLV, with tiers and segments computed across all customers."""
    return get_top_customers(profile_df, count).selectExpr(
        "user_id",
        "clv_tier",
        "customer_segment",
        "churn_status",
        "lifetime_order_count",
        "lifetime_revenue",
        "average_order_value",
        "days_since_last_order",
        "first_order_timestamp",
        "last_order_timestamp",
    )


def get_top_customer_history(
    customers_df: DataFrame, daily_clv_df: DataFrame
) -> DataFrame:
    """Return daily and cumulative orders and revenue for the customer with the highest CLV."""
    return _select_daily_history(daily_clv_df.filter(_is_top_customer(customers_df)))


def get_top_customer_history_from_orders(orders_df: DataFrame) -> DataFrame:
    """Compute :func:`get_top_customer_history` directly from orders, scanning them twice."""
    customer_orders_df = orders_df.filter(
        _is_top_customer(aggregate_by_customer(orders_df, **LIFETIME_TOTALS))
    )
    return _select_daily_history(
        with_running_totals(aggregate_customer_days(customer_orders_df))
    )


def summarize_segments(profile_df: DataFrame) -> DataFrame:
    """Return size, churn risk, revenue and mean RFM scores per segment, highest revenue first."""
    segments_df = profile_df.groupBy("customer_segment").agg(
        *aliased_columns(
            customer_count="count(*)",
            at_risk_customer_count=AT_RISK_COUNT,
            average_days_since_last_order=rounded_mean("days_since_last_order"),
            average_lifetime_orders=rounded_mean("lifetime_order_count"),
            total_lifetime_revenue=money_total("lifetime_revenue"),
            average_lifetime_revenue=rounded_mean("lifetime_revenue"),
            average_recency_score=rounded_mean("rfm_recency_score"),
            average_frequency_score=rounded_mean("rfm_frequency_score"),
            average_monetary_score=rounded_mean("rfm_monetary_score"),
        )
    )
    return segments_df.orderBy(desc("total_lifetime_revenue"), "customer_segment")


def compute_customer_kpis(customers_df: DataFrame) -> DataFrame:
    """Return one row with total, active and at-risk customer counts, mean CLV and mean orders."""
    return customers_df.agg(
        *aliased_columns(
            identified_customers="count(*)",
            at_risk_customers=AT_RISK_COUNT,
            active_customers=f"count(*) - {AT_RISK_COUNT}",
            average_customer_value=rounded_mean("lifetime_revenue"),
            average_lifetime_orders=rounded_mean("lifetime_order_count"),
        )
    )


@job
def clv_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize customers, orders, revenue and revenue share by CLV tier."""
    if profile_df := read_gold(spark, source_dir, "customer_profile"):
        return summarize_tiers(profile_df)
    customers_df = aggregate_by_customer(
        read_orders(spark, source_dir), **LIFETIME_TOTALS
    )
    return summarize_tiers(with_value_tier(customers_df))


@job
def top_customers_by_clv(
    spark: SparkSession, source_dir: str, count: int = 20
) -> DataFrame:
    """List the top customers by lifetime revenue, with tier, segment and churn status."""
    return top_customers(_read_profile(spark, source_dir), count)


@job
def top_customer_clv_evolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the top customer's daily and cumulative orders and revenue by order date."""
    orders_df, _ = read_purchases(spark, source_dir, "item_revenue", "option_revenue")
    return get_top_customer_history_from_orders(orders_df)


@job
def rfm_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize size, churn risk, revenue and mean RFM scores by customer segment."""
    return summarize_segments(_read_profile(spark, source_dir))


@job
def dashboard_customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute customer KPIs, including active and at-risk counts and mean CLV."""
    if profile_df := read_gold(spark, source_dir, "customer_profile"):
        return compute_customer_kpis(profile_df)
    metric_cols = aliased_columns(**LIFETIME_TOTALS, last_order_date="max(order_date)")
    user_totals_df = read_orders(spark, source_dir).groupBy("user_id").agg(*metric_cols)
    user_totals_df, analysis_date = find_analysis_date(
        user_totals_df, "last_order_date"
    )
    recency_expr = f"datediff({date_literal(analysis_date)}, last_order_date)"
    customers_df = with_expressions(
        user_totals_df.filter(IS_CUSTOMER), days_since_last_order=recency_expr
    )
    status_expr = churn_status(ProfileSettings.churn_threshold_days)
    return compute_customer_kpis(
        with_expressions(customers_df, churn_status=status_expr)
    )


def _read_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    stored_df = read_gold(spark, source_dir, "customer_profile")
    return stored_df or gold_customer_profile(spark, source_dir)


def _is_top_customer(customers_df: DataFrame) -> Column:
    """Match the top customer by literal ID, which allows predicate pushdown, unlike a join."""
    return col("user_id").isin(
        [row.user_id for row in get_top_customers(customers_df, 1).collect()]
    )


def _select_daily_history(daily_clv_df: DataFrame) -> DataFrame:
    return daily_clv_df.select(
        "user_id",
        "order_date",
        "daily_order_count",
        "daily_revenue",
        "cumulative_order_count",
        "customer_lifetime_value",
    ).orderBy("order_date")
