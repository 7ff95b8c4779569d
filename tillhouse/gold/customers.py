"""Daily customer lifetime value (CLV) and customer profiles.

A customer is a non-null ``user_id``. Metrics are relative to the analysis date, the latest
order date (including guest orders), so that results do not depend on when the job runs.
"""

import datetime
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import first_matching_label, aliased_columns
from tillhouse.functions.dates import date_literal
from tillhouse.functions.numbers import (
    cast_money,
    rounded_percent,
    rounded_ratio,
    subtotal,
)
from tillhouse.gold.facts import read_orders
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.guards import require_positive
from tillhouse.operators.quantiles import (
    Ranking,
    score_starts,
    tile_starts,
    with_rank_groups,
)
from tillhouse.registry import job
from tillhouse.storage.scratch import checkpoint_with_metrics

IS_CUSTOMER = "user_id IS NOT NULL"

LIFETIME_TOTALS = {
    "lifetime_order_count": "count(*)",
    "lifetime_revenue": cast_money(subtotal("order_revenue")),
}

RFM_RANKINGS = {
    "rfm_recency_score": Ranking("-days_since_last_order", score_starts),
    "rfm_frequency_score": Ranking("rfm_frequency", score_starts),
    "rfm_monetary_score": Ranking("rfm_monetary", score_starts),
}
VALUE_RANKING = Ranking("lifetime_revenue", tile_starts)

_CUMULATIVE_WINDOW = (
    "OVER (PARTITION BY user_id ORDER BY order_date ROWS UNBOUNDED PRECEDING)"
)


@dataclass(frozen=True)
class ProfileSettings:
    """Periods, in days, for RFM scoring, spend comparison and churn risk."""

    rfm_lookback_days: int = 365
    spend_period_days: int = 90
    churn_threshold_days: int = 45

    def __post_init__(self) -> None:
        require_positive(**asdict(self))


def find_analysis_date(
    df: DataFrame, order_date: str = "order_date"
) -> tuple[DataFrame, datetime.date | None]:
    """Checkpoint ``df`` and find its latest date in one pass. It must include guest orders."""
    df, metrics = checkpoint_with_metrics(df, latest=f"max({order_date})")
    return df, metrics["latest"]


def aggregate_customer_days(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue by ``user_id`` and date; guests share one row per date."""
    return orders.groupBy("user_id", "order_date").agg(
        *aliased_columns(
            daily_order_count="count(*)",
            daily_item_revenue=cast_money(subtotal("item_revenue")),
            daily_option_revenue=cast_money(subtotal("option_revenue")),
            daily_revenue=cast_money(subtotal("order_revenue")),
        )
    )


def with_running_totals(daily_totals: DataFrame) -> DataFrame:
    """Add running totals per customer. Each window partition has at most one row per date."""
    return with_expressions(
        daily_totals.filter(IS_CUSTOMER),
        cumulative_order_count=f"sum(daily_order_count) {_CUMULATIVE_WINDOW}",
        customer_lifetime_value=cast_money(f"sum(daily_revenue) {_CUMULATIVE_WINDOW}"),
    )


def build_daily_clv(
    daily_totals: DataFrame, analysis_date: datetime.date | None
) -> DataFrame:
    """Build ``customer_daily_clv`` from the output of :func:`aggregate_customer_days`."""
    return with_expressions(
        with_running_totals(daily_totals), analysis_date=date_literal(analysis_date)
    )


def aggregate_by_customer(orders: DataFrame, /, **measures: str) -> DataFrame:
    """Aggregate orders to one row per customer with the given measures."""
    return (
        orders.filter(IS_CUSTOMER).groupBy("user_id").agg(*aliased_columns(**measures))
    )


def lifetime_measures(analysis_date: datetime.date | None) -> dict[str, str]:
    """Return aggregate expressions for lifetime totals, order cadence and loyalty activity.

    The gaps between consecutive orders sum to the span from the first order to the last, so
    their mean can be computed without sorting.
    """
    as_of_date = date_literal(analysis_date)
    mean_gap = rounded_ratio(
        "datediff(max(order_date), min(order_date))", "count(*) - 1"
    )
    return {
        "first_order_timestamp": "min(creation_time_utc)",
        "last_order_timestamp": "max(creation_time_utc)",
        **LIFETIME_TOTALS,
        "average_order_value": rounded_ratio(subtotal("order_revenue"), "count(*)"),
        "average_gap_days": f"double({mean_gap})",
        "analysis_date": as_of_date,
        "days_since_last_order": f"datediff({as_of_date}, max(order_date))",
        "loyalty_activity_group": first_matching_label(
            {"HAS_LOYALTY_ACTIVITY": "bool_or(is_loyalty)"}, "NO_LOYALTY_ACTIVITY"
        ),
    }


def spend_change_measures(
    analysis_date: datetime.date | None, days: int
) -> dict[str, str]:
    """Return aggregate expressions comparing spend in the last ``days`` with the prior period."""
    age = f"datediff({date_literal(analysis_date)}, order_date)"
    recent = cast_money(subtotal("order_revenue", f"{age} < {days}"))
    prior = cast_money(
        subtotal("order_revenue", f"{age} >= {days} AND {age} < {2 * days}")
    )
    return {
        "recent_period_revenue": recent,
        "prior_period_revenue": prior,
        "spend_change_percent": rounded_percent(f"{recent} - {prior}", prior),
        "spend_change_status": first_matching_label(
            {"COMPARABLE": f"{prior} > 0"}, "NO_PRIOR_PERIOD_SPEND"
        ),
    }


def rfm_measures(
    analysis_date: datetime.date | None, lookback_days: int
) -> dict[str, str]:
    """Return RFM aggregate expressions. The lookback limits frequency and spend, not recency."""
    as_of_date = date_literal(analysis_date)
    in_lookback = f"datediff({as_of_date}, order_date) < {lookback_days}"
    return {
        "days_since_last_order": f"datediff({as_of_date}, max(order_date))",
        "rfm_frequency": f"count_if({in_lookback})",
        "rfm_monetary": cast_money(subtotal("order_revenue", in_lookback)),
    }


def value_tier(quintile: str) -> str:
    """Map a lifetime revenue quintile to HIGH (5), MEDIUM (2-4) or LOW (1); NONE if unranked."""
    tiers = {
        "HIGH": f"{quintile} = 5",
        "MEDIUM": f"{quintile} > 1",
        "LOW": f"{quintile} = 1",
    }
    return first_matching_label(tiers, "NONE")


def churn_status(threshold_days: int | str) -> str:
    """Return AT_RISK if the days since the last order exceed the threshold, otherwise ACTIVE."""
    return first_matching_label(
        {"AT_RISK": f"days_since_last_order > {threshold_days}"}, "ACTIVE"
    )


def with_segment(scored_df: DataFrame) -> DataFrame:
    """Add churn status and segment. VIP takes precedence, so a VIP can also be AT_RISK."""
    is_inactive = "days_since_last_order > churn_threshold_days"
    segments = {
        "VIP": f"least({', '.join(RFM_RANKINGS)}) >= 4",
        "CHURN_RISK": is_inactive,
        "NEW_CUSTOMER": "lifetime_order_count = 1",
    }
    return with_expressions(
        scored_df,
        churn_status=churn_status("churn_threshold_days"),
        customer_segment=first_matching_label(segments, "OTHER_ACTIVE"),
    )


def customer_profile(
    orders: DataFrame, analysis_date: datetime.date | None, settings: ProfileSettings
) -> DataFrame:
    """Build ``customer_profile`` with one aggregation of the orders and one shared ranking step."""
    measures = (
        lifetime_measures(analysis_date)
        | spend_change_measures(analysis_date, settings.spend_period_days)
        | rfm_measures(analysis_date, settings.rfm_lookback_days)
    )
    scored_df = with_rank_groups(
        aggregate_by_customer(orders, **measures),
        "user_id",
        **RFM_RANKINGS,
        clv_quintile=VALUE_RANKING,
    )
    parameters = {name: str(days) for name, days in asdict(settings).items()}
    segmented_df = with_segment(
        with_expressions(scored_df, clv_tier=value_tier("clv_quintile"), **parameters)
    )
    return segmented_df.selectExpr(f"* EXCEPT ({', '.join(parameters)})", *parameters)


def with_value_tier(customers: DataFrame) -> DataFrame:
    """Add the exact ``lifetime_revenue`` quintile and its tier, breaking ties by ``user_id``."""
    ranked_df = with_rank_groups(customers, "user_id", clv_quintile=VALUE_RANKING)
    return with_expressions(ranked_df, clv_tier=value_tier("clv_quintile"))


def read_purchases(
    spark: SparkSession, source_dir: str, *extra_columns: str
) -> tuple[DataFrame, datetime.date | None]:
    """Read each order's customer, date and revenue, and return them with the analysis date."""
    orders = read_orders(spark, source_dir)
    return find_analysis_date(
        orders.selectExpr("user_id", "order_date", "order_revenue", *extra_columns)
    )


@job
def gold_customer_daily_clv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute revenue and cumulative lifetime value per customer and order date."""
    return build_daily_clv(
        *find_analysis_date(aggregate_customer_days(read_orders(spark, source_dir)))
    )


@job
def gold_customer_profile(
    spark: SparkSession,
    source_dir: str,
    rfm_lookback_days: int = ProfileSettings.rfm_lookback_days,
    spend_period_days: int = ProfileSettings.spend_period_days,
    churn_threshold_days: int = ProfileSettings.churn_threshold_days,
) -> DataFrame:
    """Compute lifetime measures, spend change, RFM scores, tier, churn and segment per customer."""
    settings = ProfileSettings(
        rfm_lookback_days, spend_period_days, churn_threshold_days
    )
    orders, analysis_date = read_purchases(
        spark, source_dir, "creation_time_utc", "is_loyalty"
    )
    return customer_profile(orders, analysis_date, settings)


@job
def customer_lifetime_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each customer's lifetime totals, order cadence, recency and loyalty activity."""
    orders, analysis_date = read_purchases(
        spark, source_dir, "creation_time_utc", "is_loyalty"
    )
    return aggregate_by_customer(orders, **lifetime_measures(analysis_date))


@job
def customer_spend_change(
    spark: SparkSession,
    source_dir: str,
    spend_period_days: int = ProfileSettings.spend_period_days,
) -> DataFrame:
    """Compare each customer's spend in the latest period with the prior period."""
    settings = ProfileSettings(spend_period_days=spend_period_days)
    orders, analysis_date = read_purchases(spark, source_dir)
    return aggregate_by_customer(
        orders, **spend_change_measures(analysis_date, settings.spend_period_days)
    )


@job
def customer_rfm_scores(
    spark: SparkSession,
    source_dir: str,
    rfm_lookback_days: int = ProfileSettings.rfm_lookback_days,
) -> DataFrame:
    """Score recency, frequency and spend from 1 to 5 by exact rank among all customers."""
    settings = ProfileSettings(rfm_lookback_days=rfm_lookback_days)
    orders, analysis_date = read_purchases(spark, source_dir)
    customers = aggregate_by_customer(
        orders, **rfm_measures(analysis_date, settings.rfm_lookback_days)
    )
    return with_rank_groups(customers, "user_id", **RFM_RANKINGS)


@job
def customer_clv_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split customers into exact quintiles by lifetime revenue and assign CLV tiers."""
    customers = aggregate_by_customer(read_orders(spark, source_dir), **LIFETIME_TOTALS)
    return with_value_tier(customers.drop("lifetime_order_count"))
