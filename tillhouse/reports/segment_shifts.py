"""Customer tier migration over time and sensitivity of RFM segments to their parameters."""

import datetime
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.dates import date_literal
from tillhouse.functions.numbers import cast_money, money_total
from tillhouse.gold.customers import (
    LIFETIME_TOTALS,
    RFM_RANKINGS,
    aggregate_by_customer,
    read_purchases,
    rfm_measures,
    value_tier,
    with_segment,
)
from tillhouse.operators.guards import require_positive
from tillhouse.operators.quantiles import (
    Ranking,
    score_starts,
    tile_starts,
    with_rank_groups,
)
from tillhouse.registry import job
from tillhouse.reports.customer_value import AT_RISK_COUNT


def compute_tier_transitions(
    orders: DataFrame, analysis_date: datetime.date | None, days: int
) -> DataFrame:
    """Aggregate customers and revenue by their tier ``days`` ago (NONE if new) and current tier."""
    on_or_before_cutoff = (
        f"datediff({date_literal(analysis_date)}, order_date) >= {days:d}"
    )
    customers = aggregate_by_customer(
        orders,
        revenue_then=cast_money(f"sum(if({on_or_before_cutoff}, order_revenue, NULL))"),
        revenue_now=money_total("order_revenue"),
    )
    ranked = with_rank_groups(
        customers,
        "user_id",
        fifth_then=Ranking("revenue_then", tile_starts),
        fifth_now=Ranking("revenue_now", tile_starts),
    )
    tiers = aliased_columns(
        previous_tier=value_tier("fifth_then"), current_tier=value_tier("fifth_now")
    )
    return ranked.groupBy(*tiers).agg(
        *aliased_columns(
            customer_count="count(*)",
            previous_revenue=money_total("revenue_then"),
            current_revenue=money_total("revenue_now"),
        )
    )


def segments_by_setting(
    orders: DataFrame,
    analysis_date: datetime.date | None,
    lookbacks: Sequence[int] = (90, 180, 365),
    thresholds: Sequence[int] = (30, 45, 60, 90),
) -> DataFrame:
    """Summarize segments for every combination of RFM lookback and churn threshold.

    Customers are scored for all combinations with a single aggregation and a single sort.
    """
    measures = dict(LIFETIME_TOTALS)
    rankings = {"rfm_recency_score": RFM_RANKINGS["rfm_recency_score"]}
    for days in lookbacks:
        rfm = rfm_measures(analysis_date, days)
        measures["days_since_last_order"] = rfm.pop("days_since_last_order")
        for name, agg_expr in rfm.items():
            measures[f"{name}_{days}"] = agg_expr
            rankings[f"{name}_{days}_score"] = Ranking(f"{name}_{days}", score_starts)
    scored = with_rank_groups(
        aggregate_by_customer(orders, **measures), "user_id", **rankings
    )

    param_grid = [
        f"{days}, {threshold}, rfm_frequency_{days}_score, rfm_monetary_{days}_score"
        for days, threshold in product(lookbacks, thresholds)
    ]
    columns = "rfm_lookback_days, churn_threshold_days, rfm_frequency_score, rfm_monetary_score"
    scenarios = scored.selectExpr(
        "*", f"stack({len(param_grid)}, {', '.join(param_grid)}) AS ({columns})"
    )
    return (
        with_segment(scenarios)
        .groupBy("rfm_lookback_days", "churn_threshold_days", "customer_segment")
        .agg(
            *aliased_columns(
                customer_count="count(*)",
                at_risk_customer_count=AT_RISK_COUNT,
                total_lifetime_revenue=money_total("lifetime_revenue"),
            )
        )
    )


@job
def clv_tier_migration(
    spark: SparkSession, source_dir: str, days: int = 90
) -> DataFrame:
    """Count customer transitions between lifetime value tiers over the given number of days."""
    require_positive(days=days)
    return compute_tier_transitions(*read_purchases(spark, source_dir), days)


@job
def segment_parameter_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how the segments change with the RFM lookback and the churn threshold."""
    return segments_by_setting(*read_purchases(spark, source_dir))
