"""Predicts customer churn and future spend.

Models train on point-in-time customer snapshots, each labelled with the outcome of the following
period. The jobs hold out the latest period, so every prediction is returned alongside the
actual outcome.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions import aliased_columns
from tillhouse.functions.dates import date_literal
from tillhouse.functions.numbers import cast_money, subtotal
from tillhouse.gold.customers import IS_CUSTOMER, ProfileSettings, read_purchases
from tillhouse.models.regression import fit_amount, fit_probability
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.guards import require_positive
from tillhouse.registry import job
from tillhouse.storage.scratch import checkpoint

# Sample weights decay exponentially with age, halving every year.
HALF_LIFE_DAYS = 365

_ACTIVITY_FEATURES = ("days_idle", "days_known", "recent_orders", "yearly_orders")
_SPENDING_FEATURES = ("days_idle", "recent_orders", "yearly_orders", "yearly_revenue")


def build_customer_features(
    orders: DataFrame, cutoff: date | None, days: int
) -> DataFrame:
    """Build features and next-period labels for every ``period`` since a customer's first order.

    Period 0 ends at the cutoff, and earlier periods have higher numbers. Orders are pre-aggregated,
    so even high-volume customers have one row per period. Only the two ``next_`` columns of
    period 0 depend on orders after the cutoff.
    """
    age_expr = f"datediff({date_literal(cutoff)}, order_date)"
    period_totals = (
        orders.filter(f"{IS_CUSTOMER} AND {age_expr} >= {-days}")
        .groupBy("user_id", *aliased_columns(active=f"int(floor({age_expr} / {days}))"))
        .agg(
            *aliased_columns(
                orders="count(*)",
                revenue=subtotal("order_revenue"),
                latest=f"min({age_expr})",
                earliest=f"max({age_expr})",
            )
        )
    )
    window = "OVER (PARTITION BY user_id ORDER BY active DESC)"
    period_ranges = with_expressions(
        period_totals,
        earliest=f"max(earliest) {window}",
        idle_until=f"lead(active, 1, -2) {window} + 1",
    )
    periods = with_expressions(
        with_expressions(period_ranges, period="explode(sequence(active, idle_until))"),
        orders="if(period = active, orders, 0)",
        revenue="if(period = active, revenue, 0)",
    )
    window = "PARTITION BY user_id ORDER BY period DESC"
    trailing_year_window = (
        f"OVER ({window} ROWS {max(round(365 / days) - 1, 0)} PRECEDING)"
    )
    output_columns = aliased_columns(
        days_idle=f"latest - period * {days}",
        days_known=f"earliest - period * {days}",
        recent_orders="orders",
        yearly_orders=f"sum(orders) {trailing_year_window}",
        recent_revenue=cast_money("revenue"),
        yearly_revenue=f"sum(double(revenue)) {trailing_year_window}",
        next_orders=f"lead(orders) OVER ({window})",
        next_revenue=cast_money(f"lead(revenue) OVER ({window})"),
        weight=f"pow(0.5, period * {days} / {HALF_LIFE_DAYS})",
    )
    return checkpoint(
        periods.select("user_id", "period", *output_columns).filter("period >= 0")
    )


def predict_churn(orders: DataFrame, cutoff: date | None, days: int) -> DataFrame:
    """Predict each customer's probability of placing no order in the ``days`` after the cutoff."""
    snapshots = build_customer_features(orders, cutoff, days)
    probability_expr = fit_probability(
        snapshots.filter("period > 0"), _ACTIVITY_FEATURES, "next_orders = 0"
    )
    return snapshots.filter("period = 0").select(
        "user_id",
        "days_idle",
        *aliased_columns(churned="next_orders = 0", churn_probability=probability_expr),
    )


def predict_spend(orders: DataFrame, cutoff: date | None, days: int) -> DataFrame:
    """Predict each customer's typical spend in the ``days`` after the cutoff.

    The model is fitted on a log scale, so predictions are suitable for ranking customers, but
    their sum underestimates the expected total.
    """
    snapshots = build_customer_features(orders, cutoff, days)
    spend_expr = fit_amount(
        snapshots.filter("period > 0"), _SPENDING_FEATURES, "next_revenue"
    )
    output_columns = aliased_columns(
        previous_revenue="recent_revenue",
        actual_revenue="next_revenue",
        predicted_revenue=spend_expr,
    )
    return snapshots.filter("period = 0").select("user_id", *output_columns)


@job
def churn_prediction(
    spark: SparkSession,
    source_dir: str,
    days: int = ProfileSettings.churn_threshold_days,
) -> DataFrame:
    """Train a customer churn model and backtest it on the latest period."""
    return predict_churn(*_read_orders_with_cutoff(spark, source_dir, days), days)


@job
def future_spend_prediction(
    spark: SparkSession, source_dir: str, days: int = ProfileSettings.spend_period_days
) -> DataFrame:
    """Train a model of next-period customer spend and backtest it on the latest period."""
    return predict_spend(*_read_orders_with_cutoff(spark, source_dir, days), days)


def _read_orders_with_cutoff(
    spark: SparkSession, source_dir: str, days: int
) -> tuple[DataFrame, date | None]:
    """Return all orders and the cutoff date that holds out the latest ``days`` for evaluation."""
    require_positive(days=days)
    orders, analysis_date = read_purchases(spark, source_dir)
    return orders, analysis_date and analysis_date - timedelta(days)
