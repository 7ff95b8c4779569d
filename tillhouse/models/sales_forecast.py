"""Forecasts each location's daily revenue as its recent level times chain-wide weekly seasonality.

Both are estimated on the square root of daily revenue. That keeps one catering order from inflating
a small location's forecast, and targets the typical day rather than the mean.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions import aliased_columns
from tillhouse.functions.dates import date_literal
from tillhouse.functions.numbers import money_total, deterministic_sum, total
from tillhouse.gold.customers import find_analysis_date
from tillhouse.gold.facts import read_orders
from tillhouse.operators.frames import with_expressions, union_by_name
from tillhouse.operators.guards import require_positive
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.registry import job

# Half-lives, in days, of the exponential decay applied to past observations.
LEVEL_HALF_LIFE = 21
SEASONALITY_HALF_LIFE = 182

BASELINE_WEEKS = 4

# A day is an outlier, and is progressively downweighted, once its activity exceeds this multiple of
# the median for the same weekday in the surrounding weeks.
OUTLIER_ACTIVITY_FACTOR = 3
_WINDOW_RADIUS_WEEKS = 13


def aggregate_daily_revenue(orders: DataFrame) -> DataFrame:
    """Return total ``revenue`` per location and order date."""
    revenue = aliased_columns(revenue=money_total("order_revenue"))
    return orders.groupBy("restaurant_id", "order_date").agg(*revenue)


def forecast(daily_revenue: DataFrame, cutoff: date | None, weeks: int) -> DataFrame:
    """Forecast daily revenue after the cutoff for every location with orders up to that date."""
    history = _with_age(daily_revenue, cutoff).filter("age >= 0")
    chain_days = broadcast_if_small(_aggregate_chain_days(history))
    seasonality = broadcast_if_small(chain_days.select("weekday", "rhythm").distinct())

    # From a location's first order on, days without orders count as 0 if the chain was open.
    level_expr = (
        f"try_divide({deterministic_sum('sqrt(revenue) * weight')}, max(exposure))"
    )
    levels = (
        history.join(chain_days, "age")
        .groupBy("restaurant_id")
        .agg(*aliased_columns(level=level_expr))
    )
    horizon = with_expressions(levels, ahead=f"explode(sequence(1, {7 * weeks:d}))")
    return horizon.join(seasonality, expr("weekday = pmod(-ahead, 7)"), "left").select(
        "restaurant_id",
        *aliased_columns(
            sales_date=f"date_add({date_literal(cutoff)}, ahead)",
            forecast_revenue="coalesce(pow(level * rhythm, 2), 0)",
        ),
    )


def backtest(daily_revenue: DataFrame, cutoff: date | None, weeks: int) -> DataFrame:
    """Compare the forecast with actual revenue and a recent same-weekday average baseline."""
    revenue_with_age = _with_age(daily_revenue, cutoff)
    actuals = revenue_with_age.filter("age < 0").selectExpr(
        "restaurant_id", "order_date AS sales_date", "revenue"
    )
    baseline = (
        revenue_with_age.filter(f"age BETWEEN 0 AND {7 * BASELINE_WEEKS - 1}")
        .selectExpr("*", f"explode(sequence(7 - age % 7, {7 * weeks:d}, 7)) AS ahead")
        .select(
            "restaurant_id",
            *aliased_columns(sales_date="order_date + age + ahead", earlier="revenue"),
        )
    )
    aggregates = aliased_columns(
        actual_revenue=money_total("revenue"),
        baseline_revenue=f"double({total('earlier')}) / {BASELINE_WEEKS}",
        forecast_revenue="max(forecast_revenue)",
    )
    combined = union_by_name(
        [forecast(daily_revenue, cutoff, weeks), actuals, baseline]
    )
    comparison = combined.groupBy("restaurant_id", "sales_date").agg(*aggregates)
    return comparison.filter("forecast_revenue IS NOT NULL")


@job
def location_sales_forecast(
    spark: SparkSession, source_dir: str, weeks: int = 4
) -> DataFrame:
    """Forecast each location's daily revenue and backtest it on the latest weeks."""
    require_positive(weeks=weeks)
    daily_revenue, analysis_date = find_analysis_date(
        aggregate_daily_revenue(read_orders(spark, source_dir))
    )
    return backtest(
        daily_revenue, analysis_date and analysis_date - timedelta(weeks=weeks), weeks
    )


def _with_age(daily_revenue: DataFrame, cutoff: date | None) -> DataFrame:
    return with_expressions(
        daily_revenue, age=f"datediff({date_literal(cutoff)}, order_date)"
    )


def _aggregate_chain_days(history: DataFrame) -> DataFrame:
    """Aggregate to one chain-wide row per date with sales, which bounds the window sizes.

    ``rhythm`` is the chain's typical activity on that weekday, ``weight`` is the day's weight in
    the level estimate, and ``exposure`` is the sum of ``weight * rhythm`` from then to the cutoff.
    """
    activity = aliased_columns(activity=deterministic_sum("sqrt(revenue)"))
    daily_activity = history.groupBy("age", *aliased_columns(weekday="age % 7")).agg(
        *activity
    )
    weekday_window = "OVER (PARTITION BY weekday ORDER BY age ROWS BETWEEN {0} PRECEDING AND {0} FOLLOWING)"
    rolling_median = (
        f"percentile(activity, 0.5) {weekday_window.format(_WINDOW_RADIUS_WEEKS)}"
    )
    outlier_weight = f"least(1, pow(try_divide({OUTLIER_ACTIVITY_FACTOR} * {rolling_median}, activity), 4))"
    seasonal_weight = f"trust * pow(0.5, age / {SEASONALITY_HALF_LIFE})"
    full_window = weekday_window.format("UNBOUNDED")
    weighted = with_expressions(
        with_expressions(daily_activity, trust=outlier_weight),
        rhythm=f"try_divide(sum({seasonal_weight} * activity) {full_window}, sum({seasonal_weight}) {full_window})",
        weight=f"trust * pow(0.5, age / {LEVEL_HALF_LIFE})",
    )
    return with_expressions(
        weighted, exposure="sum(weight * rhythm) OVER (ORDER BY age)"
    )
