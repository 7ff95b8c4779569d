"""Tests for models on holdout periods, including data leakage and partitioning independence."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests.compare import run_reference_sql, collect_tuples
from tests.rows import NOON, line, write_source
from tillhouse.cross_checks import prepend_ctes
from tillhouse.gold.customers import read_purchases
from tillhouse.models.customer_clusters import rfm_customer_clusters, with_clusters
from tillhouse.models.customer_outlook import (
    churn_prediction,
    future_spend_prediction,
    predict_churn,
    predict_spend,
)
from tillhouse.models.sales_forecast import (
    forecast,
    aggregate_daily_revenue,
    location_sales_forecast,
)
from tillhouse.operators.frames import with_expressions

RFM_COLUMNS = ["days_since_last_order", "rfm_frequency", "rfm_monetary"]


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def orders(source):
    """Return all orders with their age in days as of the analysis date."""
    return get_reference_df(
        source,
        """SELECT user_id, restaurant_id, order_revenue::DOUBLE AS revenue,
            max(order_date) OVER () - order_date AS age
        FROM gold_fact_order""",
    )


def get_reference_df(source, sql):
    columns, rows = run_reference_sql(source, prepend_ctes(sql))
    return pd.DataFrame(rows, columns=[name for name, _ in columns])


def numbers(df, *key_columns):
    pandas_df = pd.DataFrame(collect_tuples(df), columns=df.columns)
    return pandas_df.set_index(list(key_columns)).sort_index().astype(float)


def area_under_curve(scores, labels):
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels == 1].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / (positive_count * (len(labels) - positive_count))


def assert_good_clusters(customers, baseline_labels):
    log_rfm = np.log1p(customers[RFM_COLUMNS])
    features = ((log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)).loc[
        :, log_rfm.nunique() > 1
    ]
    centroids = features.groupby(customers.cluster).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (squared_distances.argmin(axis=1) + 1 == customers.cluster).mean() >= 0.98
    assert compute_inertia(customers.cluster) <= compute_inertia(baseline_labels)
    assert customers.groupby(RFM_COLUMNS).cluster.nunique().max() == 1


def test_forecast_preserves_weekly_seasonality_with_outlier_or_new_location(spark):
    def get_baseline_revenue(day):
        return 400 if day.weekday() == 4 else 100

    dates = [NOON.date() - timedelta(age) for age in range(200)]
    sales = [
        ("old", day, 10**7 if day == dates[9] else get_baseline_revenue(day))
        for day in dates
    ]
    sales += [("new", day, get_baseline_revenue(day)) for day in dates[:7]]
    sales_df = spark.createDataFrame(
        sales, "restaurant_id string, order_date date, revenue int"
    )
    rows = forecast(sales_df, NOON.date(), 2).collect()
    assert len(rows) == 28
    assert all(
        revenue == pytest.approx(get_baseline_revenue(day), rel=0.01)
        for _, day, revenue in rows
    )


def test_forecast_uses_weekly_seasonality_from_over_a_year_ago(spark):
    def forecast_friday_revenue(old_friday_revenue):
        revenues = dict.fromkeys(range(371, 600, 7), old_friday_revenue)
        sales = [
            ("a", NOON.date() - timedelta(age), revenues.get(age, 100))
            for age in range(600)
        ]
        sales_df = spark.createDataFrame(
            sales, "restaurant_id string, order_date date, revenue int"
        )
        return max(
            row.forecast_revenue for row in forecast(sales_df, NOON.date(), 1).collect()
        )

    assert (
        forecast_friday_revenue(100) == pytest.approx(100)
        and forecast_friday_revenue(400) > 115
    )


@pytest.mark.parametrize("predict", [predict_churn, predict_spend])
def test_training_includes_purchases_from_years_ago(spark, data_dir, predict):
    purchases_df, latest_date = read_purchases(spark, str(data_dir / "sf0.001"))
    churned_df = with_expressions(purchases_df, user_id="concat('former-', user_id)")

    def get_predictions(days_ago):
        """Predict with churned customers added, varying only the date of their middle order."""
        age_expr = f"explode(array(1400, {days_ago}, 900))"
        old_orders_df = with_expressions(
            with_expressions(churned_df, age=age_expr),
            order_date=f"DATE'{latest_date}' - age",
        ).drop("age")
        predictions_df = predict(
            purchases_df.union(old_orders_df), latest_date, 45
        ).where("user_id NOT LIKE 'former-%'")
        return {row[0]: row[-1] for row in predictions_df.collect()}

    assert get_predictions(1399) != get_predictions(1100)


def test_finds_five_clusters_with_outlier_and_constant_features(spark):
    rows = [(f"{i:03}", 3, 1, 100 + i / 100) for i in range(150)] + [
        ("whale", 3, 1, 1e9)
    ]
    customers_df = spark.createDataFrame(rows, ["user_id", *RFM_COLUMNS])
    clustered = numbers(with_clusters(customers_df), "user_id")
    assert_good_clusters(clustered, np.arange(len(rows)) * 5 // len(rows))
    assert numbers(with_clusters(customers_df.repartition(3)), "user_id").equals(
        clustered
    )


@pytest.mark.parametrize(
    "predict",
    [
        lambda df, cutoff: predict_churn(df, cutoff, 45).drop("churned"),
        lambda df, cutoff: predict_spend(df, cutoff, 45).drop("actual_revenue"),
        lambda df, cutoff: forecast(aggregate_daily_revenue(df), cutoff, 2),
    ],
    ids=["churn", "spend", "sales"],
)
def test_predictions_are_independent_of_holdout_orders_and_partitioning(
    spark, data_dir, predict
):
    purchases_df, latest_date = read_purchases(spark, str(data_dir / "sf0.001"))
    cutoff = latest_date - timedelta(45)
    holdout_df = with_expressions(purchases_df, order_date=f"DATE'{latest_date}'")
    modified_df = purchases_df.union(holdout_df).repartition(5)
    expected, actual = (
        sorted(
            collect_tuples(
                predict(
                    with_expressions(df, restaurant_id="right(user_id, 1)").dropna(),
                    cutoff,
                )
            )
        )
        for df in (purchases_df, modified_df)
    )
    assert expected and actual == expected


@pytest.mark.parametrize(
    ("model", "highest"),
    [
        (churn_prediction, 1),
        (future_spend_prediction, 1e18),
        (location_sales_forecast, 1e18),
        (rfm_customer_clusters, 5),
    ],
)
def test_predictions_stay_in_range_with_sparse_history(
    spark, awkward_dir, empty_dir, tmp_path, model, highest
):
    single_customer_dir = write_source(
        tmp_path, order_items=[line("a", days_ago=90), line("guest", user_id=None)]
    )
    assert model(spark, empty_dir).isEmpty()
    with pytest.raises(ValueError, match="positive whole number"):
        model(spark, single_customer_dir, 0)
    for source_dir in (single_customer_dir, awkward_dir):
        predictions = [row[-1] for row in model(spark, source_dir).collect()]
        assert predictions and all(
            0 <= prediction <= highest for prediction in predictions
        )
