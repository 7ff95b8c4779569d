"""K-means clustering of customers by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.numbers import deterministic_mean
from tillhouse.gold.customers import (
    ProfileSettings,
    aggregate_by_customer,
    read_purchases,
    rfm_measures,
)
from tillhouse.models.kmeans import fit_centres, nearest_centre_expr
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.guards import require_positive
from tillhouse.registry import job
from tillhouse.storage.scratch import checkpoint_with_metrics

_CLUSTER_FEATURES = ("days_since_last_order", "rfm_frequency", "rfm_monetary")


def with_clusters(customers: DataFrame, count: int = 5) -> DataFrame:
    """Add a 1-based ``cluster`` ID for each customer.

    The features are heavy-tailed and have different units, so they are log-transformed and
    standardized before computing distances.
    """
    powers = {
        f"{name}_{n}": f"pow(log1p({name}), {n})"
        for name in _CLUSTER_FEATURES
        for n in (1, 2)
    }
    moment_exprs = {
        name: f"coalesce({deterministic_mean(power)}, 0D)"
        for name, power in powers.items()
    }
    customers, moments = checkpoint_with_metrics(customers, **moment_exprs)

    def standardize(name: str) -> str:
        mean = moments[f"{name}_1"]
        variance = moments[f"{name}_2"] - mean**2
        return (
            f"(log1p({name}) - {mean!r}D) / sqrt({variance!r}D)"
            if variance > 0
            else "0D"
        )

    features = {f"{name}_axis": standardize(name) for name in _CLUSTER_FEATURES}
    scaled = with_expressions(customers, **features)
    cluster_expr = nearest_centre_expr(
        list(features), fit_centres(scaled, list(features), count)
    )
    return scaled.selectExpr(*customers.columns, f"{cluster_expr} AS cluster")


@job
def rfm_customer_clusters(
    spark: SparkSession, source_dir: str, count: int = 5
) -> DataFrame:
    """Cluster customers by recency, frequency and spend to complement the rule-based segments."""
    require_positive(count=count)
    orders, analysis_date = read_purchases(spark, source_dir)
    measures = rfm_measures(analysis_date, ProfileSettings.rfm_lookback_days)
    return with_clusters(aggregate_by_customer(orders, **measures), count)
