"""Linear and logistic regression on log-transformed counts and amounts.

Training is distributed with MLlib and uses all examples, weighted by the ``weight`` column.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from tillhouse.functions import aliased_columns
from tillhouse.storage.scratch import checkpoint_with_metrics

# Just enough regularization to keep coefficients finite under collinearity or perfect separation.
_FIT_PARAMS = {"weightCol": "weight", "regParam": 1e-4}

# Round coefficients, because their later digits depend on task completion order.
_DECIMALS = 4


def fit_probability(examples: DataFrame, features: Sequence[str], event: str) -> str:
    """Fit an event's probability as a SQL expression; use its smoothed rate if it never varies."""
    training_df, stats = _prepare_training_data(examples, features, f"double({event})")
    if stats["least"] == stats["greatest"]:
        return (
            f"{(stats['least'] * stats['examples'] + 1) / (stats['examples'] + 2)!r}D"
        )
    model = LogisticRegression(**_FIT_PARAMS).fit(training_df)
    return f"1 / (1 + exp(-({_linear_predictor_expr(model, features)})))"


def fit_amount(examples: DataFrame, features: Sequence[str], amount: str) -> str:
    """Fit on the log amount and return a SQL expression for the typical amount, floored at 0."""
    training_df, stats = _prepare_training_data(examples, features, f"log1p({amount})")
    if stats["least"] == stats["greatest"]:
        return f"expm1({stats['least']!r}D)"
    model = LinearRegression(**_FIT_PARAMS, solver="normal").fit(training_df)
    return f"expm1(greatest({_linear_predictor_expr(model, features)}, 0D))"


def _prepare_training_data(
    examples: DataFrame, features: Sequence[str], label: str
) -> tuple[DataFrame, dict]:
    log_features = {name: f"log1p({name})" for name in features}
    df, stats = checkpoint_with_metrics(
        examples.select("weight", *aliased_columns(**log_features, label=label)),
        examples="count(*)",
        least="coalesce(min(label), 0)",
        greatest="coalesce(max(label), 0)",
    )
    return (
        VectorAssembler(inputCols=list(features), outputCol="features").transform(df),
        stats,
    )


def _linear_predictor_expr(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> str:
    """Return the linear predictor as a SQL expression, so scoring stays in whole-stage codegen."""
    terms = ["1", *(f"log1p({name})" for name in features)]
    coefficients = [model.intercept, *model.coefficients]
    return " + ".join(
        f"{coef:.{_DECIMALS}f}D * {term}" for coef, term in zip(coefficients, terms)
    )
