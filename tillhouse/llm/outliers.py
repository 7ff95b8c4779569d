"""Fits minimum covariance determinant (MCD) estimates for any number of groups, without sampling.

Starting from the medians, each concentration step refits a group on the rows closest to its current
estimate, which lowers the determinant; see Rousseeuw and Van Driessen, "A Fast Algorithm for the
Minimum Covariance Determinant Estimator" (1999). Each step is one aggregation: moments are summed
into narrow distance buckets, which are then selected in order of increasing distance. A group's
rows are therefore never sorted or collected, regardless of its size.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.functions import aliased_columns
from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.llm.batches import Columns, map_batches
from tillhouse.operators.frames import with_expressions
from tillhouse.operators.joins import broadcast_if_small

MAX_ITERATIONS = 30

# A group has converged when a step lowers its log-determinant by less than this.
_TOLERANCE = 0.01

# Eight buckets per doubling of the squared distance, from 2^-12 to 2^12.
_DISTANCE_BUCKET = "int(floor(8 * log2(least(greatest(distance, 1 / 4096D), 4096D))))"

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_ESTIMATE_SCHEMA = (
    "peers bigint, centre array<double>, whitening array<double>, "
    "log_determinant double, progress double"
)


def fit_robust_covariance(
    points: DataFrame, resolutions: Sequence[float], support: float
) -> DataFrame:
    """Estimate the centre and covariance of the vectors ``x`` per group, with join key ``peers``.

    Each estimate uses the most concentrated ``support`` fraction of its group; rows tied at the
    cutoff get fractional weight. Each dimension's squared resolution is added to its variance, so
    that a near-constant dimension does not make every other value an outlier.
    """
    n_dims = len(resolutions)
    quartile_exprs = (
        f"percentile_approx(x[{n}], array(0.25, 0.5, 0.75), 1000)"
        for n in range(n_dims)
    )
    summaries = points.groupBy("peers").agg(
        *aliased_columns(quartiles=f"concat({', '.join(quartile_exprs)})")
    )
    estimates = broadcast_if_small(
        map_batches(summaries, _start, _ESTIMATE_SCHEMA, resolutions)
    )

    terms = ["1D", *(f"x[{n}]" for n in range(n_dims))]
    sums_expr = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    sorted_moments_expr = (
        "flatten(array_sort(collect_list(struct(shell, moments))).moments)"
    )
    for _ in range(MAX_ITERATIONS):
        bucket_moments = (
            with_expressions(
                points.join(estimates, "peers"),
                distance=squared_mahalanobis_expr(n_dims),
            )
            .groupBy(
                "peers", "log_determinant", *aliased_columns(shell=_DISTANCE_BUCKET)
            )
            .agg(*aliased_columns(moments=f"array({sums_expr})"))
            .groupBy("peers", "log_determinant")
            .agg(*aliased_columns(moments=sorted_moments_expr))
        )
        refitted = map_batches(
            bucket_moments, _concentrate, _ESTIMATE_SCHEMA, resolutions, support
        )
        estimates = broadcast_if_small(refitted)
        if not estimates.filter(f"progress > {_TOLERANCE}").count():
            break
    return estimates


def squared_mahalanobis_expr(n_dims: int) -> str:
    """Build SQL for the squared Mahalanobis distance of ``x`` from the estimate in the same row."""
    whitened_exprs = (
        " + ".join(
            f"whitening[{row * n_dims + n}] * (x[{n}] - centre[{n}])"
            for n in range(row + 1)
        )
        for row in range(n_dims)
    )
    return " + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at ``value``."""
    half = value / 2
    base_term = math.erf(math.sqrt(half)) if dof % 2 else 1.0
    powers = (n / 2 for n in range(dof % 2, dof, 2))
    return base_term - math.exp(-half) * sum(
        half**power / math.gamma(power + 1) for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the inverse of :func:`chi_square_cdf` to three decimal places."""
    return (
        bisect_left(
            range(10**6), probability, key=lambda n: chi_square_cdf(n / 1000, dof)
        )
        / 1000
    )


def _start(batch: pa.RecordBatch, resolutions: Sequence[float]) -> Columns:
    quartiles = batch["quartiles"].flatten().to_numpy().reshape(len(batch), -1, 3)
    stddevs = (quartiles[:, :, 2] - quartiles[:, :, 0]) / _NORMAL_IQR
    covariances = stddevs[:, :, None] ** 2 * np.eye(len(resolutions))
    initial_estimates = _build_estimate_columns(
        batch, quartiles[:, :, 1], covariances, resolutions
    )
    return initial_estimates | dict.fromkeys(
        ("log_determinant", "progress"), np.full(len(batch), np.inf)
    )


def _concentrate(
    batch: pa.RecordBatch, resolutions: Sequence[float], support: float
) -> Columns:
    n_dims = len(resolutions)
    rows, columns = np.triu_indices(n_dims + 1)
    bucket_moments = batch["moments"].flatten().to_numpy().reshape(-1, len(rows))
    buckets_per_group = batch["moments"].value_lengths().to_numpy() // len(rows)
    offsets = sizes_to_offsets(buckets_per_group)
    cum_counts = sizes_to_offsets(bucket_moments[:, 0])
    cutoffs = cum_counts[offsets[:-1]] + np.ceil(support * np.diff(cum_counts[offsets]))
    weights = np.clip(
        (np.repeat(cutoffs, buckets_per_group) - cum_counts[:-1])
        / bucket_moments[:, 0],
        0,
        1,
    )
    sums = np.add.reduceat(bucket_moments * weights[:, None], offsets[:-1])

    means = np.empty((len(batch), n_dims + 1, n_dims + 1))
    means[:, rows, columns] = means[:, columns, rows] = sums / sums[:, :1]
    centres = means[:, 0, 1:]
    # Truncating a normal distribution to its central region shrinks its covariance by this factor.
    consistency_factor = (
        chi_square_cdf(chi_square_quantile(support, n_dims), n_dims + 2) / support
    )
    covariances = (
        means[:, 1:, 1:] - centres[:, :, None] * centres[:, None, :]
    ) / consistency_factor
    refitted = _build_estimate_columns(batch, centres, covariances, resolutions)
    improvement = batch["log_determinant"].to_numpy() - refitted["log_determinant"]
    return refitted | {"progress": improvement}


def _build_estimate_columns(
    batch: pa.RecordBatch,
    centres: np.ndarray,
    covariances: np.ndarray,
    resolutions: Sequence[float],
) -> dict:
    covariances = covariances + np.diag(np.square(resolutions))
    return {
        "peers": batch["peers"],
        "centre": centres.tolist(),
        "whitening": np.linalg.inv(np.linalg.cholesky(covariances))
        .reshape(len(batch), -1)
        .tolist(),
        "log_determinant": np.linalg.slogdet(covariances).logabsdet,
    }
