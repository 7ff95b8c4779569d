"""Deterministic k-means for low-dimensional data, independent of partitioning.

MLlib initializes its clusters by sampling each partition, so the same rows partitioned differently
give different clusters. Here Spark aggregates the points over a fixed grid, Lloyd's algorithm runs
on that summary, and passes over the full dataset then refine the boundaries that cross grid cells.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import deterministic_sum

# The grid spans this many standard deviations each way; outliers are clamped to the outer cells.
GRID_RADIUS = 4
CELLS_PER_STDDEV = 4

# The fit has converged when at most this fraction of the points would change cluster.
REASSIGNMENT_TOLERANCE = 0.005


@dataclass(frozen=True)
class _GridCells:
    """Point counts and coordinate sums for each group of points."""

    sizes: np.ndarray
    sums: np.ndarray

    def centres(self, labels: np.ndarray) -> np.ndarray:
        """Return the centroid for each distinct label."""
        membership = np.unique(labels)[:, None] == labels
        return (membership @ self.sums) / (membership @ self.sizes)[:, None]

    def distances(self, centres: np.ndarray) -> np.ndarray:
        """Return the squared distance from each group's mean to each centre."""
        return (((self.sums / self.sizes[:, None])[:, None] - centres) ** 2).sum(axis=2)


def nearest_centre_expr(features: Sequence[str], centres: np.ndarray) -> str:
    """Return a SQL expression for the 1-based index of a point's nearest centre."""
    if not len(centres):
        return "1"
    distances = _distances_expr(features, centres)
    return f"int(array_position({distances}, array_min({distances})))"


def fit_centres(points: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    """Fit ``k`` centres to standardized points, or fewer if there are fewer distinct points."""
    max_cell = GRID_RADIUS * CELLS_PER_STDDEV
    cell_exprs = [
        f"least(greatest(floor({col} * {CELLS_PER_STDDEV}), {-max_cell}), {max_cell})"
        for col in features
    ]
    _, cells = _summarize(points, features, cell_exprs)
    if not len(cells.sizes):
        return np.empty((0, len(features)))

    candidates = (
        _run_lloyd_on_cells(cells, _split_along_axis(cells, axis, k))
        for axis in range(len(features))
    )
    centres = min(
        candidates,
        key=lambda candidate: cells.distances(candidate).min(axis=1) @ cells.sizes,
    )
    while True:
        centres = _refine_centres(points, features, centres)
        outlier = (
            _find_farthest_point(points, features, centres)
            if len(centres) < k
            else None
        )
        if outlier is None:
            return centres
        centres = np.vstack([centres, outlier])


def _distances_expr(features: Sequence[str], centres: np.ndarray) -> str:
    def squared_distance_expr(centre: list[float]) -> str:
        return " + ".join(
            f"pow({col} - {value!r}D, 2)" for col, value in zip(features, centre)
        )

    return f"array({', '.join(map(squared_distance_expr, centres.tolist()))})"


def _summarize(
    points: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> tuple[np.ndarray, _GridCells]:
    """Collect point counts and coordinate sums, grouped by low-cardinality keys."""
    grouped = points.groupBy(
        *aliased_columns(**{f"key_{index}": key for index, key in enumerate(keys)})
    )
    aggregates = aliased_columns(
        size="count(*)", **{col: deterministic_sum(col) for col in features}
    )
    summary = np.array(sorted(grouped.agg(*aggregates).collect())).reshape(
        -1, len(keys) + 1 + len(features)
    )
    return summary[:, : len(keys)], _GridCells(
        summary[:, len(keys)], summary[:, len(keys) + 1 :]
    )


def _split_along_axis(cells: _GridCells, axis: int, k: int) -> np.ndarray:
    """Return labels that split the cells along one axis into bins with similar point counts."""
    order = np.argsort(cells.sums[:, axis] / cells.sizes, kind="stable")
    midpoints = np.cumsum(cells.sizes[order]) - cells.sizes[order] / 2
    return (midpoints * k // cells.sizes.sum())[np.argsort(order)]


def _run_lloyd_on_cells(cells: _GridCells, labels: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on the cells until the sum of squared distances stops decreasing."""
    cost = np.inf
    while True:
        centres = cells.centres(labels)
        distances = cells.distances(centres)
        previous_cost = cost
        cost = distances.min(axis=1) @ cells.sizes
        if cost >= previous_cost:
            return centres
        labels = distances.argmin(axis=1)


def _refine_centres(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm on all points until the reassignment rate is within tolerance."""
    labels, cells = _summarize(
        points, features, [nearest_centre_expr(features, centres)]
    )
    while True:
        new_centres = cells.centres(labels[:, -1])
        assignment_exprs = [
            nearest_centre_expr(features, centres),
            nearest_centre_expr(features, new_centres),
        ]
        labels, cells = _summarize(points, features, assignment_exprs)
        reassignment_rate = (
            cells.sizes[labels[:, 0] != labels[:, 1]].sum() / cells.sizes.sum()
        )
        if (
            len(new_centres) == len(centres)
            and reassignment_rate <= REASSIGNMENT_TOLERANCE
        ):
            return centres
        centres = new_centres


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centres: np.ndarray
) -> list | None:
    """Return the point farthest from its nearest centre, or ``None`` if all lie on a centre."""
    farthest_expr = f"max(array(array_min({_distances_expr(features, centres)}), {', '.join(features)}))"
    distance, *point = points.selectExpr(farthest_expr).first()[0]
    return point if distance > 1e-15 else None
