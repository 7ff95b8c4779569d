"""Task-level LSH helpers: hash vectors to buckets and check cosine similarity within each bucket.

See Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004).
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import mix64

# Expected number of unrelated vectors in a vector's bucket, and the cell width in search radii.
_BACKGROUND_SAMPLE_SIZE = 256
_CELL_WIDTH = 4.0
_MIN_PROJECTIONS = 4

# Quantizing to this step makes dot products exact, so all machines compute the same cell.
_GRID_STEP = 2.0**-20


@dataclass(frozen=True)
class HashFamily:
    """LSH family whose hash tables are each keyed by a set of quantized Gaussian projections."""

    min_cosine: float
    width: float
    projections: int
    tables: int

    @classmethod
    def tuned(
        cls, n_vectors: int, min_cosine: float, miss_probability: float
    ) -> "HashFamily":
        """Choose enough projections to keep buckets small and tables to meet the miss rate."""
        radius = math.sqrt(2 - 2 * min_cosine)
        p_near = _collision_probability(_CELL_WIDTH)
        p_orthogonal = _collision_probability(_CELL_WIDTH * radius / math.sqrt(2))
        n_required = math.ceil(
            math.log(_BACKGROUND_SAMPLE_SIZE / max(n_vectors, 1))
            / math.log(p_orthogonal)
        )
        n_projections = max(n_required, _MIN_PROJECTIONS)
        n_tables = math.ceil(
            math.log(miss_probability) / math.log(1 - p_near**n_projections)
        )
        return cls(min_cosine, _CELL_WIDTH * radius, n_projections, n_tables)

    def buckets(self, vectors: np.ndarray, tables: range) -> np.ndarray:
        """Return the bucket ID of each normalized vector in each of the given tables."""
        table_slice = slice(
            tables.start * self.projections, tables.stop * self.projections
        )
        directions, shifts, salts = (
            param[table_slice]
            for param in _generate_projections(self, vectors.shape[1])
        )
        projected = (
            np.rint(normalize_vectors(vectors) / _GRID_STEP) * _GRID_STEP
        ) @ directions.T
        cells = np.floor(projected / self.width + shifts).astype(np.int64)
        hashes = mix64(cells.view(np.uint64) + salts).view(np.int64)
        return hashes.reshape(len(vectors), len(tables), self.projections).sum(axis=2)

    def new_links(
        self,
        vectors: np.ndarray,
        sides: np.ndarray,
        cliques: np.ndarray,
        table_index: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return similar pairs from different cliques, deduplicated against earlier tables.

        ``vectors`` holds either two blocks on opposite sides or one self-joined block on side 0.
        """
        left = np.flatnonzero(sides <= 0)
        right = np.flatnonzero(sides >= 0)
        norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors[left] @ vectors[right].T
        cosines /= np.outer(norms[left], norms[right])
        rows, columns = np.divmod(
            np.flatnonzero(cosines >= self.min_cosine), max(len(right), 1)
        )
        left, right = left[rows], right[columns]
        is_candidate = ((left < right) | (sides[0] != 0)) & (
            cliques[left] != cliques[right]
        )
        left = left[is_candidate]
        right = right[is_candidate]
        if len(left):
            for previous_buckets in self.buckets(vectors, range(table_index)).T:
                is_new = previous_buckets[left] != previous_buckets[right]
                left, right = left[is_new], right[is_new]
        return left, right


def as_matrix(column: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two so squares cannot overflow."""
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def label_components(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with its component's minimum ID; edges are index pairs in both directions."""
    order = np.argsort(nodes)
    ranks = np.argsort(order)
    while (ranks[left] != ranks[right]).any():
        np.minimum.at(ranks, left, ranks[right])
        ranks = ranks[order[ranks]]
    return nodes[order[ranks]]


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points share a cell ``ratio`` times their distance wide."""
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction


@lru_cache(maxsize=4)
def _generate_projections(
    family: HashFamily, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate each projection's direction, shift and salt for ``length``-dimensional vectors."""
    rng = np.random.default_rng(length)
    count = family.tables * family.projections
    directions = np.rint(rng.standard_normal((count, length)) / _GRID_STEP) * _GRID_STEP
    return (
        directions,
        rng.random(count),
        rng.integers(2**64, size=count, dtype=np.uint64),
    )
