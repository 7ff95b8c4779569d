"""Find all maximal-scoring segments of a sequence and estimate their statistical significance.

See Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (1999),
and Karlin and Altschul, "Methods for assessing the statistical significance of molecular sequence
features by using general scoring schemes" (1990).
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    """A range of elements from ``first`` to ``last``, inclusive, that sum to ``score``."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    lower_candidate: int


def find_maximal_segments(
    peaks: Iterable[tuple[int, float]], background: float
) -> list[Segment]:
    """Return the maximal-scoring segments of a sparse score sequence.

    ``peaks`` holds (position, positive score) pairs sorted by position; every other position
    scores ``background``. Each candidate links to the nearest earlier one that starts from a lower
    running total, so the total search time is linear.
    """
    candidates: list[_Candidate] = []
    total, prev_position = 0.0, None
    for position, score in peaks:
        total_before = (
            total
            if prev_position is None
            else total + (position - prev_position - 1) * background
        )
        first, total, prev_position = position, total_before + score, position
        lower_index = len(candidates) - 1
        while True:
            while (
                lower_index >= 0
                and candidates[lower_index].total_before >= total_before
            ):
                lower_index = candidates[lower_index].lower_candidate
            if lower_index < 0 or candidates[lower_index].total_after >= total:
                break
            to_merge = candidates[lower_index]
            del candidates[lower_index:]
            first, total_before, lower_index = (
                to_merge.first,
                to_merge.total_before,
                to_merge.lower_candidate,
            )
        candidates.append(_Candidate(first, position, total_before, total, lower_index))
    return [
        Segment(first, last, total_after - total_before)
        for first, last, total_before, total_after, _ in candidates
    ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null model that expects ``rate * n * exp(-decay * s)`` segments scoring >= s in n elements."""

    rate: float
    decay: float

    @classmethod
    def fitted(
        cls, n_elements: float, n_segments: float, total_score: float
    ) -> "ExtremeValueLaw":
        """Fit to background sequences, smoothed by one pseudo-segment with log-odds decay (1)."""
        return cls(
            (n_segments + 1) / (n_elements + 1), (n_segments + 1) / (total_score + 1)
        )

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the negative log p-value of each score as its sequence's best segment score."""
        log_expected = np.log(self.rate * lengths) - self.decay * scores
        # In the far tail the p-value equals the expected count, which would underflow.
        clipped = np.maximum(log_expected, -30)
        return clipped - log_expected - np.log(-np.expm1(-np.exp(clipped)))
