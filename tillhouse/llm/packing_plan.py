"""Builds a sequence packing plan from a histogram of piece lengths.

Every step exhausts a length or at least halves its count, so running time and plan size depend on
the sequence length and are nearly independent of the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_PIECES = 3


class PackingPattern(NamedTuple):
    """A combination of piece lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack exact fits, longest piece first, then pack the rest with best-fit decreasing."""
    inventory = _PieceInventory(counts, capacity)
    patterns = []
    residual = {}
    while longest := inventory.longest():
        if lengths := _find_exact_fit(inventory, longest, capacity):
            patterns.append(PackingPattern(lengths, inventory.consume(lengths)))
        else:
            residual[longest] = inventory.consume((longest,))
    return patterns + plan_best_fit(residual, capacity)


def plan_best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Run best-fit decreasing, processing all sequences with the same pattern at once."""
    groups: list[tuple[int, PackingPattern]] = [
        (capacity, PackingPattern((), sum(counts.values())))
    ]
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            free_space, (lengths, n_sequences) = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_sequences, n_remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    PackingPattern(lengths + (length,) * per_sequence, n_filled),
                ),
            )
            if n_filled < n_sequences:
                insort(
                    groups,
                    (free_space, PackingPattern(lengths, n_sequences - n_filled)),
                )
            n_remaining -= per_sequence * n_filled
    return [pattern for _, pattern in groups if pattern.lengths]


class _PieceInventory:
    """Tracks unassigned pieces, indexed by the sums reachable with one, two or three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self._counts = dict(sorted(counts.items()))
        # _ways[n, s] is the number of combinations of n available lengths that sum to s.
        self._ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in counts:
            for n_pieces in range(_MAX_COMPLEMENT_PIECES):
                self._ways[n_pieces + 1, length:] += self._ways[n_pieces, :-length]

    def longest(self, selected: tuple[int, ...] = ()) -> int:
        """Return the longest length available after excluding the selected pieces, or 0 if none."""
        return next(
            (
                length
                for length in reversed(self._counts)
                if self._has(length, selected)
            ),
            0,
        )

    def completed(
        self, selected: tuple[int, ...], free_space: int, n_pieces: int
    ) -> tuple[int, ...] | None:
        """Extend ``selected`` with ``n_pieces`` lengths that sum to ``free_space``, or return None.

        Prefers similar lengths, which saves short pieces for small gaps.
        """
        if not self._ways[n_pieces, free_space]:
            return None
        if not n_pieces:
            return selected
        candidates = np.arange(free_space // n_pieces, 0, -1)
        is_feasible = (self._ways[1, candidates] > 0) & (
            self._ways[n_pieces - 1, free_space - candidates] > 0
        )
        for length in candidates[is_feasible].tolist():
            if self._has(length, selected):
                if lengths := self.completed(
                    (*selected, length), free_space - length, n_pieces - 1
                ):
                    return lengths
        return None

    def consume(self, lengths: tuple[int, ...]) -> int:
        """Remove as many copies of this combination as possible and return the number removed."""
        required = Counter(lengths)
        n_sequences = min(
            self._counts[length] // per_sequence
            for length, per_sequence in required.items()
        )
        for length, per_sequence in required.items():
            self._counts[length] -= n_sequences * per_sequence
            if not self._counts[length]:
                del self._counts[length]
                self._ways[1:, length:] -= self._ways[:-1, :-length].copy()
        return n_sequences

    def _has(self, length: int, selected: tuple[int, ...]) -> bool:
        return self._counts[length] > selected.count(length)


def _find_exact_fit(
    inventory: _PieceInventory, first_length: int, capacity: int
) -> tuple[int, ...] | None:
    """Find lengths that fill a sequence exactly, adding the longest piece if no complement fits."""
    selected = (first_length,)
    free_space = capacity - first_length
    while True:
        for n_pieces in range(_MAX_COMPLEMENT_PIECES + 1):
            if lengths := inventory.completed(selected, free_space, n_pieces):
                return lengths
        longest = inventory.longest(selected)
        if not 0 < longest < free_space:
            return None
        selected = (*selected, longest)
        free_space = free_space - longest
