"""Per-task repeat detection: split texts at anchors and scan an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004),
and, for the anchors, Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import GOLDEN_GAMMA, enumerate_lists, run_starts
from tillhouse.llm.texts import Texts

# Hashes are computed one block at a time so that they stay in the CPU cache.
_BLOCK_SIZE = 2**15

# Sentinel for the preceding byte of a set of suffixes when their bytes differ or one has none.
_LEFT_DIVERSE = -1


class Repeat(NamedTuple):
    """A suffix array interval ``[first, end)`` whose suffixes share a ``length``-byte prefix."""

    length: int
    first: int
    end: int


def find_anchored_sections(
    texts: Texts, window_size: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and anchors of overlapping sections covering each window exactly once.

    A window's anchor is the minimum hash of its ``anchor_length``-byte substrings, so identical
    windows have the same anchor at any position. A section is a short run of consecutive windows
    that share an anchor.
    """
    n_candidates = window_size - anchor_length + 1
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    for start, block in _iter_blocks(texts.data, window_size):
        min_hashes = _sliding_minimum(
            _rolling_hashes(block, anchor_length), n_candidates
        )
        block_changes = run_starts(min_hashes)
        change_points.append(block_changes + start)
        anchors.append(min_hashes[block_changes])
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    starts = np.sort(np.concatenate([change_points[run_starts(anchors)], texts.bounds]))
    starts = starts[starts <= len(texts.data) - window_size]
    text_limits = texts.bounds[texts.owners(starts) + 1] - window_size + 1
    n_windows = np.minimum(np.append(starts, len(texts.data))[1:], text_limits) - starts
    run_indices, section_indices = enumerate_lists(
        -(-np.maximum(n_windows, 0) // n_candidates)
    )
    starts = starts[run_indices] + section_indices * n_candidates
    ends = (
        starts
        + np.minimum(
            n_windows[run_indices] - section_indices * n_candidates, n_candidates
        )
        + window_size
        - 1
    )
    return starts, ends, anchors[change_points.searchsorted(starts, "right") - 1]


def may_contain_repeat(section: bytes, window_size: int) -> bool:
    """Return whether a section may contain two identical windows.

    Checks a necessary condition: the bytes shared by all of its windows must occur again.
    """
    last_start = len(section) - window_size
    return section.find(section[last_start:window_size], last_start + 1) >= 0


def find_maximal_repeats(
    texts: Texts, has_duplicates: np.ndarray, min_length: int
) -> tuple[np.ndarray, list[Repeat]]:
    """Return the suffix array and its maximal repeat intervals, innermost first.

    A text flagged in ``has_duplicates`` represents several identical texts and is therefore a
    repeat itself; its first suffix appears in the array twice.
    """
    starts, prev_bytes = _find_candidate_suffixes(texts, has_duplicates, min_length)
    suffixes = texts.slices(starts, texts.bounds[texts.owners(starts) + 1])
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp = [
        _common_prefix_length(suffixes[left], suffixes[right])
        for left, right in pairwise(order)
    ]
    return starts[order], list(
        _iter_left_diverse_intervals(lcp, prev_bytes[order].tolist(), min_length)
    )


def _find_candidate_suffixes(
    texts: Texts, has_duplicates: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and preceding byte of each suffix that needs a full sort.

    Suffixes are bucketed by their first ``min_length`` bytes. Buckets with a single suffix, or
    whose suffixes all have the same preceding byte, cannot hold a maximal repeat and are pruned.
    """
    text_indices, offsets = enumerate_lists(np.maximum(texts.sizes - min_length + 1, 0))
    starts = texts.bounds[text_indices] + offsets
    prev_bytes = np.frombuffer(texts.data, np.uint8)[starts - 1].astype(np.int16)
    prev_bytes[offsets == 0] = _LEFT_DIVERSE
    is_duplicate = (offsets == 0) & has_duplicates[text_indices]
    starts = np.append(starts, starts[is_duplicate])
    prev_bytes = np.append(prev_bytes, prev_bytes[is_duplicate])

    hashes = [
        _rolling_hashes(block, min_length)
        for _, block in _iter_blocks(texts.data, min_length)
    ]
    prefix_hashes = np.concatenate([np.zeros(0, np.int64), *hashes])[starts]
    order = np.argsort(prefix_hashes)
    prefix_hashes = prefix_hashes[order]
    sorted_prev = prev_bytes[order]
    is_same_prefix = prefix_hashes[1:] == prefix_hashes[:-1]
    buckets = np.cumsum(np.append(False, ~is_same_prefix))[: len(order)]
    is_candidate_bucket = np.zeros(len(order), bool)
    is_left_diverse = (sorted_prev[1:] != sorted_prev[:-1]) | (
        sorted_prev[1:] == _LEFT_DIVERSE
    )
    is_candidate_bucket[buckets[1:][is_same_prefix & is_left_diverse]] = True
    candidates = order[is_candidate_bucket[buckets]]
    return starts[candidates], prev_bytes[candidates]


def _iter_left_diverse_intervals(
    lcp: Sequence[int], prev_bytes: Sequence[int], min_length: int
) -> Iterator[Repeat]:
    """Traverse the longest common prefix (LCP) interval tree bottom-up, yielding maximal repeats.

    Every interval's prefix is right-maximal. It is also left-maximal if its suffixes do not all
    have the same preceding byte, which is propagated from child intervals to their parents.
    """
    stack = [[0, 0, _LEFT_DIVERSE]]
    for index, (depth, prev_byte) in enumerate(zip([*lcp, 0], prev_bytes)):
        first = index
        while depth < stack[-1][0]:
            length, first, interval_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_byte else _LEFT_DIVERSE
            if prev_byte == _LEFT_DIVERSE and length >= min_length:
                yield Repeat(length, first, index + 1)
        if depth > stack[-1][0]:
            stack.append([depth, first, prev_byte])
        elif stack[-1][2] != prev_byte:
            stack[-1][2] = _LEFT_DIVERSE


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (difference.bit_length() + 7) // 8


def _iter_blocks(data: bytes, window_size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (offset, block) pairs, overlapping so that each window falls in exactly one block."""
    byte_values = np.frombuffer(data, np.uint8)
    for start in range(0, len(data) - window_size + 1, _BLOCK_SIZE):
        yield start, byte_values[start : start + _BLOCK_SIZE + window_size - 1]


@cache
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the hash base and of its inverse, modulo 2^64."""
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    return np.cumprod(np.full(count, GOLDEN_GAMMA)) * GOLDEN_GAMMA, np.cumprod(
        np.full(count, inverse)
    )


def _rolling_hashes(block: np.ndarray, length: int) -> np.ndarray:
    """Return a polynomial hash of each ``length``-byte window. Collisions only affect speed."""
    powers, inverses = _compute_hash_powers(2 ** len(block).bit_length())
    sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(block * powers[: len(block)], out=sums[1:])
    return ((sums[length:] - sums[:-length]) * inverses[: len(sums) - length]).view(
        np.int64
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
