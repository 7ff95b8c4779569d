"""Computes shingle sets and their MinHash signatures using one hash per shingle.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification
for Fast and Accurate Minwise Hashing" (2017).
"""

from functools import cache

import numpy as np

from tillhouse.llm.arrays import run_starts, mix64
from tillhouse.llm.texts import Texts

SHINGLE_WORDS = 5


def shingle_sets(
    texts: Texts, shingle_words: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields one
    shingle, and a text with no words yields none.
    """
    words = Texts(texts.data.lower(), texts.bounds).words()
    (hashes, words_remaining), text_indices = (
        words.window_hashes(shingle_words),
        words.owners,
    )
    is_shingle = words_remaining >= shingle_words
    is_shingle[run_starts(text_indices)] = True
    hashes = hashes[is_shingle]
    text_indices = text_indices[is_shingle]
    for text_hashes in np.split(hashes, run_starts(text_indices)):
        text_hashes.sort()
    distinct = run_starts(text_indices, hashes)
    return hashes[distinct], text_indices[distinct].searchsorted(
        np.arange(len(texts) + 1)
    )


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Return each set's minimum hash in each of ``bins`` equal ranges, or zeros for an empty set.

    Densification fills an empty bin from the first non-empty bin in a random probe sequence that
    is specific to the bin and shared by all sets. The probability that two sets match in any given
    bin then equals their Jaccard similarity.
    """
    sizes = np.diff(offsets)
    bin_indices = (((hashes >> 32) * np.uint64(bins)) >> 32).view(np.int64)
    cells = np.repeat(np.arange(len(sizes)) * bins, sizes) + bin_indices
    min_indices = run_starts(cells)
    values = np.zeros(len(sizes) * bins, np.uint64)
    is_filled = np.zeros(len(sizes) * bins, bool)
    values[cells[min_indices]], is_filled[cells[min_indices]] = (
        hashes[min_indices],
        True,
    )

    empty_cells = np.flatnonzero(~is_filled & np.repeat(sizes > 0, bins))
    empty_bins = empty_cells % bins
    for probe_offsets in _densification_offsets(bins):
        if not len(empty_cells):
            break
        probed_cells = empty_cells + probe_offsets[empty_bins]
        values[empty_cells] = values[probed_cells]
        still_empty = np.flatnonzero(~is_filled[probed_cells])
        empty_cells = empty_cells[still_empty]
        empty_bins = empty_bins[still_empty]
    return values.reshape(-1, bins)


def band_buckets(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each band of adjacent bins to an LSH bucket, salted so bands do not share buckets."""
    salted = mix64(signatures + np.arange(signatures.shape[1], dtype=np.uint64))
    return salted.reshape(len(signatures), bands, -1).sum(axis=2).view(np.int64)


@cache
def _densification_offsets(bins: int) -> np.ndarray:
    """Return a matrix whose entry [n, b] is the offset from bin b to the n-th bin it probes."""
    sort_keys = mix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
        bins, bins
    )
    return sort_keys.argsort(axis=0) - np.arange(bins)
