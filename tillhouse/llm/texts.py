"""Batches of texts stored in a contiguous UTF-8 buffer, and word spans over them."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, enumerate_lists, mix64

WHITE_SPACE = b" \t\n\v\f\r"

# Entry n, for n from 0 to 8, is the mask that keeps the first n bytes of a little-endian integer.
_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one buffer, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return self.bounds.searchsorted(positions, "right") - 1

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each ``[start, end)`` range."""
        return [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def is_among(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        return np.frombuffer(
            self.data.translate(bytes(n in byte_set for n in range(256))), bool
        )

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return np.diff(
            np.flatnonzero(self.is_among(byte_set)).searchsorted(self.bounds)
        )

    def words(self, separators: bytes = WHITE_SPACE) -> "Spans":
        """Split each text into maximal runs of non-separator bytes."""
        in_word = ~self.is_among(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return Spans(self, starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1)


@dataclass(frozen=True)
class Spans:
    """Ordered, non-empty byte ranges in a batch of texts."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> "Spans":
        return Spans(self.texts, self.starts[indices], self.ends[indices])

    @property
    def bounds(self) -> np.ndarray:
        """Offsets such that text ``i`` has the spans in ``[bounds[i], bounds[i + 1])``."""
        return self.starts.searchsorted(self.texts.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.texts)), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span, computed in 8-byte chunks."""
        data = self.texts.data
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
        hashes = mix64(uint64_view[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_spans] - 1) // 8
        parent_indices, chunk_indices = enumerate_lists(n_extra_chunks)
        span_indices = long_spans[parent_indices]
        offsets = 8 * chunk_indices + 8
        chunks = uint64_view[self.starts[span_indices] + offsets]
        chunks &= _BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
        chunks = mix64(mix64(chunks) + offsets.view(np.uint64))
        hashes[long_spans] += np.add.reduceat(
            chunks, sizes_to_offsets(n_extra_chunks)[:-1]
        )
        return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)

    def window_hashes(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash the ``window_size`` spans starting at each span, truncated at the end of its text.

        Also returns the number of spans remaining in the text at each span, including itself.
        """
        span_hashes, bounds = self.hashes(), self.bounds
        n_remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(
            len(span_hashes)
        )
        hashes = span_hashes.copy()
        for offset in range(1, window_size):
            hashes *= GOLDEN_GAMMA
            hashes[:-offset] += span_hashes[offset:] * (n_remaining[:-offset] > offset)
        return mix64(hashes), n_remaining
