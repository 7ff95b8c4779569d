"""A compact hash table with vectorised inserts and lookups."""

import numpy as np

NOT_FOUND = -1


class HashTable:
    """Open-addressing map from 64-bit hashes to non-negative integers; max load factor is 0.5."""

    def __init__(self, entries: int) -> None:
        self._mask = 2 ** max(2 * entries - 1, 1).bit_length() - 1
        self._hashes = np.zeros(self._mask + 1, np.uint64)
        self._values = np.full(self._mask + 1, NOT_FOUND, np.int32)
        self.room = entries

    def insert(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Insert entries. The hashes must be new and fit in ``room``, the remaining capacity."""
        self.room -= len(hashes)
        slots = hashes.view(np.int64) & self._mask
        while len(slots):
            is_free = self._values[slots] == NOT_FOUND
            self._hashes[slots[is_free]] = hashes[is_free]
            is_inserted = is_free & (self._hashes[slots] == hashes)
            self._values[slots[is_inserted]] = values[is_inserted]
            pending = np.flatnonzero(~is_inserted)
            slots = (slots[pending] + 1) & self._mask
            hashes = hashes[pending]
            values = values[pending]

    def lookup(self, hashes: np.ndarray, probe: int = 0) -> np.ndarray:
        """Return the value for each hash, or ``NOT_FOUND`` if it is missing."""
        slots = (hashes.view(np.int64) + probe) & self._mask
        values = self._values[slots].astype(np.int64)
        collisions = np.flatnonzero(
            (self._hashes[slots] != hashes) & (values != NOT_FOUND)
        )
        if len(collisions):
            values[collisions] = self.lookup(hashes[collisions], probe + 1)
        return values
