"""A task-local hash table of n-grams, used to process each distinct n-gram only once."""

from __future__ import annotations

import numpy as np

# An odd multiplier permutes the 64-bit integers, so distinct n-grams never share a hash.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOTS_PER_NGRAM = 4
_EMPTY_SLOT = -1


class NgramTable:
    """A linear-probing hash table that maps ``grams[i]`` to ``values[:, i]`` for ``i < size``."""

    def __init__(self, width: int, dtype: type = np.float64) -> None:
        self.values = np.zeros((width, 1), dtype)
        self.clear()

    def clear(self) -> None:
        """Remove all n-grams and free their memory."""
        self.size, self.grams = 0, np.zeros(1, np.int64)
        self._grow(1)

    def places(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the index of each n-gram, appending unseen n-grams with zeroed values."""
        indices = self._find(ngrams)
        missing = np.flatnonzero(indices == _EMPTY_SLOT)
        new_ngrams, inverse = np.unique(ngrams[missing], return_inverse=True)
        if (new_size := self.size + len(new_ngrams)) >= len(self.grams):
            self._grow(2 ** new_size.bit_length())
        new_indices = np.arange(self.size, new_size)
        self.grams[new_indices], indices[missing], self.size = (
            new_ngrams,
            new_indices[inverse],
            new_size,
        )
        self._enter(new_indices)
        return indices

    def _find(self, ngrams: np.ndarray) -> np.ndarray:
        slots = self._first_slots(ngrams)
        indices = self._slots.take(slots).astype(np.intp)
        # An empty slot indexes the last entry, which stays zero and so never matches an n-gram.
        pending = np.flatnonzero(self.grams.take(indices) != ngrams)
        while len(pending := pending[indices[pending] != _EMPTY_SLOT]):
            slots[pending] += 1
            indices[pending] = candidates = self._slots.take(
                slots[pending], mode="wrap"
            )
            pending = pending[self.grams[candidates] != ngrams[pending]]
        return indices

    def _enter(self, indices: np.ndarray) -> None:
        """Insert ``indices``. When writes collide, one wins and the others probe the next slot."""
        slots = self._first_slots(self.grams[indices])
        while len(indices):
            is_empty = self._slots[slots] == _EMPTY_SLOT
            self._slots[slots[is_empty]] = indices[is_empty]
            collided = self._slots[slots] != indices
            indices = indices[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def _grow(self, capacity: int) -> None:
        self.grams = np.pad(self.grams[: self.size], (0, capacity - self.size))
        self.values = np.pad(
            self.values[:, : self.size], ((0, 0), (0, capacity - self.size))
        )
        self._slots = np.full(_SLOTS_PER_NGRAM * capacity, _EMPTY_SLOT, np.int32)
        self._enter(np.arange(self.size)[::-1])

    def _first_slots(self, ngrams: np.ndarray) -> np.ndarray:
        unused_bits = 64 - (len(self._slots) - 1).bit_length()
        return (ngrams.view(np.uint64) * HASH_MULTIPLIER >> unused_bits).view(np.int64)
