"""Chained 32-bit MurmurHash2 and MurmurHash3, vectorized over an Arrow batch of keys.

A key's hashes form a chain: the first is seeded with 0 and each later one with the previous hash.
Spark's built-in ``hash`` has a fixed seed and nonstandard tail handling; working around those is
worthwhile for long keys (see ``long_keys``). The constants below are the published ones of
MurmurHash2 and MurmurHash3 x86_32.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

MURMUR2 = "murmur2"
MURMUR3 = "murmur3"
SCHEMES = (MURMUR2, MURMUR3)

_LOW_32_BITS = 0xFFFFFFFF
# When fewer keys than this have blocks left, a plain loop is faster than a numpy call per block.
_SMALL_BATCH_THRESHOLD = 24


def validate_scheme(scheme: str) -> str:
    """Return ``scheme`` if it is supported, else raise ``ValueError``."""
    if scheme not in SCHEMES:
        raise ValueError(f"scheme must be one of {SCHEMES}, not {scheme!r}")
    return scheme


def iter_chained_hashes(keys: pa.Array, scheme: str) -> Iterator[np.ndarray]:
    """Yield the signed hashes of all keys, one array per chain step. The iterator is infinite."""
    batch = _KeyBatch(keys)
    chain_fn = _murmur2_chain if scheme == MURMUR2 else _murmur3_chain
    for state in chain_fn(batch):
        yield state.view(np.int32).take(batch.rank)


def positions(hashes: np.ndarray, m: np.ndarray, scheme: str) -> np.ndarray:
    """Map signed 32-bit hashes to bit positions: ``|h| mod m`` or the floored ``h mod m``."""
    # Doubles are exact in this range, and divide several times faster than integers.
    float_hashes = hashes.astype(np.float64)
    if scheme == MURMUR2:
        float_hashes = np.abs(float_hashes)
    return (float_hashes - np.floor(float_hashes / m) * m).astype(np.int32)


class _KeyBatch:
    """Keys sorted by descending block count, so those with a j-th four-byte block form a prefix."""

    def __init__(self, keys: pa.Array) -> None:
        keys = keys.cast(pa.large_binary())
        _, offset_buffer, data = keys.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64, len(keys) + 1, 8 * keys.offset)
        padded = data[offsets[0] : offsets[-1]].to_pybytes() + bytes(4)
        self._block_at = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)

        lengths = np.diff(offsets)
        order = np.argsort(-(lengths >> 2), kind="stable")
        self.rank = np.empty_like(order)
        self.rank[order] = np.arange(len(order))
        self.length = lengths[order].astype(np.uint32)
        self._start = offsets[order] - offsets[0]
        self._blocks = lengths[order] >> 2

        self.tail_length = self.length & 3
        tail_mask = (np.uint32(1) << 8 * self.tail_length) - 1
        self.tail = self._block_at[self._start + 4 * self._blocks] & tail_mask

    def folder(
        self, scramble: Callable, mix: Callable
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that mixes all full blocks of each key into its hash state, in place.

        Scrambling a block does not depend on the seed, so it is done once for the whole chain.
        """
        bounds = np.unique(np.append(self._blocks[_SMALL_BATCH_THRESHOLD:], 0))
        key_counts = np.searchsorted(-self._blocks, -bounds)
        # The same keys are active between consecutive bounds, forming a matrix with a row per block.
        block_matrices = [
            scramble(
                self._block_at[
                    4 * np.arange(begin, end)[:, None] + self._start[:num_keys]
                ]
            )
            for begin, end, num_keys in zip(bounds, bounds[1:], key_counts)
        ]
        remaining_blocks = [
            scramble(
                self._block_at[start + 4 * bounds[-1] : start + 4 * num_blocks : 4]
            ).data
            for start, num_blocks in zip(self._start[: key_counts[-1]], self._blocks)
        ]

        def mix_blocks(state: np.ndarray) -> np.ndarray:
            for matrix in block_matrices:
                state[: matrix.shape[1]] = reduce(mix, matrix, state[: matrix.shape[1]])
            for key_idx, blocks in enumerate(remaining_blocks):
                state[key_idx] = reduce(mix, blocks, int(state[key_idx]))
            return state

        return mix_blocks


def _murmur3_chain(batch: _KeyBatch) -> Iterator[np.ndarray]:
    def scramble(block):
        block = block * 0xCC9E2D51
        return (block << 15 | block >> 17) * 0x1B873593

    def mix(state, block):
        state = state ^ block
        return ((state << 13 | state >> 19) * 5 + 0xE6546B64) & _LOW_32_BITS

    mix_blocks = batch.folder(scramble, mix)
    tail_term = scramble(batch.tail) ^ batch.length
    state = np.zeros_like(tail_term)
    while True:
        state = mix_blocks(state) ^ tail_term
        state = (state ^ state >> 16) * 0x85EBCA6B
        state = (state ^ state >> 13) * 0xC2B2AE35
        state = state ^ state >> 16
        yield state


def _murmur2_chain(batch: _KeyBatch) -> Iterator[np.ndarray]:
    """Yield hashes with Hadoop's MurmurHash2 variant, which sign-extends and reverses tail bytes."""
    factor = 0x5BD1E995

    def scramble(block):
        block = block * factor
        return (block ^ block >> 24) * factor

    def mix(state, block):
        return (state * factor ^ block) & _LOW_32_BITS

    mix_blocks = batch.folder(scramble, mix)
    tail_term = np.zeros_like(batch.tail)
    for j in range(3):
        signed_byte = (batch.tail >> 8 * j).astype(np.int8).astype(np.uint32)
        tail_term = np.where(
            j < batch.tail_length, tail_term << 8 ^ signed_byte, tail_term
        )
    tail_factor = np.where(batch.tail_length > 0, factor, 1).astype(np.uint32)
    state = np.zeros_like(tail_term)
    while True:
        state = (mix_blocks(state ^ batch.length) ^ tail_term) * tail_factor
        state = (state ^ state >> 13) * factor
        state = state ^ state >> 15
        yield state
