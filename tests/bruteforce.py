"""Pure-Python reference implementation of Bloom filters, used to verify the library."""

from __future__ import annotations

import math
from collections.abc import Iterable

_UINT32_MODULUS = 2**32


def murmur3(data: bytes, seed: int) -> int:
    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value >> 32 - bits) % _UINT32_MODULUS

    state = seed
    for start in range(0, len(data), 4):
        chunk = data[start : start + 4]
        block = int.from_bytes(chunk, "little")
        state ^= (
            rotate_left(block * 0xCC9E2D51 % _UINT32_MODULUS, 15)
            * 0x1B873593
            % _UINT32_MODULUS
        )
        if len(chunk) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % _UINT32_MODULUS
    state ^= len(data)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * multiplier % _UINT32_MODULUS
    return state


def murmur2(data: bytes, seed: int) -> int:
    multiplier = 0x5BD1E995
    aligned_length = len(data) // 4 * 4
    state = seed ^ len(data)
    for start in range(0, aligned_length, 4):
        block = (
            int.from_bytes(data[start : start + 4], "little")
            * multiplier
            % _UINT32_MODULUS
        )
        state = (
            state * multiplier ^ (block ^ block >> 24) * multiplier
        ) % _UINT32_MODULUS
    if tail := data[aligned_length:]:
        for i, byte in enumerate(reversed(tail)):
            state ^= (byte - 256 * (byte > 127)) << 8 * i
        state = state * multiplier % _UINT32_MODULUS
    state = (state ^ state >> 13) * multiplier % _UINT32_MODULUS
    return state ^ state >> 15


def reference_hash_chain(key: str, scheme: str, k: int) -> list[int]:
    hashes, state = [], 0
    for _ in range(k):
        state = {"murmur2": murmur2, "murmur3": murmur3}[scheme](key.encode(), state)
        hashes.append(state - _UINT32_MODULUS * (state >= 2**31))
    return hashes


def shape(n: int, p: float) -> tuple[int, int]:
    if n == 0:
        return 0, 0
    m = max(1, round(-n * math.log(p) / math.log(2) ** 2))
    return m, max(1, round(m * math.log(2) / n))


class ReferenceFilter:
    """A Bloom filter backed by a set of bit positions."""

    def __init__(
        self, keys: Iterable[str], m: int, k: int, scheme: str = "murmur3"
    ) -> None:
        self.m, self.k, self.scheme = m, k, scheme
        self.bits = {pos for key in keys for pos in self.positions(key)}

    def positions(self, key: str) -> list[int]:
        hashes = reference_hash_chain(key, self.scheme, self.k) if self.m else []
        return [(abs(h) if self.scheme == "murmur2" else h) % self.m for h in hashes]

    def __contains__(self, key: str) -> bool:
        return self.m > 0 and self.bits.issuperset(self.positions(key))

    def checksum(self) -> tuple[int, int]:
        return len(self.bits), sum(self.bits)


def build_sized_filter(
    keys: Iterable[str], p: float = 0.01, scheme: str = "murmur3"
) -> ReferenceFilter:
    keys = list(keys)
    return ReferenceFilter(keys, *shape(len(keys), p), scheme)


def cascade_levels(
    keys_by_bucket: dict[int, set[str]], max_levels: int = 30
) -> list[tuple]:
    """Return ``(bucket, level, inserted, m, k, probed, false_positives)`` per cascade level."""
    all_keys = set().union(*keys_by_bucket.values())
    levels = []
    for bucket, inserted in sorted(keys_by_bucket.items()):
        probed = all_keys - inserted
        for level in range(1, max_levels + 1):
            bloom = build_sized_filter(f"{level}:{key}" for key in inserted)
            false_positives = {key for key in probed if f"{level}:{key}" in bloom}
            levels.append(
                (
                    bucket,
                    level,
                    len(inserted),
                    bloom.m,
                    bloom.k,
                    len(probed),
                    len(false_positives),
                )
            )
            inserted, probed = false_positives, inserted
            if not inserted:
                break
    return levels
