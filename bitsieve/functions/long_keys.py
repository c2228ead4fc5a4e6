"""The murmur3 chain computed with Spark's built-in ``hash``, for long keys such as documents.

``hash(number, bytes)`` is MurmurHash3 of the bytes, seeded with ``hash(number)``. It differs from
the standard only in the one to three tail bytes after the last full block. Every step of the hash
is invertible, so any seed has an integer preimage, and the state after the full blocks can be
recovered and finalized as the standard specifies. This keeps the keys in the JVM, at an overhead
of a few dozen operations per hash. Short keys are faster to hash in batches; see ``murmur``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    col,
    concat,
    conv,
    element_at,
    length,
    lit,
    shiftleft,
    shiftright,
    struct,
    transform,
    when,
)

_UINT32_MODULUS = 2**32
_BLOCK_BYTES = 4
_SPARK_SEED = 42
# The published constants of MurmurHash3 x86_32.
_BLOCK_MULTIPLIERS = (0xCC9E2D51, 0x1B873593)
_STATE_FACTOR, _STATE_OFFSET = 5, 0xE6546B64
_FMIX_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)


def murmur3_chain(key: Column | str, k: int) -> Column:
    """Compute ``hash_chain(key, "murmur3", k)`` without running Python on the executors."""
    content = (col(key) if isinstance(key, str) else key).cast("string").cast("binary")

    def build_chain(key_parts: Column) -> Column:
        def append_preimage(preimages: Column, _: Column) -> Column:
            state = _invert_fmix(F.hash(element_at(preimages, -1), key_parts["blocks"]))
            return array_append(
                preimages, _int_preimage_of_state(state.bitwiseXOR(key_parts["ending"]))
            )

        initial = array(_int_preimage_of_state(lit(0).cast("long")))
        preimages = aggregate(array_repeat(lit(0), k), initial, append_preimage)
        return transform(F.slice(preimages, 2, k), lambda preimage: F.hash(preimage))

    return when(
        content.isNotNull(), _apply_steps(content, _split_blocks_and_tail, build_chain)
    )


def _split_blocks_and_tail(content: Column) -> Column:
    """Return a struct of the key's full blocks and its scrambled tail XORed with the tail length."""
    tail_length = length(content) % _BLOCK_BYTES
    body_length = length(content) - tail_length
    reversed_tail = (
        content.substr(body_length + offset, lit(1)) for offset in (3, 2, 1)
    )
    scrambled_tail = _apply_steps(
        conv(F.hex(concat(lit(bytes(1)), *reversed_tail)), 16, 10).cast("long"),
        lambda x: _multiply_uint32(x, _BLOCK_MULTIPLIERS[0]),
        lambda x: _multiply_uint32(_rotate_right(x, 17), _BLOCK_MULTIPLIERS[1]),
    )
    blocks = content.substr(lit(1), body_length)
    return struct(
        blocks.alias("blocks"), scrambled_tail.bitwiseXOR(tail_length).alias("ending")
    )


def _invert_fmix(hash_value: Column) -> Column:
    """Invert the MurmurHash3 finalizer (fmix) to recover the state that produced ``hash_value``."""
    return _apply_steps(
        _low_32_bits(hash_value.cast("long")),
        lambda x: _invert_multiply_uint32(
            _invert_xorshift(x, 16), _FMIX_MULTIPLIERS[1]
        ),
        lambda x: _invert_multiply_uint32(
            _invert_xorshift(x, 13), _FMIX_MULTIPLIERS[0]
        ),
        lambda x: _invert_xorshift(x, 16),
    )


def _int_preimage_of_state(state: Column) -> Column:
    """Return the integer for which Spark's ``hash`` reaches ``state`` just before finalization."""
    return _apply_steps(
        _invert_multiply_uint32(
            _low_32_bits(state.bitwiseXOR(_BLOCK_BYTES) - _STATE_OFFSET), _STATE_FACTOR
        ),
        lambda x: _invert_multiply_uint32(
            _rotate_right(x, 13).bitwiseXOR(_SPARK_SEED), _BLOCK_MULTIPLIERS[1]
        ),
        lambda x: _invert_multiply_uint32(_rotate_right(x, 15), _BLOCK_MULTIPLIERS[0]),
        lambda x: shiftright(shiftleft(x, 32), 32).cast("int"),
    )


def _apply_steps(value: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply ``steps`` to ``value`` in order, evaluating each intermediate result only once."""
    return reduce(transform, steps, array(value))[0]


def _low_32_bits(x: Column) -> Column:
    return x.bitwiseAND(_UINT32_MODULUS - 1)


def _multiply_uint32(x: Column, factor: int) -> Column:
    """Multiply modulo 2**32. The factor is treated as signed to avoid 64-bit overflow."""
    return _low_32_bits(
        x * (factor - _UINT32_MODULUS if factor >= _UINT32_MODULUS // 2 else factor)
    )


def _invert_multiply_uint32(x: Column, factor: int) -> Column:
    return _multiply_uint32(x, pow(factor, -1, _UINT32_MODULUS))


def _rotate_right(x: Column, shift: int) -> Column:
    return _low_32_bits(shiftright(x, shift).bitwiseOR(shiftleft(x, 32 - shift)))


def _invert_xorshift(x: Column, shift: int) -> Column:
    """Return ``y`` such that ``y ^ (y >> shift)`` equals ``x``."""
    return reduce(
        lambda y, n: y.bitwiseXOR(shiftright(x, n)), range(shift, 32, shift), x
    )
