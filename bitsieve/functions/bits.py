"""Filter bit layouts, and column functions that convert between them.

Position ``pos`` is bit ``pos mod 64``, least significant first, of the signed 64-bit *word* with
index ``pos div 64``. Words are serialized big-endian. The bytes are split into *pages* of 4 KiB,
the size that Spark's ``bitmap_or_agg`` works on; only a filter's last page may be shorter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    arrow_udf,
    bit_count,
    call_function,
    coalesce,
    conv,
    expr,
    lit,
    lpad,
    rpad,
    sequence,
    shiftleft,
    shiftright,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType, LongType

WORD_BITS = 64
WORD_BYTES = 8
PAGE_BYTES = 4096
PAGE_WORDS = PAGE_BYTES // WORD_BYTES
# SQL for the size in bytes of an m-bit filter, rounded up to whole words.
FILTER_BYTES_SQL = f"(ceil(m / {WORD_BITS}) * {WORD_BYTES})"

# Mask b selects the bits of a word whose index within the word has bit b set.
_INDEX_MASKS = (
    "aaaaaaaaaaaaaaaa",
    "cccccccccccccccc",
    "f0f0f0f0f0f0f0f0",
    "ff00ff00ff00ff00",
    "ffff0000ffff0000",
    "ffffffff00000000",
)


def page_numbers() -> Column:
    """Return the page numbers of the row's ``m``-bit filter. A zero-bit filter has an empty page 0."""
    return expr(
        f"sequence(0, int(greatest(ceil({FILTER_BYTES_SQL} / {PAGE_BYTES}) - 1, 0)))"
    )


def fit_to_page(bits: Column | str) -> Column:
    """Truncate or zero-pad ``bits`` to the page length given by the row's ``m`` and ``page``."""
    length = expr(f"int(least({FILTER_BYTES_SQL} - page * {PAGE_BYTES}, {PAGE_BYTES}))")
    return rpad(bits, length, lit(bytes(1)))


def split_bytes(data: Column, chunk_size: int) -> Column:
    """Split a binary value into chunks of ``chunk_size`` bytes; the last may be shorter."""

    def split_into_chunks(value: Column) -> Column:
        starts = sequence(lit(1), F.length(value), lit(chunk_size))
        chunks = transform(starts, lambda start: substring(value, start, chunk_size))
        return when(F.length(value) > 0, chunks).otherwise(array())

    # Each read of a binary column copies all of it, so bind it to a lambda variable once.
    return transform(array(data), split_into_chunks)[0]


def bytes_to_int64(data: Column) -> Column:
    """Decode eight bytes as a big-endian signed integer."""
    return conv(F.hex(data), 16, -10).cast("long")


def bytes_to_int32(data: Column) -> Column:
    """Decode four bytes as a big-endian signed integer."""
    return shiftright(shiftleft(bytes_to_int64(data), 32), 32).cast("int")


def int32_to_bytes(value: Column) -> Column:
    """Encode an integer in ``0..2^31-1`` as four big-endian bytes."""
    return unhex(lpad(F.hex(value), 8, "0"))


def bytes_to_words(data: Column) -> Column:
    """Decode a word-aligned binary value as an array of big-endian words.

    Spark can only convert bytes to a number through hexadecimal and decimal strings, which takes
    over twenty times as long as letting Arrow reinterpret the buffer.
    """

    @arrow_udf(ArrayType(LongType()))
    def as_words(values: pa.Array) -> pa.Array:
        filled = values.fill_null(b"")
        words = np.frombuffer(b"".join(filled.to_numpy(zero_copy_only=False)), ">i8")
        end_offsets = pc.binary_length(filled).to_numpy().cumsum() // WORD_BYTES
        offsets = pa.array(np.append(0, end_offsets), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, words.astype(np.int64), mask=values.is_null()
        )

    return as_words(data)


def words_to_bytes(words: Column) -> Column:
    """Encode an array of words as big-endian bytes."""
    hex_words = transform(words, lambda word: lpad(F.hex(word), 2 * WORD_BYTES, "0"))
    return unhex(array_join(hex_words, ""))


def count_bits(words: Column) -> Column:
    """Count the set bits in an array of words."""
    return aggregate(
        words, lit(0).cast("long"), lambda total, word: total + bit_count(word)
    )


def bit_length(words: Column) -> Column:
    """Return the highest set position in an array of words plus 1, or 0 if no bit is set."""

    def get_end_position(word: Column, index: Column) -> Column:
        return when(word != 0, index.cast("long") * WORD_BITS + F.length(F.bin(word)))

    return coalesce(array_max(transform(words, get_end_position)), lit(0))


def sum_of_positions() -> Column:
    """Sum the set-bit positions of the row's ``word`` at ``word_idx`` without enumerating them."""
    terms = [f"bigint(word_idx) * {WORD_BITS} * bit_count(word)"]
    for b, hex_mask in enumerate(_INDEX_MASKS):
        mask = int.from_bytes(bytes.fromhex(hex_mask), "big", signed=True)
        terms.append(f"{2**b} * bit_count(word & {mask}L)")
    return expr(" + ".join(terms))


def has_zero_padding(last_word: Column) -> Column:
    """Return whether the last word of the row's filter has no bit set at or above position ``m``."""
    used_bits = expr(f"int(m % {WORD_BITS})")
    return (used_bits == 0) | (
        call_function("shiftrightunsigned", last_word, used_bits) == 0
    )
