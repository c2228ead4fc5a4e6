"""Column functions for hash chains and bit positions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod
from pyspark.sql.types import ArrayType, IntegerType

from bitsieve.functions.murmur import MURMUR2, validate_scheme, iter_chained_hashes


def hash_chain(key: Column | str, scheme: str, k: Column | int) -> Column:
    """Return the first ``k`` chained hashes of the UTF-8 key as ``array<int>``; null for a null key."""
    validate_scheme(scheme)

    @arrow_udf(ArrayType(IntegerType()))
    def chained_hashes(keys: pa.Array, counts: pa.Array) -> pa.Array:
        chain_lengths = np.where(keys.is_valid(), counts.fill_null(0), 0)
        hashes = np.empty((chain_lengths.max(initial=0), len(keys)), np.int32)
        for row, step_hashes in zip(hashes, iter_chained_hashes(keys, scheme)):
            row[:] = step_hashes
        values = hashes.T[np.arange(len(hashes)) < chain_lengths[:, None]]
        offsets = pa.array(np.append(0, chain_lengths.cumsum()), pa.int32())
        return pa.ListArray.from_arrays(offsets, values, mask=keys.is_null())

    key_text = (col(key) if isinstance(key, str) else key).cast("string")
    return chained_hashes(key_text, lit(k))


def bit_position(hash_value: Column, m: Column | int, scheme: str) -> Column:
    """Map a signed hash into ``0..m-1``. For hash -7 and m = 5, murmur2 gives 2 and murmur3 gives 3."""
    long_hash = hash_value.cast("long")
    return pmod(
        F.abs(long_hash) if validate_scheme(scheme) == MURMUR2 else long_hash, lit(m)
    )


def first_position(key: Column | str, scheme: str, m: int) -> Column:
    """Return the key's first bit position, for portable hash partitioning into ``m`` partitions."""
    return bit_position(hash_chain(key, scheme, 1)[0], m, scheme).cast("int")
