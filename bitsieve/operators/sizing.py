"""Choose each filter's shape: its hash scheme, number of bits ``m`` and number of hashes ``k``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    format_string,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    raise_error,
    when,
    xxhash64,
)

from bitsieve.functions.buckets import all_buckets_array
from bitsieve.functions.formulas import MAX_BITS, optimal_num_bits, optimal_num_hashes
from bitsieve.functions.murmur import MURMUR3, SCHEMES, validate_scheme
from bitsieve.model import DEFAULT_FP_RATE, GROUP_COL, KEY_COL, SHAPE_COLUMNS
from bitsieve.plans.skew import join_lookup

# 2^15 registers give distinct counts with a standard error of about 0.6%.
_SKETCH_PRECISION = 15


def size_filters(
    counts: DataFrame,
    p: float | str = DEFAULT_FP_RATE,
    scheme: str | None = MURMUR3,
    n: str = "n",
) -> DataFrame:
    """Add ``scheme``, ``m`` and ``k`` for entry count column ``n`` and false positive rate ``p``.

    ``p`` may name a column of rates. If ``scheme`` is None, each row keeps its existing scheme. An
    empty group gets ``m = k = 0``, a filter that accepts nothing. The job fails if a filter would
    need 2^31 bits or more; use ``with_slices`` to exceed that limit.
    """
    scheme_override = {} if scheme is None else {"scheme": lit(validate_scheme(scheme))}
    sized_df = counts.withColumns(
        {**scheme_override, "m": enforce_max_bits(optimal_num_bits(n, p))}
    )
    return sized_df.withColumn("k", optimal_num_hashes("m", n))


def enforce_max_bits(m: Column) -> Column:
    """Return ``m``, failing the job if it exceeds the maximum size of a single filter."""
    error_message = format_string(
        "a filter of %d bits is too large; split its keys into slices", m
    )
    return when(m > MAX_BITS, raise_error(error_message)).otherwise(m)


def attach_params(
    df: DataFrame, shapes: DataFrame, groups: Sequence[str] = (GROUP_COL,)
) -> DataFrame:
    """Join each row to its group's ``scheme``, ``m`` and ``k``, dropping unmatched rows."""
    return join_lookup(df, shapes.select(*groups, *SHAPE_COLUMNS), groups)


def split_valid_settings(settings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(scheme, p)`` rows into valid and invalid DataFrames. Nulls and NaN are invalid."""
    is_valid = (
        col("scheme").isin(*SCHEMES) & (col("p") > 0) & (col("p") < 1)
    ).eqNullSafe(True)
    return settings.where(is_valid), settings.where(~is_valid)


def size_for_settings(counts: DataFrame, settings: DataFrame) -> DataFrame:
    """Size each bucket of ``counts`` once for every valid row of ``settings``."""
    valid_df, _ = split_valid_settings(settings)
    bucket_settings_df = valid_df.withColumn(GROUP_COL, explode(all_buckets_array()))
    return size_filters(bucket_settings_df.join(counts, GROUP_COL), p="p", scheme=None)


def distinct_sketch(key: str) -> Column:
    """Build a HyperLogLog sketch of the keys, hashing them first so empty keys are not skipped."""
    return hll_sketch_agg(xxhash64(key), _SKETCH_PRECISION)


def size_from_distinct_estimate(
    df: DataFrame,
    key: str = KEY_COL,
    groups: Sequence[str] = (GROUP_COL,),
    p: float = DEFAULT_FP_RATE,
) -> DataFrame:
    """Size filters from each group's approximate distinct key count, without shuffling the keys.

    ``m_by_rows`` is the number of bits needed if sized from the row count ``n`` instead.
    """
    counts = (
        df.dropna(subset=[key, *groups])
        .groupBy(*groups)
        .agg(
            count("*").alias("n"),
            hll_sketch_estimate(distinct_sketch(key)).alias("estimate"),
        )
        .select(
            *groups,
            "n",
            optimal_num_bits("n", p).alias("m_by_rows"),
            least(greatest("estimate", lit(1)), "n").alias("distinct_estimate"),
        )
    )
    return size_filters(counts, p, n="distinct_estimate")
