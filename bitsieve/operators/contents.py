"""Inspect filter tables: extract words and bits, count set bits, and compare filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    posexplode_outer,
    struct,
)

from bitsieve.functions.bits import PAGE_WORDS, bytes_to_words, sum_of_positions
from bitsieve.model import SHAPE_COLUMNS, get_group_columns


def explode_filter_words(filters: DataFrame, outer: bool = False) -> DataFrame:
    """Explode filters into one row per ``word``, zeros included, with a 0-based ``word_idx``.

    If ``outer`` is set, a zero-length filter produces one row with both columns null.
    """
    explode = posexplode_outer if outer else posexplode
    return (
        filters.select(
            "*", explode(bytes_to_words(col("bits"))).alias("word_idx", "word")
        )
        .withColumn("word_idx", expr(f"bigint(page) * {PAGE_WORDS} + word_idx"))
        .drop("page", "bits")
    )


def explode_set_bit_positions(words: DataFrame) -> DataFrame:
    """Explode ``word_idx`` and ``word`` from ``explode_filter_words`` into a ``pos`` per set bit."""
    return (
        words.where("word != 0")
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .where("bit_get(word, bit) = 1")
        .selectExpr(
            "* EXCEPT (word_idx, word, bit)", "bigint(word_idx) * 64 + bit AS pos"
        )
    )


def compare_filters(left: DataFrame, right: DataFrame) -> DataFrame:
    """Flag each group in either table as ``equal`` if both sides have the same shape and bits."""
    groups = get_group_columns(left)
    left_pages, right_pages = (
        df.select(*groups, "page", struct(*SHAPE_COLUMNS, "bits").alias(alias))
        for df, alias in ((left, "a"), (right, "b"))
    )
    joined_pages = left_pages.join(right_pages, [*groups, "page"], "full")
    return joined_pages.groupBy(*groups).agg(expr("bool_and(a <=> b) AS equal"))


def count_set_bits(filters: DataFrame) -> DataFrame:
    """Return one row per filter with its shape and ``set_bits`` count."""
    by_filter = filters.groupBy(*get_group_columns(filters), *SHAPE_COLUMNS)
    return by_filter.agg(expr("sum(bitmap_count(bits)) AS set_bits"))


def compute_checksums(filters: DataFrame) -> DataFrame:
    """Compute each filter's ``set_bits`` and ``position_sum``, the sum of its set bit positions.

    Together they are a cheap way to check whether two runs produced the same filter.
    """
    id_cols = [*get_group_columns(filters), *SHAPE_COLUMNS]
    return compute_word_checksums(explode_filter_words(filters, outer=True), id_cols)


def compute_word_checksums(words: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute the same values as ``compute_checksums`` from ``(names..., word_idx, word)`` rows."""
    return words.groupBy(*names).agg(
        expr("coalesce(sum(bit_count(word)), 0) AS set_bits"),
        coalesce(F.sum(sum_of_positions()), lit(0)).alias("position_sum"),
    )
