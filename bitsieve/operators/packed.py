"""Validate, describe, compare and merge packed filters: ``(scheme, m, k, words)``, one row each.

Packed filters come from external sources and may be corrupt. A *valid* filter has a known scheme;
either ``m = k = 0``, or ``1 <= m < 2^31`` and ``k >= 1``; exactly ``ceil(m / 64)`` words, all
non-null; and no set bit at or above ``m``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    bitmap_or_agg,
    col,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from bitsieve.functions import bits
from bitsieve.functions.formulas import MAX_BITS, implied_rate
from bitsieve.functions.murmur import SCHEMES
from bitsieve.model import SHAPE_COLUMNS, get_group_columns
from bitsieve.operators.contents import explode_set_bit_positions

VALID_SHAPE_SQL = f"(m = 0 AND k = 0 OR m BETWEEN 1 AND {MAX_BITS} AND k >= 1)"
_VALID_FILTER_SQL = f"""
    scheme IN {SCHEMES}
    AND {VALID_SHAPE_SQL}
    AND array_size(words) = ceil(m / 64)
    AND forall(words, word -> word IS NOT NULL)"""


def is_valid_filter() -> Column:
    """Return whether the row is a valid packed filter. The result is never null."""
    has_valid_padding = bits.has_zero_padding(expr("try_element_at(words, -1)"))
    return (expr(_VALID_FILTER_SQL) & has_valid_padding).eqNullSafe(True)


def unpack_filters(packed: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Convert valid packed filters to a filter table that can be probed and merged."""
    return pages_from_bytes(packed, groups, bits.words_to_bytes(col("words")))


def pages_from_bytes(
    shapes: DataFrame, groups: Sequence[str], filter_bytes: Column
) -> DataFrame:
    """Build a filter table from big-endian words, zero-filling any missing trailing words."""
    pages = arrays_zip(
        bits.page_numbers().alias("page"),
        bits.split_bytes(filter_bytes, bits.PAGE_BYTES).alias("bits"),
    )
    padded_page = bits.fit_to_page(expr("coalesce(bits, X'')"))
    return shapes.select(*groups, *SHAPE_COLUMNS, inline(pages)).withColumn(
        "bits", padded_page
    )


def pack_filters(filters: DataFrame) -> DataFrame:
    """Convert a filter table to one row per filter, at most 256 MiB each, for export."""
    return (
        filters.withColumn("words", bits.bytes_to_words(col("bits")))
        .groupBy(*get_group_columns(filters), *SHAPE_COLUMNS)
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(page, words))).words) AS words"
            )
        )
    )


def describe_filters(packed: DataFrame) -> DataFrame:
    """Replace ``words`` with a validity flag and metrics. Metrics are null for invalid filters.

    ``bit_length`` is the highest set position plus 1, ``fill`` is the fraction of bits set, and
    ``implied_rate`` is the false-positive rate expected at that fill ratio.
    """
    words, is_valid = col("words"), col("sound")
    return (
        packed.withColumn("sound", is_valid_filter())
        .withColumn("bit_length", when(is_valid, bits.bit_length(words)))
        .withColumn("set_bits", when(is_valid, bits.count_bits(words)))
        .withColumn("fill", expr("set_bits / greatest(m, 1)"))
        .withColumn("implied_rate", implied_rate("set_bits", "m", "k"))
        .drop("words")
    )


def filter_set_bits(packed: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one ``(names..., pos)`` row per set bit of each valid filter."""
    words = posexplode("words").alias("word_idx", "word")
    return explode_set_bit_positions(
        packed.where(is_valid_filter()).select(*names, words)
    )


def compare_filters(
    left: DataFrame, right: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Compare two tables of packed filters, using ``names`` as the join keys.

    ``status`` is the first that applies of ``left_only``, ``right_only``, ``unsound``,
    ``other_shape``, ``other_bits`` and ``equal``. For the last two, ``left_extra`` and
    ``right_extra`` count the bits set on one side only.
    """

    def prepare_join_side(packed: DataFrame, alias: str) -> DataFrame:
        shape = struct(*SHAPE_COLUMNS).alias("shape")
        filter_struct = struct(is_valid_filter().alias("sound"), shape, "words")
        return packed.select(*names, filter_struct.alias(alias))

    def count_exclusive_bits(side: str, other_side: str) -> Column:
        exclusive_bits = expr(
            f"zip_with({side}.words, {other_side}.words, (x, y) -> x & ~y)"
        )
        return when(
            expr("status IN ('other_bits', 'equal')"), bits.count_bits(exclusive_bits)
        )

    status = expr("""
        CASE WHEN b IS NULL THEN 'left_only'
             WHEN a IS NULL THEN 'right_only'
             WHEN NOT (a.sound AND b.sound) THEN 'unsound'
             WHEN a.shape != b.shape THEN 'other_shape'
             WHEN a.words != b.words THEN 'other_bits'
             ELSE 'equal'
        END""")
    return (
        prepare_join_side(left, "a")
        .join(prepare_join_side(right, "b"), list(names), "full")
        .withColumn("status", status)
        .withColumns(
            {
                "left_extra": count_exclusive_bits("a", "b"),
                "right_extra": count_exclusive_bits("b", "a"),
            }
        )
        .drop("a", "b")
    )


def unite_by_shape(packed: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Merge valid filters by ``groups`` and shape with bitwise OR, counting them as ``inputs``.

    Results can be merged again, in which case their ``inputs`` are summed. Aggregation is per page,
    so a group may have any number of inputs.
    """
    merge_keys = [*groups, *SHAPE_COLUMNS]
    packed_with_counts = (
        packed if "inputs" in packed.columns else packed.withColumn("inputs", lit(1))
    )
    # Every input has all pages of its shape, so ``inputs`` sums to the same value on each page.
    pages = (
        unpack_filters(packed_with_counts, [*groups, "inputs"])
        .groupBy(*merge_keys, "page")
        .agg(
            expr("sum(inputs) AS inputs"),
            bits.fit_to_page(bitmap_or_agg("bits")).alias("bits"),
        )
    )
    return pack_filters(pages).select(*merge_keys, "inputs", "words")


def merge_shards(packed: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Merge each group's valid filters into one, with the status ``merged``.

    A group whose filters differ in shape gets the status ``mismatch`` and null filter columns.
    """
    return (
        unite_by_shape(packed.where(is_valid_filter()), groups)
        .groupBy(*groups)
        .agg(
            expr("sum(inputs) AS inputs"),
            expr("if(count(*) = 1, 'merged', 'mismatch') AS status"),
            expr(
                "if(count(*) = 1, any_value(struct(scheme, m, k, words)), NULL) AS united"
            ),
        )
        .select(*groups, "inputs", "status", "united.*")
    )
