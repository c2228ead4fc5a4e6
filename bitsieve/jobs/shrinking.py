"""Shrink oversized filters without access to their original ids.

A position is a hash modulo ``m``. For a divisor ``d`` of ``m``, the set positions modulo ``d`` are
therefore exactly what a rebuild with ``d`` bits would set. This folding adds no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    expr,
    get,
    isnotnull,
    least,
    posexplode,
    sequence,
    transform,
    when,
)

from bitsieve.functions.bits import PAGE_WORDS, count_bits, page_numbers, words_to_bytes
from bitsieve.functions.formulas import implied_rate
from bitsieve.model import SHAPE_COLUMNS
from bitsieve.operators.build import filters_from_positions
from bitsieve.operators.packed import filter_set_bits, is_valid_filter
from bitsieve.plans.materialize import checkpoint
from bitsieve.plans.skew import shuffle_partitions
from bitsieve.sources.filter_table import save_filters
from bitsieve.sources.quarantine import Quarantine

_ROUNDING_TOLERANCE = 1e-12
_SMALL_DIVISORS_SQL = "filter(sequence(1L, bigint(sqrt(m))), d -> m % d = 0)"
# A trial folds only a prefix of the filter, long enough to hold well over d set bits and so reject
# an undersized d. The prefix length affects only cost, as sizes that pass are then counted exactly.
_TRIAL_END_SQL = "int(least(m, (1.5D * d + 4) * m / greatest(set_bits, 1))) - 1"
# The 64 bits starting at position pos.
_WORD_AT_POS_SQL = """
    shiftrightunsigned(words[pos >> 6], pos & 63)
    | shiftleft(coalesce(get(words, (pos >> 6) + 1), 0L) << 1, 63 - (pos & 63))"""
# Each word of the trial fold is the OR of words spaced d bits apart, truncated at position d.
_TRIAL_SET_BITS_SQL = f"""
    aggregate(sequence(0, int(d) - 1, 64), 0L, (total, start) -> total + aggregate(
        sequence(start, {_TRIAL_END_SQL}, int(d)), 0L,
        (word, pos) -> word | {_WORD_AT_POS_SQL},
        word -> bit_count(shiftleft(word, int(greatest(start - d + 64, 0))))))"""


def shrink_filters(
    packed_filters: DataFrame,
    names: Sequence[str],
    target_rate: Column,
    filters_path: str,
    quarantine: Quarantine = Quarantine(),
) -> DataFrame:
    """Fold each packed filter to the smallest size whose implied rate is at most ``target_rate``.

    ``names`` are the key columns of a filter. A filter that cannot meet its target keeps its size,
    and invalid filters are quarantined. Saves the result as a filter table and returns it.
    """
    quarantine.take(packed_filters.where(~is_valid_filter()), "unsound filters")
    valid_filters = checkpoint(
        packed_filters.where(is_valid_filter())
        .select(
            *names,
            *SHAPE_COLUMNS,
            "words",
            (target_rate + _ROUNDING_TOLERANCE).alias("target"),
        )
        .withColumns(
            {"alone": _has_unique_key(names), "set_bits": count_bits(col("words"))}
        )
    )
    sized = valid_filters.join(
        _find_min_fold_sizes(valid_filters, names), list(names), "left"
    )
    sized = checkpoint(
        sized.withColumn("d", coalesce("d", "m")).drop("target", "set_bits")
    )
    is_unchanged = expr("alone AND d = m")
    # Each set bit explodes into a row, so fix the partition count to stop AQE from coalescing.
    to_fold = sized.where(~is_unchanged).repartition(
        shuffle_partitions(packed_filters.sparkSession), *names
    )
    positions = filter_set_bits(to_fold, [*names, "d"]).select(
        *names, expr("pos % d AS pos")
    )
    folded = filters_from_positions(positions, to_fold.withColumn("m", col("d")), names)
    return save_filters(
        folded.unionByName(_packed_to_filter_table(sized.where(is_unchanged), names)),
        filters_path,
    )


def _has_unique_key(names: Sequence[str]) -> Column:
    """Return whether the row's key is non-null and unique. Rows sharing a key are folded together."""
    has_non_null_key = reduce(and_, map(isnotnull, names))
    return count_if(has_non_null_key).over(Window.partitionBy(*names)) == 1


def _find_min_fold_sizes(valid_filters: DataFrame, names: Sequence[str]) -> DataFrame:
    """Find the smallest divisor ``d`` that meets the target. Folding never lowers the fill ratio.

    A folded filter's set-bit count is bounded above by the original's and below by the trial
    fold's. Exact counts are computed only for sizes where these bounds are inconclusive.
    """
    eligible = valid_filters.where((col("m") > 0) & _meets_target("set_bits", "m"))
    candidates = eligible.withColumn(
        "d", expr(f"explode({_SMALL_DIVISORS_SQL})")
    ).withColumn("d", expr("explode(array_distinct(array(d, m div d)))"))
    upper_bound_passes = expr("alone OR set_bits = 0") & _meets_target("set_bits", "d")
    # With so few set bits per word, an exact count is as cheap as a trial fold.
    skip_trial = expr("NOT alone OR set_bits <= 2 * array_size(words)")
    inconclusive = candidates.where(
        ~upper_bound_passes & (skip_trial | _meets_target(_TRIAL_SET_BITS_SQL, "d"))
    )
    candidate_cols = [*names, "k", "target", "d"]
    bit_counts = (
        filter_set_bits(inconclusive, candidate_cols)
        .groupBy(*candidate_cols, expr("pos % d div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(pos % d % 64))) AS word"))
        .groupBy(*candidate_cols)
        .agg(expr("sum(bit_count(word)) AS set_bits"))
        .unionByName(
            candidates.where(upper_bound_passes).select(*candidate_cols, "set_bits")
        )
    )
    return (
        bit_counts.where(_meets_target("set_bits", "d"))
        .groupBy(*names)
        .agg(F.min("d").alias("d"))
    )


def _meets_target(set_bits: str, m: str) -> Column:
    return implied_rate(set_bits, m, "k") <= col("target")


def _packed_to_filter_table(
    valid_filters: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Convert packed filters to a filter table, page by page to limit memory use on large filters."""

    def encode_page(page: Column) -> Column:
        end = least((page + 1) * PAGE_WORDS, array_size("words"))
        words = transform(
            sequence(page * PAGE_WORDS, end - 1), lambda i: get("words", i)
        )
        return when(end > 0, words_to_bytes(words)).otherwise(b"")

    pages = posexplode(transform(page_numbers(), encode_page)).alias("page", "bits")
    return valid_filters.select(*names, *SHAPE_COLUMNS, pages)
