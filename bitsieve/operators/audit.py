"""Measure the observed false-positive rate of each group's filter.

A filter's *negatives* are the rows of other groups, and its *false positives* are the negatives
whose key it matches. Rows are not deduplicated, and a key that belongs to two groups counts as a
false positive for both filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, try_divide

from bitsieve.functions.murmur import MURMUR3
from bitsieve.model import DEFAULT_FP_RATE, GROUP_COL, KEY_COL
from bitsieve.operators.build import build_filters
from bitsieve.operators.counting import count_by_group, sum_by
from bitsieve.operators.probe import Sieve
from bitsieve.operators.sizing import size_filters
from bitsieve.plans.materialize import localize_or_checkpoint


def count_false_positives(
    sieve: Sieve,
    df: DataFrame,
    key: str = KEY_COL,
    group: str | None = GROUP_COL,
    on: Sequence[str] = (),
) -> DataFrame:
    """Return partial ``negatives`` and ``false_positives`` counts per filter, for ``sum_by``.

    If ``group`` is None, every row is treated as a negative for all filters.
    """
    return sieve.tally(df, key, on, group).toDF(
        *sieve.groups, "negatives", "false_positives"
    )


def with_fp_rate(counts: DataFrame) -> DataFrame:
    """Add ``fp_rate``: false positives divided by negatives, or null if there are no negatives."""
    return counts.withColumn("fp_rate", try_divide("false_positives", "negatives"))


def false_positive_counts(
    df: DataFrame, filters: DataFrame, key: str = KEY_COL, group: str | None = GROUP_COL
) -> DataFrame:
    """Probe existing filters in one pass over ``df``, which need not be their source data.

    Returns ``(group, m, k, negatives, false_positives)`` for every filter, including zero counts.
    """
    sieve = Sieve(filters)
    fp_counts = count_false_positives(sieve, df, key, group)
    return sum_by(sieve.groups, sieve.shapes().drop("scheme"), fp_counts)


def false_positive_rates(
    df: DataFrame, filters: DataFrame, key: str = KEY_COL, group: str | None = GROUP_COL
) -> DataFrame:
    """Return ``false_positive_counts`` with each filter's ``fp_rate``."""
    return with_fp_rate(false_positive_counts(df, filters, key, group))


def audit(
    df: DataFrame,
    p: float = DEFAULT_FP_RATE,
    scheme: str = MURMUR3,
    key: str = KEY_COL,
    group: str = GROUP_COL,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Build one filter per group for the target rate ``p``, and test it against all other groups.

    Returns ``(group, n, m, k, negatives, false_positives, fp_rate)``. Rows with a null key or group
    are dropped. The input is scanned to count, build and probe. Precomputed ``counts`` skip the
    first scan and may include empty groups.
    """
    df = df.where(isnotnull(key))
    counts = count_by_group(df, [group]) if counts is None else counts
    shapes = localize_or_checkpoint(size_filters(counts, p, scheme))
    fp_counts = count_false_positives(
        Sieve(build_filters(df, shapes, key, [group])), df, key, group
    )
    return with_fp_rate(sum_by([group], shapes.select(group, "n", "m", "k"), fp_counts))
