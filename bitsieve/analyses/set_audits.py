"""Set-based audits: each distinct key counts once, and a member is never a false positive.

The input has one row per key and an array of the groups that the key belongs to, as produced by
``collect_bucket_lists``. It is read several times, so checkpoint it if it is expensive to compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, expr, lit

from bitsieve.functions.formulas import expected_fp_rate, implied_rate
from bitsieve.functions.murmur import SCHEMES
from bitsieve.model import DEFAULT_FP_RATE, GROUP_COL, KEY_COL
from bitsieve.operators.audit import with_fp_rate
from bitsieve.operators.build import build_filters
from bitsieve.operators.contents import count_set_bits
from bitsieve.operators.counting import (
    all_buckets,
    count_by_group,
    one,
    union_by_name,
    sum_by,
    total_subquery,
)
from bitsieve.operators.merge import cumulative_union
from bitsieve.operators.probe import Sieve
from bitsieve.operators.ratings import collect_bucket_lists
from bitsieve.operators.sizing import size_filters
from bitsieve.plans.materialize import checkpoint, localize_or_checkpoint

BUCKETS_COL = "buckets"


def explode_memberships(
    keys: DataFrame, array_col: str = BUCKETS_COL, group_col: str = GROUP_COL
) -> DataFrame:
    """Return one row per key and distinct group in its ``array_col`` array."""
    return keys.select(KEY_COL, explode(array_distinct(array_col)).alias(group_col))


def count_non_member_errors(
    filters: DataFrame, keys: DataFrame, filter_stats: DataFrame
) -> DataFrame:
    """Probe every filter with all ``keys`` and add ``negatives`` and ``false_positives`` to its stats.

    ``filter_stats`` has the filters' group columns and ``n``, the number of keys in each filter.
    Members are always accepted, so their count is subtracted instead of looking them up.
    """
    sieve = Sieve(filters)
    return sum_by(sieve.groups, filter_stats, sieve.tally(keys)).selectExpr(
        *filter_stats.columns,
        "tested - n AS negatives",
        "accepted - n AS false_positives",
    )


def audit_sets(
    keys: DataFrame,
    array_col: str = BUCKETS_COL,
    group_col: str = GROUP_COL,
    p: float = DEFAULT_FP_RATE,
) -> DataFrame:
    """Build and audit one filter per group. A key may belong to several groups or to none.

    Returns the same columns as ``operators.audit.audit``.
    """
    members = explode_memberships(keys, array_col, group_col)
    shapes = localize_or_checkpoint(
        size_filters(count_by_group(members, [group_col]), p)
    )
    filters = build_filters(members, shapes, groups=[group_col])
    return with_fp_rate(
        count_non_member_errors(filters, keys, shapes.select(group_col, "n", "m", "k"))
    )


def audit_against_theory(rows: DataFrame, p: float = DEFAULT_FP_RATE) -> DataFrame:
    """Compare each scheme's false positives with theory, to distinguish noise from a faulty hash.

    ``theory_rate`` is derived from the member count, and ``implied_rate`` from the set-bit count.
    ``z`` is the z-score of the false-positive count relative to the count ``implied_rate`` predicts.
    """
    group_cols = ["tested_scheme", GROUP_COL]
    keys = checkpoint(collect_bucket_lists(rows))
    scheme_counts = count_by_group(rows).withColumn(
        "tested_scheme", explode(lit(list(SCHEMES)))
    )
    shapes = size_filters(
        scheme_counts.withColumn("scheme", col("tested_scheme")), p, scheme=None
    )
    filters = checkpoint(
        build_filters(
            explode_memberships(keys), shapes, groups=group_cols, on=[GROUP_COL]
        )
    )

    bit_counts = count_set_bits(filters).drop("scheme")
    expected_fp_sql = "negatives * implied_rate"
    return (
        count_non_member_errors(
            filters,
            keys,
            bit_counts.join(count_by_group(explode_memberships(keys)), GROUP_COL),
        )
        .withColumn("theory_rate", expected_fp_rate("n", "m", "k"))
        .withColumn("implied_rate", implied_rate("set_bits", "m", "k"))
        .selectExpr(
            "tested_scheme AS scheme",
            GROUP_COL,
            "n AS members",
            "negatives",
            "false_positives",
            "theory_rate",
            "implied_rate",
            f"try_divide(false_positives - {expected_fp_sql}, sqrt({expected_fp_sql} * (1 - implied_rate))) AS z",
        )
    )


def audit_thresholds(rows: DataFrame, p: float = DEFAULT_FP_RATE) -> DataFrame:
    """Audit the filters for "rated at least t", for each ``threshold`` t from 1 to 10.

    All filters share one shape, sized for the total row count. Each id is inserted only into the
    filter of its highest bucket, and a threshold's filter is the union of those at or above it.
    """
    group_cols = ["threshold"]
    id_aggs = expr(f"max({GROUP_COL}) AS threshold"), expr("count(*) AS n")
    max_bucket_by_id = checkpoint(rows.groupBy(KEY_COL).agg(*id_aggs))
    counts = localize_or_checkpoint(
        sum_by(group_cols, max_bucket_by_id.select("threshold", "n", one("ids")))
    )
    thresholds = all_buckets(rows.sparkSession).toDF("threshold")
    shapes = size_filters(thresholds.withColumn("n", total_subquery(counts, "n")), p)
    bucket_filters = build_filters(max_bucket_by_id, shapes, groups=group_cols)
    filters = checkpoint(cumulative_union(bucket_filters, "threshold", descending=True))

    member_counts = counts.selectExpr(
        "explode(sequence(1, threshold)) AS threshold", "ids AS n"
    )
    filter_stats = union_by_name(
        member_counts, count_set_bits(filters).select("threshold", "set_bits")
    )
    return count_non_member_errors(
        filters, max_bucket_by_id, filter_stats
    ).withColumnRenamed("n", "members")
