"""End-to-end audit: read ratings files and report each bucket's measured false-positive rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bitsieve.analyses.row_audits import audit_slices
from bitsieve.functions.murmur import MURMUR3
from bitsieve.model import DEFAULT_FP_RATE, GROUP_COL
from bitsieve.operators.audit import audit, with_fp_rate
from bitsieve.operators.counting import (
    with_negative_counts,
    order_by_group,
    materialize_bucket_stats,
    sum_by,
)
from bitsieve.sources.counts_tsv import write_rate_report
from bitsieve.sources.outputs import check_paths_disjoint
from bitsieve.sources.quarantine import Quarantine
from bitsieve.sources.ratings_tsv import read_and_count_ratings


def run_rate_audit(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    p: float = DEFAULT_FP_RATE,
    scheme: str = MURMUR3,
    header: bool = False,
    quarantine: Quarantine = Quarantine(),
    slices: int = 1,
) -> DataFrame:
    """Build and audit one filter per rating bucket, and write the ``bucket<TAB>rate`` report.

    Returns ``(bucket, n, m, k, negatives, false_positives, fp_rate)`` for buckets 1 to 10. One
    filter holds about 224 million ids at 1%. For more, increase ``slices``; ``m`` is then their sum.
    """
    check_paths_disjoint(spark, input_path, report_path, quarantine.path)
    ratings, counts = read_and_count_ratings(spark, input_path, header, quarantine)
    counts = materialize_bucket_stats(counts)
    if slices == 1:
        result = materialize_bucket_stats(audit(ratings, p, scheme, counts=counts))
    else:
        result = materialize_bucket_stats(
            _aggregate_slices_by_bucket(
                audit_slices(ratings, slices, p, scheme), counts
            )
        )
    write_rate_report(result, report_path)
    return order_by_group(result)


def _aggregate_slices_by_bucket(slice_stats: DataFrame, counts: DataFrame) -> DataFrame:
    """Aggregate slice stats by bucket. A row whose slice has no filter still counts as a negative."""
    bucket_stats = slice_stats.groupBy(GROUP_COL).agg(
        expr("sum(m) AS m"),
        expr("max(k) AS k"),
        expr("sum(false_positives) AS false_positives"),
    )
    totals = sum_by([GROUP_COL], with_negative_counts(counts), bucket_stats)
    return with_fp_rate(
        totals.select(GROUP_COL, "n", "m", "k", "negatives", "false_positives")
    )
