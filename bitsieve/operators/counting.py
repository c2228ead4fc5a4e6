"""Per-group counts, zero-filled for empty groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from bitsieve.functions.buckets import BUCKETS
from bitsieve.model import GROUP_COL
from bitsieve.plans.materialize import to_local_relation


def all_buckets(spark: SparkSession) -> DataFrame:
    """Return one row per rating bucket."""
    bucket_ids = spark.range(BUCKETS.start, BUCKETS.stop, numPartitions=1)
    return bucket_ids.selectExpr(f"int(id) AS {GROUP_COL}")


def materialize_bucket_stats(stats_df: DataFrame) -> DataFrame:
    """Materialize per-bucket statistics as a local relation. Ten small rows need no size check."""
    return to_local_relation(stats_df.toArrow(), stats_df)


def one(name: str) -> Column:
    """Return a literal 1 aliased as ``name``, for counting rows with ``sum_by``."""
    return expr(f"1L AS `{name}`")


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def sum_by(groups: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Union the tables and sum every non-group column per group, replacing null sums with 0.

    This takes one pre-aggregated shuffle where a chain of outer joins would take several.
    """
    combined_df = union_by_name(*tables)
    sum_exprs = [
        expr(f"cast(coalesce(sum(`{name}`), 0) AS {dtype}) AS `{name}`")
        for name, dtype in combined_df.dtypes
        if name not in groups
    ]
    return combined_df.groupBy(*groups).agg(*sum_exprs)


def total_subquery(df: DataFrame, value_col: Column | str | None = None) -> Column:
    """Return a scalar subquery for the sum of ``value_col``, or the row count if it is omitted."""
    total = count("*") if value_col is None else coalesce(F.sum(value_col), lit(0))
    return df.agg(total).scalar()


def count_by_group(
    df: DataFrame, groups: Sequence[str] = (GROUP_COL,), domain: DataFrame | None = None
) -> DataFrame:
    """Count rows per group as ``n``, including duplicates. Rows with a null group are dropped.

    Groups listed in ``domain`` are included even if they are empty.
    """
    unit_counts = df.select(*groups, one("n")).dropna()
    return (
        sum_by(groups, unit_counts)
        if domain is None
        else sum_by(groups, unit_counts, domain)
    )


def with_negative_counts(counts: DataFrame) -> DataFrame:
    """Add ``total``, the overall row count, and ``negatives``, the count outside each group."""
    counts_with_total = counts.withColumn("total", total_subquery(counts, "n"))
    return counts_with_total.withColumn("negatives", col("total") - col("n"))


def order_by_group(df: DataFrame, groups: Sequence[str] = (GROUP_COL,)) -> DataFrame:
    """Sort by group value, so that bucket 10 follows bucket 9."""
    return df.orderBy(*groups)
