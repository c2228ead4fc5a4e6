"""Serve a log of lookups, ``(lookup_id, title_id, asked_bucket, ...)``, from filters.

A lookup may be delivered several times, always as an exact duplicate, and the log may be heavily
skewed towards one id. Lookups are therefore deduplicated first by ``lookup_id``, which is evenly
distributed, and anything keyed by id is then pre-aggregated or salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    desc,
    expr,
    isnotnull,
    row_number,
)

from bitsieve.functions.buckets import BUCKETS, all_buckets_array, bitmask_to_buckets
from bitsieve.model import DEFAULT_FP_RATE, GROUP_COL, KEY_COL
from bitsieve.operators.blobs import validate_filter_blobs, filters_from_blobs
from bitsieve.operators.build import build_filters, filters_for
from bitsieve.operators.counting import count_by_group, one, sum_by
from bitsieve.operators.probe import Sieve, might_contain
from bitsieve.operators.ratings import collect_bucket_flags
from bitsieve.operators.sizing import size_filters
from bitsieve.plans.materialize import checkpoint, localize_or_checkpoint
from bitsieve.plans.skew import join_salted
from bitsieve.sources.filter_table import save_filters

LOOKUP_ID_COL = "lookup_id"
REQUESTED_BUCKET_COL = "asked_bucket"
VALID_LOOKUP_SQL = f"({KEY_COL} IS NOT NULL AND {REQUESTED_BUCKET_COL} BETWEEN {BUCKETS[0]} AND {BUCKETS[-1]}) IS TRUE"


def answer_lookups(lookups_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return one row per lookup, with ``might_contain`` from the requested bucket's filter."""
    probes_df = lookups_df.select(LOOKUP_ID_COL, KEY_COL, REQUESTED_BUCKET_COL)
    return might_contain(
        probes_df, filters_df, asked={GROUP_COL: REQUESTED_BUCKET_COL}
    ).distinct()


def answer_from_site_files(lookups_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Answer each lookup from the filter file for its ``site_id`` and bucket.

    ``answer`` is invalid, no_filter (the file is missing or fails validation), maybe or no.
    """
    sieve = Sieve(
        checkpoint(
            filters_from_blobs(validate_filter_blobs(files_df), ["site_id", GROUP_COL])
        )
    )
    probes_df = lookups_df.select(
        LOOKUP_ID_COL, KEY_COL, REQUESTED_BUCKET_COL, "site_id"
    )
    probed_df = sieve.might_contain(
        probes_df, asked={GROUP_COL: REQUESTED_BUCKET_COL}, without_filter=None
    )
    return probed_df.selectExpr(
        LOOKUP_ID_COL,
        f"""CASE WHEN site_id IS NULL OR NOT ({VALID_LOOKUP_SQL}) THEN 'invalid'
                 WHEN might_contain IS NULL THEN 'no_filter'
                 WHEN might_contain THEN 'maybe'
                 ELSE 'no'
            END AS answer""",
    ).distinct()


def prefilter_lookups(lookups_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return the distinct lookups that pass their bucket's filter. The rest are never shuffled."""
    probed_df = might_contain(
        lookups_df.select(LOOKUP_ID_COL, KEY_COL, REQUESTED_BUCKET_COL),
        filters_df,
        asked={GROUP_COL: REQUESTED_BUCKET_COL},
    )
    return probed_df.where("might_contain").drop("might_contain").distinct()


def aggregate_lookups_by_id(lookups_df: DataFrame, *min_cols: str) -> DataFrame:
    """Count the ``lookups`` per requested id, and take the minimum of each of ``min_cols``."""
    return (
        lookups_df.select(LOOKUP_ID_COL, KEY_COL, *min_cols)
        .where(isnotnull(KEY_COL))
        .distinct()
        .groupBy(KEY_COL)
        .agg(
            expr("count(*) AS lookups"), *(F.min(name).alias(name) for name in min_cols)
        )
    )


def prefiltered_join(
    lookups_df: DataFrame, ratings_df: DataFrame, filters_df: DataFrame
) -> DataFrame:
    """Join the lookups that pass the filters to the ratings; false positives get 0 ``matches``."""
    matches_df = ratings_df.groupBy(
        KEY_COL, col(GROUP_COL).alias(REQUESTED_BUCKET_COL)
    ).agg(expr("count(*) AS matches"), expr("max(rating) AS best_rating"))
    joined_df = join_salted(
        prefilter_lookups(lookups_df, filters_df),
        matches_df,
        [KEY_COL, REQUESTED_BUCKET_COL],
        "left",
        lookups_df,
    )
    return joined_df.selectExpr(
        LOOKUP_ID_COL,
        KEY_COL,
        REQUESTED_BUCKET_COL,
        "coalesce(matches, 0) AS matches",
        "best_rating",
    )


def top_false_positive_ids(
    lookups_df: DataFrame, ratings_df: DataFrame, filters_df: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` ids with the most false-positive lookups in each bucket."""
    fp_counts_df = checkpoint(
        prefilter_lookups(lookups_df, filters_df)
        .groupBy(KEY_COL, col(REQUESTED_BUCKET_COL).alias(GROUP_COL))
        .agg(expr("count(*) AS wasted"))
        .join(
            ratings_df.select(KEY_COL, GROUP_COL).distinct(),
            [KEY_COL, GROUP_COL],
            "left_anti",
        )
    )
    totals_df = fp_counts_df.groupBy(GROUP_COL).agg(expr("sum(wasted) AS total"))
    rank = row_number().over(
        Window.partitionBy(GROUP_COL).orderBy(desc("wasted"), KEY_COL)
    )
    return (
        fp_counts_df.withColumn("place", rank)
        .where(col("place") <= top_n)
        .join(totals_df, GROUP_COL)
        .selectExpr(
            GROUP_COL, "place", KEY_COL, "wasted", "wasted / total AS wasted_share"
        )
    )


def find_candidate_buckets(
    lookups_df: DataFrame, ratings_df: DataFrame, filters_df: DataFrame
) -> DataFrame:
    """For each requested id, list the buckets whose filter accepts it and those it is rated in."""
    # Join before probing: aggregation leaves both sides partitioned by id, and Spark loses that
    # partitioning information after a probe. The join's hash table holds only one narrow row per
    # rated id in a partition.
    ids_df = aggregate_lookups_by_id(lookups_df).join(
        collect_bucket_flags(ratings_df).hint("shuffle_hash"), KEY_COL, "left"
    )
    hits_df = Sieve(filters_df).hits(ids_df, as_list=True)
    hit_buckets = col("hits.bucket").cast("array<int>")
    return hits_df.select(
        KEY_COL,
        "lookups",
        array_intersect(all_buckets_array(), hit_buckets).alias("candidates"),
        bitmask_to_buckets("flags").alias("true_buckets"),
    )


def unknown_ids(
    lookups_df: DataFrame, catalog_df: DataFrame, p: float = DEFAULT_FP_RATE
) -> DataFrame:
    """Return requested ids missing from the catalog, and whether a catalog filter rejects them."""
    unmatched_df = aggregate_lookups_by_id(lookups_df, "arrived_at").join(
        catalog_df, KEY_COL, "left_anti"
    )
    return might_contain(
        unmatched_df, filters_for(catalog_df, p, groups=[])
    ).selectExpr(
        KEY_COL,
        "lookups",
        "arrived_at AS first_arrived",
        "NOT might_contain AS proved_by_filter",
    )


def measure_shard_index(
    lookups_df: DataFrame,
    stored_df: DataFrame,
    shard_col: str,
    index_path: str,
    p: float = DEFAULT_FP_RATE,
) -> DataFrame:
    """Save a data-skipping index with one filter per shard, and measure the reads it avoids.

    Of ``probes`` distinct requested ids, the index routes ``shard_reads`` to a shard, and
    ``needed_reads`` actually exist in it.
    """
    stored_df = stored_df.select(KEY_COL, shard_col).dropna()
    shapes_df = localize_or_checkpoint(
        size_filters(count_by_group(stored_df, [shard_col]), p)
    )
    index_df = save_filters(
        build_filters(stored_df, shapes_df, groups=[shard_col]), index_path
    )
    requested_ids_df = checkpoint(lookups_df.select(KEY_COL).dropna().distinct())
    return sum_by(
        [shard_col],
        shapes_df.select(shard_col, "n", "m", "k"),
        Sieve(index_df)
        .tally(requested_ids_df)
        .toDF(shard_col, "probes", "shard_reads"),
        stored_df.distinct()
        .join(requested_ids_df, KEY_COL)
        .select(shard_col, one("needed_reads")),
    ).withColumn("skipped_share", expr("try_divide(probes - shard_reads, probes)"))
