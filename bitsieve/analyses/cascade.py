"""Filter cascades: exact membership for a known set of ids in a few bits per id.

Level 1 stores a bucket's members. Each subsequent level stores the previous level's false
positives and is probed with the previous level's entries. See Larisch et al., "CRLite"
(IEEE S&P, 2017).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, sequence

from bitsieve.analyses.set_audits import explode_memberships
from bitsieve.model import DEFAULT_FP_RATE, GROUP_COL, KEY_COL
from bitsieve.operators.build import build_filters
from bitsieve.operators.counting import count_by_group, union_by_name, total_subquery
from bitsieve.operators.probe import Sieve
from bitsieve.operators.ratings import collect_bucket_lists
from bitsieve.operators.sizing import size_filters
from bitsieve.plans.materialize import checkpoint, localize_or_checkpoint
from bitsieve.sources.filter_table import save_filters


def build_cascade(
    df: DataFrame, filters_path: str, p: float = DEFAULT_FP_RATE, max_levels: int = 30
) -> DataFrame:
    """Build and save a cascade per bucket, stopping at the first level with no false positives.

    Returns ``(bucket, level_no, held, m, k, tested, accepted)``. Each level is built for all
    buckets at once, and its ids are checkpointed so the query plan does not grow with the depth.
    """
    group_cols = [GROUP_COL, "level_no"]
    keys_df = checkpoint(collect_bucket_lists(df))
    level_ids_df = explode_memberships(keys_df)
    probe_ids_df = None
    shapes_df = _size_level_filters(level_ids_df, 1, p)
    shape_dfs, filter_dfs = [shapes_df], []
    for level_no in range(1, max_levels + 1):
        level_key = _level_key(lit(level_no))
        entries_df = level_ids_df.select(GROUP_COL, level_key)
        filter_dfs.append(
            checkpoint(
                build_filters(
                    entries_df, shapes_df, "level_key", group_cols, on=[GROUP_COL]
                )
            )
        )
        sieve = Sieve(filter_dfs[-1].drop("level_no"))
        if probe_ids_df is None:
            hits_df = sieve.hits(keys_df.select("*", level_key), "level_key")
            false_positives_df = hits_df.where(
                "NOT array_contains(buckets, hit.bucket)"
            ).select(KEY_COL, "hit.*")
        else:
            probed_df = sieve.might_contain(
                probe_ids_df.select("*", level_key), "level_key"
            )
            false_positives_df = probed_df.where("might_contain").select(
                KEY_COL, GROUP_COL
            )
        level_ids_df, probe_ids_df = checkpoint(false_positives_df), level_ids_df
        shapes_df = _size_level_filters(level_ids_df, level_no + 1, p)
        shape_dfs.append(shapes_df)
        if shapes_df.isEmpty():
            break

    save_filters(union_by_name(*filter_dfs).hint("rebalance"), filters_path)
    window_sql = "OVER (PARTITION BY bucket ORDER BY level_no)"
    return (
        union_by_name(*shape_dfs)
        .withColumn("ids", total_subquery(keys_df))
        .selectExpr(
            GROUP_COL,
            "level_no",
            "n AS held",
            "m",
            "k",
            f"coalesce(lag(n) {window_sql}, ids - n) AS tested",
            f"coalesce(lead(n) {window_sql}, 0) AS accepted",
        )
        .where(f"level_no <= {max_levels}")
    )


def get_cascade_members(ids_df: DataFrame, cascade_df: DataFrame) -> DataFrame:
    """Return the distinct ``(title_id, bucket)`` rows that the cascade classifies as members.

    An id is a member if the first level that rejects it, or is missing, is even-numbered. The
    result is exact for the ids that the cascade was built from.
    """
    sieve = Sieve(cascade_df)
    depth = sieve.shapes().agg(F.max("level_no")).first()[0] or 0
    probes_df = (
        ids_df.select(KEY_COL, GROUP_COL)
        .withColumn("level_no", explode(sequence(lit(1), lit(depth + 1))))
        .select("*", _level_key(col("level_no")))
    )
    return (
        sieve.might_contain(probes_df, "level_key")
        .where("NOT might_contain")
        .groupBy(KEY_COL, GROUP_COL)
        .agg(F.min("level_no").alias("rejected_at"))
        .where("rejected_at % 2 = 0")
        .drop("rejected_at")
    )


def _level_key(level_no: Column) -> Column:
    """Salt the id with the level number so false positives are independent across levels."""
    return concat(level_no.cast("string"), lit(":"), KEY_COL).alias("level_key")


def _size_level_filters(level_ids_df: DataFrame, level_no: int, p: float) -> DataFrame:
    return localize_or_checkpoint(
        size_filters(count_by_group(level_ids_df), p).withColumn(
            "level_no", lit(level_no)
        )
    )
