"""Scalable per-bucket Bloom filters for unbounded streams, which add tiers as they fill up.

Tier ``t`` targets a false-positive rate of ``p / (t * (t + 1))``, so the combined rate stays below
``p`` for any number of tiers. A new tier has capacity for twice the ids seen so far, which keeps
the tier count low, and very large tiers are split into slices. Based on Almeida et al.,
"Scalable Bloom Filters" (2007).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    collect_set,
    count,
    explode,
    expr,
    lit,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bitsieve.functions.buckets import (
    bucket_to_bitmask,
    all_buckets_array,
    bitmask_contains,
)
from bitsieve.functions.formulas import estimate_cardinality_from_bits
from bitsieve.model import (
    DEFAULT_FP_RATE,
    GROUP_COL,
    KEY_COL,
    SHAPE_COLUMNS,
    filter_schema,
    get_filter_shapes,
)
from bitsieve.operators.build import build_nonzero_pages
from bitsieve.operators.contents import count_set_bits
from bitsieve.operators.counting import count_by_group, union_by_name, sum_by
from bitsieve.operators.probe import Sieve
from bitsieve.operators.ratings import collect_bucket_flags
from bitsieve.operators.sizing import size_filters
from bitsieve.operators.slices import slice_index
from bitsieve.operators.updates import rate_updates
from bitsieve.plans.materialize import checkpoint, localize_or_checkpoint
from bitsieve.sources.filter_table import FilterTable
from bitsieve.sources.versioned import BatchId
from bitsieve.streaming.schedule import StreamSchedule

_TIER_COLUMNS = [GROUP_COL, "tier", "slices"]
_INITIAL_CAPACITY = 512


def start_growing_filters(
    updates: DataFrame,
    filters_path: str,
    schedule: StreamSchedule,
    p: float = DEFAULT_FP_RATE,
    slice_capacity: int = 2**25,
) -> StreamingQuery:
    """Add each rate update's id to its bucket's scalable filter without rereading earlier ids."""
    table = FilterTable(updates.sparkSession, filters_path)
    group_schema = StructType.fromDDL("bucket int, tier int, slices int, slice_no int")
    table.create(filter_schema(group_schema))

    def upsert_batch(batch_df: DataFrame, batch: BatchId) -> None:
        table.upsert(
            lambda filters: build_incremental_pages(
                batch_df, filters, p, slice_capacity
            ),
            batch,
        )

    return schedule.for_each_batch(
        rate_updates(updates).select(KEY_COL, GROUP_COL), upsert_batch
    )


def build_incremental_pages(
    df: DataFrame, filters: DataFrame, p: float, slice_capacity: int
) -> DataFrame:
    """Build the pages to merge into ``filters`` so that they also accept the ids in ``df``.

    Ids that are already accepted use no capacity. The rest go into the bucket's latest tier if they
    all fit, and otherwise into a new tier.
    """
    ids = df.select(KEY_COL, GROUP_COL).distinct()
    new_ids = checkpoint(
        _probe_tiers(ids, filters, on=[GROUP_COL])
        .groupBy(KEY_COL, GROUP_COL)
        .agg(count("hit").alias("hits"))
        .where("hits = 0")
    )
    bucket_stats = localize_or_checkpoint(
        count_by_group(new_ids).join(_get_latest_tiers(filters), GROUP_COL, "left")
    )
    has_capacity = expr("(n <= room) IS TRUE")
    new_tiers = (
        bucket_stats.where(~has_capacity)
        .selectExpr(
            GROUP_COL,
            "coalesce(tier, 0) + 1 AS tier",
            f"greatest(n + 2 * coalesce(held, 0), {_INITIAL_CAPACITY}) AS capacity",
        )
        .withColumn("slices", expr(f"int(ceil(capacity / {slice_capacity}))"))
        .withColumn("n", expr("ceil(capacity / slices)"))
        .transform(size_filters, f"{p}D / (tier * (tier + 1))")
    )
    active_tiers = union_by_name(
        bucket_stats.where(has_capacity), new_tiers.withColumn("opened", lit(True))
    )
    target_tiers = active_tiers.select(*_TIER_COLUMNS, *SHAPE_COLUMNS, "opened")

    shapes = target_tiers.withColumn(
        "slice_no", expr("explode(sequence(0, slices - 1))")
    )
    # There is one target tier per bucket, so at most ten rows are broadcast.
    sliced_ids = new_ids.join(broadcast(target_tiers), GROUP_COL).withColumn(
        "slice_no", slice_index()
    )
    group_cols = [*_TIER_COLUMNS, "slice_no"]
    join_keys = [GROUP_COL, "slice_no"]
    return build_nonzero_pages(
        sliced_ids, shapes, KEY_COL, group_cols, join_keys, new=shapes.where("opened")
    )


def with_accepted_buckets(ids: DataFrame, filters: DataFrame) -> DataFrame:
    """Add ``accepted`` to distinct rows: a bitmask of the buckets whose filter accepts the id."""
    accepted_mask = bit_or(bucket_to_bitmask("hit.bucket")).alias("accepted")
    return _probe_tiers(ids, filters, on=[]).groupBy(*ids.columns).agg(accepted_mask)


def audit_growing_filters(
    filters: DataFrame, members: DataFrame, probe_ids: DataFrame
) -> DataFrame:
    """Test each bucket's scalable filter against its ``members`` and the distinct ``probe_ids``."""
    ids = collect_bucket_flags(members).join(
        probe_ids.selectExpr(KEY_COL, "true AS listed"), KEY_COL, "full"
    )
    outcomes = (
        with_accepted_buckets(ids, filters)
        .groupBy("flags", "listed", "accepted")
        .count()
        .withColumn(GROUP_COL, explode(all_buckets_array()))
        .withColumn("member", bitmask_contains("flags", GROUP_COL))
        .withColumn("accepted", bitmask_contains("accepted", GROUP_COL))
        .selectExpr(
            GROUP_COL,
            "if(member, count, 0) AS members",
            "if(member AND NOT accepted, count, 0) AS false_negatives",
            "if(listed AND NOT member, count, 0) AS negatives",
            "if(listed AND NOT member AND accepted, count, 0) AS false_positives",
        )
    )
    sizes = get_filter_shapes(filters).selectExpr(GROUP_COL, "m AS total_bits")
    return sum_by([GROUP_COL], outcomes, sizes).where("members > 0")


def _probe_tiers(ids: DataFrame, filters: DataFrame, on: Sequence[str]) -> DataFrame:
    """Probe each id against its slice of every tier, retaining ids that match no tier."""
    sieve = Sieve(filters)
    slice_counts = sieve.shapes().agg(collect_set("slices")).first()[0] or [1]
    exploded_ids = ids.withColumn("slices", explode(lit(slice_counts)))
    sliced_ids = exploded_ids.withColumn("slice_no", slice_index())
    return sieve.hits(sliced_ids, on=[*on, "slices", "slice_no"], outer=True)


def _get_latest_tiers(filters: DataFrame) -> DataFrame:
    """Return the latest tier of each bucket.

    ``room`` estimates its remaining capacity, and ``held`` the number of ids across all tiers.
    """
    tiers = (
        count_set_bits(filters)
        .groupBy(*_TIER_COLUMNS, *SHAPE_COLUMNS)
        .agg(
            estimate_cardinality_from_bits("sum(set_bits)", "sum(m)", "k").alias(
                "held"
            ),
            expr("sum(m) * ln(2) / k AS capacity"),
        )
    )
    latest_tier_sql = (
        "max(struct(tier, slices, scheme, m, k, capacity - held AS room)) AS newest"
    )
    by_bucket = tiers.groupBy(GROUP_COL).agg(
        expr(latest_tier_sql), expr("sum(held) AS held")
    )
    return by_bucket.select(GROUP_COL, "newest.*", "held")
