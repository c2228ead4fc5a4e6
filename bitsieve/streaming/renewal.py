"""Screen lookups while ratings change, rebuilding filters whose false-positive rate drifts up.

Newly rated ids are added to the filters immediately, so there are no false negatives. As a result,
filters saturate and keep accepting ids that have changed bucket or been withdrawn. Once a bucket's
recent false-positive rate is significantly above the threshold, its filter is rebuilt from the
current ratings and swapped in between micro-batches of the running query.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    sqrt,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bitsieve.analyses.lookups import REQUESTED_BUCKET_COL, LOOKUP_ID_COL
from bitsieve.functions.buckets import (
    BUCKETS,
    bucket_to_bitmask,
    rating_to_bucket,
    bitmask_contains,
)
from bitsieve.functions.formulas import optimal_num_bits, optimal_num_hashes
from bitsieve.functions.murmur import MURMUR3
from bitsieve.model import DEFAULT_FP_RATE, GROUP_COL, KEY_COL, get_filter_shapes
from bitsieve.operators.audit import with_fp_rate
from bitsieve.operators.build import build_filters, build_nonzero_pages
from bitsieve.operators.counting import (
    all_buckets,
    count_by_group,
    union_by_name,
    sum_by,
)
from bitsieve.operators.probe import Sieve
from bitsieve.operators.slices import (
    SLICE_BITS,
    SLICE_COLUMNS,
    slice_shapes,
    with_slice_columns,
)
from bitsieve.operators.updates import is_valid_update, latest_updates, rate_updates
from bitsieve.plans.materialize import (
    get_broadcast_budget,
    checkpoint,
    materialize_with_size,
    localize_or_checkpoint,
)
from bitsieve.plans.skew import shuffle_partitions
from bitsieve.sources.filter_table import FilterTable
from bitsieve.sources.versioned import BatchId, VersionedTable
from bitsieve.streaming.ledger import LookupLedger
from bitsieve.streaming.members import SHARD, SHARD_ROWS, MemberShards
from bitsieve.streaming.schedule import StreamSchedule
from bitsieve.streaming.screening import route_lookups

_HISTORY_SCHEMA = (
    "batch_no bigint, bucket int, m bigint, lookups bigint, refused bigint, "
    "batch_negatives bigint, batch_false_positives bigint, "
    "negatives bigint, false_positives bigint, fp_rate double, rebuilt boolean"
)
_GROUP_COLUMNS = [GROUP_COL, *SLICE_COLUMNS]
# Even an empty bucket gets a filter with this capacity, since ids may be added later.
_MIN_CAPACITY = 16


class AutoRebuildScreeningJob:
    """A screening job with tables under ``path``: filters, members, changes, lookups and history.

    ``ratings`` is the snapshot before the first update. A filter is rebuilt when its false-positive
    rate over the last ``window`` batches exceeds ``tolerance * p`` by two standard deviations. The
    rate is measured over each batch's distinct ids, since rebuilding cannot protect against a false
    positive on a single hot key. A rebuilt filter is sized for ``headroom`` times its id count,
    since its bucket is known to be changing. Filters larger than ``slice_bits`` are sliced.
    """

    def __init__(
        self,
        ratings: DataFrame,
        path: str,
        p: float = DEFAULT_FP_RATE,
        tolerance: float = 2.0,
        headroom: float = 1.25,
        window: int = 3,
        slice_bits: int = SLICE_BITS,
        shard_rows: int = SHARD_ROWS,
    ) -> None:
        self._spark = ratings.sparkSession
        self._path = path
        self._p = p
        self._limit = tolerance * p
        self._headroom = headroom
        self._window = window
        self._slice_bits = slice_bits
        self._rated = MemberShards(ratings, f"{path}/members", shard_rows)
        self._filters = FilterTable(self._spark, f"{path}/filters")
        self._changes = VersionedTable(
            self._spark, f"{path}/changes", _latest_by_shard, [SHARD]
        )
        self._history = VersionedTable(self._spark, f"{path}/history")
        self._shapes = None

    def start(
        self, updates: DataFrame, lookups: DataFrame, schedule: StreamSchedule
    ) -> StreamingQuery:
        """Start a single query over the update and lookup streams.

        Within a batch, ids are added to the filters before lookups are screened. Lookups for a
        title updated in the same batch may have arrived before or after the update, so they are
        routed and counted but excluded from the false-positive rate.
        """
        if not self._filters.exists():
            self._filters.replace(self._build(self._rated.rows, list(BUCKETS)))
        self._load_shapes()
        self._history.create(StructType.fromDDL(_HISTORY_SCHEMA))
        ledger = LookupLedger(lookups, f"{self._path}/lookups")

        def process_batch(batch_df: DataFrame, batch: BatchId) -> None:
            if not self._history.holds(batch):
                # Every action rescans the whole batch, so checkpoint its updates once.
                valid_updates = batch_df.where(
                    isnull(LOOKUP_ID_COL) & is_valid_update()
                )
                batch_updates = checkpoint(valid_updates.select(updates.columns))
                batch_lookups = batch_df.where(isnotnull(LOOKUP_ID_COL)).select(
                    lookups.columns
                )
                self._apply(batch_updates, batch)
                self._screen(batch_lookups, batch_updates, ledger, batch)
            self._swap(batch)

        return schedule.for_each_batch(union_by_name(updates, lookups), process_batch)

    def history(self) -> DataFrame:
        """Return the filter size ``m``, lookup counts and ``rebuilt`` flag per batch and bucket.

        ``negatives``, ``false_positives`` and ``fp_rate`` cover the batches in the window that were
        served by the same filter.
        """
        return self._history.read()

    def _load_shapes(self) -> None:
        """Cache the filter shapes for reuse across batches, since they only change on a swap."""
        self._shapes = localize_or_checkpoint(get_filter_shapes(self._filters.read()))

    def _apply(self, updates: DataFrame, batch: BatchId) -> None:
        sliced_updates = with_slice_columns(
            rate_updates(updates), self._shapes, {GROUP_COL: GROUP_COL}
        )
        self._changes.upsert(_latest_by_shard(self._rated.with_shard(updates)), batch)
        self._filters.upsert(
            build_nonzero_pages(sliced_updates, self._shapes, groups=_GROUP_COLUMNS),
            batch,
        )

    def _screen(
        self,
        lookups: DataFrame,
        updates: DataFrame,
        ledger: LookupLedger,
        batch: BatchId,
    ) -> None:
        sieve = Sieve(self._filters.read())

        def add_route(new_lookups: DataFrame) -> DataFrame:
            sliced_lookups = with_slice_columns(
                new_lookups, self._shapes, {GROUP_COL: REQUESTED_BUCKET_COL}
            )
            return route_lookups(sliced_lookups, sieve).drop(*SLICE_COLUMNS)

        routed = ledger.record(lookups, batch, add_route).where("route != 'invalid'")
        lookup_counts = routed.selectExpr(
            f"{REQUESTED_BUCKET_COL} AS {GROUP_COL}",
            "1L AS lookups",
            "bigint(route = 'refuse') AS refused",
        )
        refused = _distinct_lookups_without_updates(
            routed.where("route = 'refuse'"), updates
        )
        forwarded, size = materialize_with_size(
            _distinct_lookups_without_updates(
                routed.where("route = 'forward'"), updates
            )
        )
        error_deltas = (
            df.selectExpr(
                f"{REQUESTED_BUCKET_COL} AS {GROUP_COL}",
                f"{negatives}L AS batch_negatives",
                f"{false_positives}L AS batch_false_positives",
            )
            for df, negatives, false_positives in (
                (refused, 1, 0),
                (forwarded, 1, 1),
                (self._asked_members(forwarded, size), -1, -1),
            )
        )
        batch_metrics = union_by_name(
            self._shapes.select(GROUP_COL, "m"), lookup_counts, *error_deltas
        ).selectExpr(
            "*",
            "batch_negatives AS negatives",
            "batch_false_positives AS false_positives",
        )
        window_metrics = sum_by(
            [GROUP_COL], batch_metrics, self._earlier_in_window(batch)
        )
        allowed_fp = col("negatives") * self._limit
        needs_rebuild = (
            col("false_positives") > allowed_fp + 2 * sqrt(allowed_fp)
        ).alias("rebuilt")
        history_rows = with_fp_rate(window_metrics).select(
            expr(f"{batch.number}L AS batch_no"), "*", needs_rebuild
        )
        self._history.upsert(history_rows, batch)

    def _earlier_in_window(self, batch: BatchId) -> DataFrame:
        """Return error counts of the window's earlier batches since each bucket's last rebuild."""
        since_rebuild_sql = f"""NOT bool_or(rebuilt) OVER (
            PARTITION BY {GROUP_COL} ORDER BY batch_no DESC) AS since_rebuild"""
        recent_history = self.history().where(
            f"batch_no > {batch.number - self._window}"
        )
        error_exprs = (
            "batch_negatives AS negatives",
            "batch_false_positives AS false_positives",
        )
        flagged_history = recent_history.selectExpr(
            GROUP_COL, *error_exprs, since_rebuild_sql
        )
        return flagged_history.where("since_rebuild").drop("since_rebuild")

    def _swap(self, batch: BatchId) -> None:
        """Rebuild and swap in flagged filters. Flags come from the history to survive restarts."""
        flagged_history = self.history().where(f"batch_no = {batch.number} AND rebuilt")
        stale_buckets = [
            row[GROUP_COL] for row in flagged_history.select(GROUP_COL).collect()
        ]

        def replace_stale_filters(filters: DataFrame) -> DataFrame:
            rebuilt = self._build(
                checkpoint(self._members(stale_buckets)), stale_buckets, self._headroom
            )
            return union_by_name(
                filters.where(~col(GROUP_COL).isin(stale_buckets)), rebuilt
            )

        if stale_buckets:
            self._filters.replace(
                replace_stale_filters, BatchId(f"{batch.source}-swap", batch.number)
            )
            self._load_shapes()

    def _asked_members(self, forwarded: DataFrame, size: int) -> DataFrame:
        """Return the true positives in ``forwarded``, reading only the relevant shards.

        Membership comes from a title's latest change, falling back to its initial ratings. The
        inner join runs first, so changes are merged only for the requested titles.
        """
        new_bucket = when(col("op") == "rate", rating_to_bucket("rating"))
        changes = self._changes.read(merged=False).withColumn(GROUP_COL, new_bucket)
        candidates = union_by_name(self._rated.rows, changes).where(
            self._rated.needed_by(forwarded)
        )
        latest_sql = f"max(struct(changed_at, update_id, {GROUP_COL} <=> {REQUESTED_BUCKET_COL} AS member)) AS latest"
        membership = (
            candidates.join(_hint_hash_join(forwarded, size), KEY_COL)
            .groupBy(KEY_COL, REQUESTED_BUCKET_COL)
            .agg(expr(latest_sql))
        )
        return membership.where("latest.member")

    def _members(self, buckets: list[int]) -> DataFrame:
        """Return current members of ``buckets``, merging changes only for titles ever in them."""
        in_buckets = col(GROUP_COL).isin(buckets)
        initial_members = self._rated.rows.where(in_buckets)
        changes = self._changes.read(merged=False)
        candidate_ids = (
            union_by_name(initial_members, rate_updates(changes).where(in_buckets))
            .select(KEY_COL)
            .distinct()
        )
        candidate_changes = changes.join(
            _hint_hash_join(*materialize_with_size(candidate_ids)), KEY_COL, "left_semi"
        )
        latest_changes, size = materialize_with_size(latest_updates(candidate_changes))
        unchanged_members = initial_members.join(
            _hint_hash_join(latest_changes, size), KEY_COL, "left_anti"
        )
        return union_by_name(
            unchanged_members, rate_updates(latest_changes).where(in_buckets)
        ).select(KEY_COL, GROUP_COL)

    def _build(
        self, members: DataFrame, buckets: list[int], headroom: float = 1.0
    ) -> DataFrame:
        target_buckets = all_buckets(self._spark).where(col(GROUP_COL).isin(buckets))
        unsliced_shapes = (
            count_by_group(members, domain=target_buckets)
            .withColumn("n", greatest(col("n") * headroom, lit(_MIN_CAPACITY)))
            .withColumns({"scheme": lit(MURMUR3), "m": optimal_num_bits("n", self._p)})
            .withColumn("k", optimal_num_hashes("m", "n"))
        )
        shapes = localize_or_checkpoint(slice_shapes(unsliced_shapes, self._slice_bits))
        sliced_members = with_slice_columns(members, shapes, {GROUP_COL: GROUP_COL})
        return build_filters(sliced_members, shapes, groups=_GROUP_COLUMNS)


def _distinct_lookups_without_updates(
    lookups: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the distinct (id, requested bucket) pairs of ``lookups``, excluding updated titles."""
    requested = lookups.select(
        KEY_COL, bucket_to_bitmask(REQUESTED_BUCKET_COL).alias("buckets")
    )
    unchanged_titles = (
        union_by_name(requested, updates.selectExpr(KEY_COL, "true AS changing"))
        .groupBy(KEY_COL)
        .agg(expr("bit_or(buckets) AS buckets"), expr("max(changing) AS changing"))
        .where("changing IS NULL")
    )
    exploded = unchanged_titles.withColumn(
        REQUESTED_BUCKET_COL, explode(lit(list(BUCKETS)))
    )
    return exploded.where(bitmask_contains("buckets", REQUESTED_BUCKET_COL)).select(
        KEY_COL, REQUESTED_BUCKET_COL
    )


def _hint_hash_join(df: DataFrame, size: int) -> DataFrame:
    """Mark ``df``, of ``size`` bytes and with few rows per id, as the build side of a hash join.

    The probe side needs no sort, and no shuffle either if ``df`` is small enough to broadcast.
    """
    spark = df.sparkSession
    if size <= get_broadcast_budget(spark):
        return broadcast(df)
    # A hash join cannot spill, so use enough partitions for each to fit a task's memory budget.
    num_partitions = max(
        math.ceil(size / get_broadcast_budget(spark)), shuffle_partitions(spark)
    )
    return df.repartition(num_partitions, KEY_COL).hint("shuffle_hash")


def _latest_by_shard(updates: DataFrame) -> DataFrame:
    return latest_updates(updates, SHARD)
