"""Incrementally maintain saved filters as ratings change.

Adding ids to a Bloom filter is cheap, but deletion is not supported. Deletes require either
rebuilding the affected filters or a counting Bloom filter, which replaces each bit with a counter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, isnotnull

from bitsieve.functions.murmur import MURMUR3
from bitsieve.model import DEFAULT_FP_RATE, GROUP_COL, KEY_COL, get_group_columns
from bitsieve.operators.build import (
    filters_for,
    filters_from_positions,
    explode_key_positions,
)
from bitsieve.operators.counting import count_by_group, union_by_name, sum_by
from bitsieve.operators.sizing import size_filters
from bitsieve.operators.updates import (
    apply_updates,
    is_valid_update,
    latest_updates,
    compute_membership_changes,
)
from bitsieve.plans.materialize import checkpoint, localize_or_checkpoint
from bitsieve.sources.filter_table import FilterTable
from bitsieve.sources.quarantine import Quarantine
from bitsieve.sources.versioned import BatchId, VersionedTable


def append_to_saved_filters(
    df: DataFrame,
    filters_path: str,
    p: float = DEFAULT_FP_RATE,
    scheme: str = MURMUR3,
    key_col: str = KEY_COL,
) -> DataFrame:
    """Add the keys in ``df`` to the saved filters and return the updated filter table.

    Existing filters keep their shape. A group without one gets a new filter sized by its row count.
    """
    table = FilterTable(df.sparkSession, filters_path)
    counts = count_by_group(
        df.where(isnotnull(key_col)), get_group_columns(table.read())
    )
    table.add_keys(df, key_col, wanted=size_filters(counts, p, scheme))
    return table.read()


def merge_updates_and_rebuild(
    ratings: DataFrame,
    updates: DataFrame,
    ratings_path: str,
    filters_path: str,
    p: float = DEFAULT_FP_RATE,
    scheme: str = MURMUR3,
    quarantine: Quarantine = Quarantine(),
) -> list[int]:
    """Merge a change feed into the ratings, save them, and rebuild the filters of changed buckets.

    The new ratings are committed only after the new filters, so if a run fails in between, a retry
    detects the same changes. Returns the rebuilt buckets.
    """
    spark = ratings.sparkSession
    quarantine.take(updates.where(~is_valid_update()), "unusable updates")
    deduped_updates = checkpoint(latest_updates(updates))
    changes = compute_membership_changes(ratings, deduped_updates)
    changed_buckets = sorted(changes.agg(collect_set(GROUP_COL)).first()[0])

    filter_table = FilterTable(spark, filters_path)
    with VersionedTable(spark, ratings_path).replacing(
        apply_updates(ratings, deduped_updates)
    ) as merged:
        if changed_buckets:
            is_changed = col(GROUP_COL).isin(changed_buckets)
            rebuilt = filters_for(merged.where(is_changed), p, scheme)
            filter_table.replace(
                lambda existing: union_by_name(existing.where(~is_changed), rebuilt)
            )
    return changed_buckets


class CountingFilters:
    """Counting Bloom filters with fixed ``shapes``, stored as ``(bucket, pos, counter)`` rows."""

    def __init__(self, shapes: DataFrame, path: str, scheme: str = MURMUR3) -> None:
        self._shapes = localize_or_checkpoint(shapes)
        self._scheme = scheme
        self._table = VersionedTable(shapes.sparkSession, path, _sum_counters)

    def fill(self, ratings: DataFrame) -> None:
        """Rebuild all counters from each bucket's distinct ids."""
        members = (
            ratings.select(KEY_COL, GROUP_COL)
            .distinct()
            .withColumn("counter", expr("1L"))
        )
        self._table.replace(self._counters_of(members))

    def apply(
        self, ratings: DataFrame, updates: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        """Apply bucket membership changes from ``updates``. ``ratings`` holds the current members.

        Only changed memberships are hashed, and only their counters are written.
        """
        deltas = (
            compute_membership_changes(ratings, latest_updates(updates))
            .selectExpr(KEY_COL, GROUP_COL, "after - least(before, 1) AS counter")
            .where("counter != 0")
        )
        self._table.upsert(self._counters_of(deltas), batch_id)

    def counters(self) -> DataFrame:
        """Return the positions with a positive counter."""
        return self._table.read()

    def filters(self) -> DataFrame:
        """Convert the current counters to a standard Bloom filter table for probing."""
        return filters_from_positions(self.counters(), self._shapes)

    def _counters_of(self, members: DataFrame) -> DataFrame:
        return _sum_counters(explode_key_positions(members, self._shapes, self._scheme))


def _sum_counters(counters: DataFrame) -> DataFrame:
    return sum_by(
        [GROUP_COL, "pos"], counters.select(GROUP_COL, "pos", "counter")
    ).where("counter != 0")
