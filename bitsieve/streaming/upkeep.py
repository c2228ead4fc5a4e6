"""Incrementally update saved filters from streams. Each batch writes only its changes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from bitsieve.functions.utc import utc_date
from bitsieve.model import (
    DEFAULT_FP_RATE,
    GROUP_COL,
    KEY_COL,
    filter_schema,
    get_filter_shapes,
)
from bitsieve.operators.merge import merge_filters
from bitsieve.operators.packed import is_valid_filter, unite_by_shape
from bitsieve.operators.sizing import size_filters
from bitsieve.operators.updates import rate_updates
from bitsieve.plans.skew import join_lookup
from bitsieve.sources.filter_table import FilterTable
from bitsieve.sources.quarantine import Quarantine
from bitsieve.sources.versioned import BatchId, VersionedTable
from bitsieve.streaming.schedule import StreamSchedule


def start_filter_upkeep(
    updates: DataFrame,
    filters_path: str,
    schedule: StreamSchedule,
    quarantine: Quarantine = Quarantine(),
) -> StreamingQuery:
    """Add each newly rated title to its bucket's saved filter, however late the update arrives.

    Rate updates for buckets without a filter are quarantined.
    """
    table = FilterTable(updates.sparkSession, filters_path)

    def add_batch_keys(batch_df: DataFrame, batch: BatchId) -> None:
        buckets_with_filter = (
            get_filter_shapes(table.read()).where("m > 0").select(GROUP_COL)
        )
        unmatched_updates = join_lookup(
            batch_df, buckets_with_filter, [GROUP_COL], "left_anti"
        )
        (quarantine / f"batch={batch.label}").take(
            unmatched_updates, "updates for buckets without a filter"
        )
        table.add_keys(batch_df, batch=batch)

    return schedule.for_each_batch(rate_updates(updates), add_batch_keys)


def merged_filters_table(
    spark: SparkSession, path: str, groups: Sequence[str]
) -> VersionedTable:
    """Return the table of packed filters and ``inputs`` counts maintained by ``start_merging``."""
    return VersionedTable(spark, path, partial(unite_by_shape, groups=groups))


def start_merging(
    packed: DataFrame,
    groups: Sequence[str],
    table_path: str,
    schedule: StreamSchedule,
    quarantine: Quarantine = Quarantine(),
) -> StreamingQuery:
    """Merge incoming packed filters into one cumulative filter per group and shape."""
    table = merged_filters_table(packed.sparkSession, table_path, groups)
    table.create(unite_by_shape(packed, groups).schema)

    def merge_batch(batch_df: DataFrame, batch: BatchId) -> None:
        (quarantine / f"batch={batch.label}").take(
            batch_df.where(~is_valid_filter()), "unsound filters"
        )
        table.upsert(unite_by_shape(batch_df.where(is_valid_filter()), groups), batch)

    return schedule.for_each_batch(packed, merge_batch)


def start_daily_filters(
    lookups: DataFrame,
    capacity: int,
    filters_path: str,
    schedule: StreamSchedule,
    p: float = DEFAULT_FP_RATE,
) -> StreamingQuery:
    """Maintain one filter of requested ids per UTC ``day`` of ``asked_at``, sized for ``capacity``.

    Late and duplicate rows are ORed into their day's filter, so no watermark or state is needed.
    """
    table = FilterTable(lookups.sparkSession, filters_path)
    daily_keys = lookups.select(KEY_COL, utc_date("asked_at").alias("day")).dropna()
    table.create(filter_schema(daily_keys.select("day").schema))

    def add_batch_keys(batch_df: DataFrame, batch: BatchId) -> None:
        shapes = size_filters(
            batch_df.select("day").distinct().withColumn("n", lit(capacity)), p
        )
        table.add_keys(batch_df, batch=batch, wanted=shapes)

    return schedule.for_each_batch(daily_keys, add_batch_keys)


def rolling_filters(daily_filters: DataFrame, days: int) -> DataFrame:
    """Merge the daily filters over each sliding window of ``days`` days ending on ``last_date``.

    An id expires when the window moves past its last day; nothing is ever deleted from a filter.
    """
    window_end_dates = expr(
        f"explode(transform(sequence(0, {days - 1}), later -> date_add(day, later)))"
    )
    return merge_filters(
        daily_filters.withColumn("last_date", window_end_dates).drop("day")
    )
