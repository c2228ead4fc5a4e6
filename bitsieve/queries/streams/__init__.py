"""Run each streaming job until it has processed all available data in its source table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode_outer

from bitsieve.model import SHAPE_COLUMNS
from bitsieve.operators.contents import compute_checksums, compute_word_checksums
from bitsieve.operators.updates import rate_updates
from bitsieve.plans.materialize import scratch_path
from bitsieve.queries.inputs import (
    build_default_bucket_filters,
    write_dump_files,
    read_valid_ratings,
    save_bucket_filters,
)
from bitsieve.sources.filter_table import load_filters
from bitsieve.sources.tables import read_table, stream_table
from bitsieve.sources.versioned import VersionedTable
from bitsieve.streaming import counts, first_seen, growing, screening, upkeep
from bitsieve.streaming.ledger import LookupLedger
from bitsieve.streaming.renewal import AutoRebuildScreeningJob
from bitsieve.streaming.replay import replay
from bitsieve.streaming.schedule import StreamSchedule


def stream_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all dump files and return the final bucket counts and filter sizes."""
    path = scratch_path(spark, "counts")
    quarantine_path = scratch_path(spark, "quarantine")
    dump_path = write_dump_files(spark, data_dir)
    for query in counts.start_bucket_counts(
        spark, dump_path, path, quarantine_path, _available_now_schedule(spark)
    ):
        query.awaitTermination()
    return VersionedTable(spark, path).read().drop("scheme")


def stream_filter_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all rating updates into the saved bucket filters and return their checksums."""
    path = save_bucket_filters(spark, data_dir)
    updates = stream_table(spark, data_dir, "rating_updates")
    upkeep.start_filter_upkeep(
        updates, path, _available_now_schedule(spark)
    ).awaitTermination()
    return compute_checksums(load_filters(spark, path)).drop("scheme")


def stream_merge_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the streamed shard filters by site, bucket and shape, and return their checksums."""
    path = scratch_path(spark, "united")
    groups = ["site_id", "bucket_no"]
    shards = stream_table(spark, data_dir, "stored_filters")
    upkeep.start_merging(
        shards, groups, path, _available_now_schedule(spark)
    ).awaitTermination()
    merged_filters = upkeep.merged_filters_table(spark, path, groups).read()
    words = merged_filters.select(
        "*", posexplode_outer("words").alias("word_idx", "word")
    )
    return compute_word_checksums(words, [*groups, *SHAPE_COLUMNS, "inputs"])


def stream_lookup_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route assigned to each lookup: forward, refuse or invalid."""
    filters_path = save_bucket_filters(spark, data_dir)
    path = scratch_path(spark, "routed")
    lookups = stream_table(spark, data_dir, "title_lookups")
    screening.start_screening(
        lookups, filters_path, path, _available_now_schedule(spark)
    ).awaitTermination()
    return LookupLedger(lookups, path).read().select("lookup_id", "route")


def stream_hourly_false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed false-positive rate of the lookups per hour and bucket."""
    ledger_path = scratch_path(spark, "routed")
    path = scratch_path(spark, "hourly")
    lookups = stream_table(spark, data_dir, "title_lookups").drop("site_id")
    valid_ratings = read_valid_ratings(spark, data_dir)
    filters = build_default_bucket_filters(spark, data_dir)
    query = screening.start_hourly_monitor(
        lookups,
        valid_ratings,
        filters,
        ledger_path,
        path,
        _available_now_schedule(spark),
    )
    query.awaitTermination()
    return screening.hourly_errors_table(spark, path).read()


def stream_recent_id_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a filter of requested ids per rolling seven-day window and return the checksums."""
    path = scratch_path(spark, "daily-filters")
    capacity = read_table(spark, data_dir, "title_catalog").count()
    lookups = stream_table(spark, data_dir, "title_lookups")
    upkeep.start_daily_filters(
        lookups, capacity, path, _available_now_schedule(spark)
    ).awaitTermination()
    window_filters = upkeep.rolling_filters(load_filters(spark, path), days=7)
    return compute_checksums(window_filters).drop(*SHAPE_COLUMNS)


def stream_first_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the requested ids, using ten bits of filter state per lookup log row."""
    path = scratch_path(spark, "first-seen")
    total_bits = 10 * read_table(spark, data_dir, "title_lookups").count() + 2**16
    lookups = stream_table(spark, data_dir, "title_lookups")
    first_seen.start_first_seen(
        lookups, total_bits, path, _available_now_schedule(spark)
    ).awaitTermination()
    return spark.read.schema(first_seen.EMITTED_SCHEMA).parquet(path)


def stream_growing_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay updates into scalable bucket filters in two periods; report their size and error."""
    path = scratch_path(spark, "growing")
    updates = read_table(spark, data_dir, "rating_updates")
    replay(
        [updates], partial(growing.start_growing_filters, filters_path=path), periods=2
    )
    catalog = read_table(spark, data_dir, "title_catalog")
    return growing.audit_growing_filters(
        load_filters(spark, path), rate_updates(updates), catalog
    )


def stream_rebuild_and_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs through one query in ten periods; report each filter's traffic, error and rebuilds."""
    job = AutoRebuildScreeningJob(
        read_valid_ratings(spark, data_dir), scratch_path(spark, "renewing")
    )
    logs = [
        read_table(spark, data_dir, name)
        for name in ("rating_updates", "title_lookups")
    ]
    replay(logs, job.start, periods=10)
    return job.history()


def _available_now_schedule(spark: SparkSession) -> StreamSchedule:
    return StreamSchedule(scratch_path(spark, "progress"))
