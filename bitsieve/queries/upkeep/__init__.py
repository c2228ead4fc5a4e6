"""Queries that measure filter drift against the latest dump and change feed, and apply updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bitsieve.analyses import drift
from bitsieve.jobs import upkeep
from bitsieve.operators.contents import compute_checksums, count_set_bits
from bitsieve.operators.counting import all_buckets, count_by_group, one, sum_by
from bitsieve.operators.sizing import size_filters
from bitsieve.plans.materialize import scratch_path
from bitsieve.queries.inputs import (
    read_valid_dump_rows,
    read_valid_ratings,
    save_bucket_filters,
)
from bitsieve.sources.filter_table import load_filters
from bitsieve.sources.tables import read_table
from bitsieve.sources.versioned import VersionedTable


def stale_filter_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by cause, the latest dump's lines missed by filters built from the loaded table."""
    return drift.check_stale_filters(
        read_valid_ratings(spark, data_dir), read_valid_dump_rows(spark, data_dir)
    )


def dump_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket memberships the latest dump adds to or removes from the loaded table."""
    return drift.compute_membership_delta(
        read_valid_ratings(spark, data_dir), read_valid_dump_rows(spark, data_dir)
    )


def filter_saturation_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filter's daily saturation from the change feed, and whether a rebuild is due."""
    return drift.compute_daily_saturation(
        read_valid_ratings(spark, data_dir), _read_rating_updates(spark, data_dir)
    )


def forecast_filter_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each bucket's required filter size in 30 days at the change feed's growth rate."""
    return drift.forecast_capacity(
        read_valid_ratings(spark, data_dir), _read_rating_updates(spark, data_dir)
    )


def append_to_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest dump into the saved filters and return before and after statistics."""
    path = save_bucket_filters(spark, data_dir)
    set_bit_counts = count_set_bits(load_filters(spark, path))
    before = set_bit_counts.selectExpr("bucket", "set_bits AS bits_before")
    after = compute_checksums(
        upkeep.append_to_saved_filters(read_valid_dump_rows(spark, data_dir), path)
    )
    return sum_by(["bucket"], before, after.drop("scheme")).select(
        "bucket", "m", "k", "bits_before", "set_bits", "position_sum"
    )


def merge_updates_and_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the ratings; return row counts and filter checksums per bucket."""
    ratings = read_valid_ratings(spark, data_dir)
    ratings_path = scratch_path(spark, "ratings")
    filters_path = save_bucket_filters(spark, data_dir)
    upkeep.merge_updates_and_rebuild(
        ratings, _read_rating_updates(spark, data_dir), ratings_path, filters_path
    )
    return sum_by(
        ["bucket"],
        all_buckets(spark),
        ratings.select("bucket", one("n_before")),
        VersionedTable(spark, ratings_path).read().select("bucket", one("n_after")),
        compute_checksums(load_filters(spark, filters_path)).drop("scheme"),
    )


def counting_filter_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counting filters' counters after applying the change feed's moves and deletes."""
    ratings = read_valid_ratings(spark, data_dir)
    shapes = size_filters(count_by_group(ratings))
    filters = upkeep.CountingFilters(shapes, scratch_path(spark, "counters"))
    filters.fill(ratings)
    filters.apply(ratings, _read_rating_updates(spark, data_dir))
    return filters.counters()


def _read_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_updates")
