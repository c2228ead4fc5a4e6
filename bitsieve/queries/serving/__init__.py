"""Use filters to answer, prefilter and analyze the logged lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bitsieve.analyses import lookups
from bitsieve.plans.materialize import scratch_path
from bitsieve.queries.inputs import build_default_bucket_filters, read_valid_ratings
from bitsieve.sources.tables import read_table


def might_contain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each lookup against the filter of its requested bucket."""
    return lookups.answer_lookups(
        _read_lookups(spark, data_dir), build_default_bucket_filters(spark, data_dir)
    )


def probe_site_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each lookup against the filter file for its site and bucket."""
    files = read_table(spark, data_dir, "filter_files")
    return lookups.answer_from_site_files(_read_lookups(spark, data_dir), files)


def candidate_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate and actual buckets for each requested id."""
    valid_ratings = read_valid_ratings(spark, data_dir)
    filters = build_default_bucket_filters(spark, data_dir)
    return lookups.find_candidate_buckets(
        _read_lookups(spark, data_dir), valid_ratings, filters
    )


def prefiltered_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefilter the lookups with the bucket filters, then join them to the matching ratings."""
    valid_ratings = read_valid_ratings(spark, data_dir)
    filters = build_default_bucket_filters(spark, data_dir)
    return lookups.prefiltered_join(
        _read_lookups(spark, data_dir), valid_ratings, filters
    )


def top_false_positive_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's 20 costliest false positives, as candidates for an exception list."""
    valid_ratings = read_valid_ratings(spark, data_dir)
    filters = build_default_bucket_filters(spark, data_dir)
    return lookups.top_false_positive_ids(
        _read_lookups(spark, data_dir), valid_ratings, filters
    )


def unknown_ids_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested ids missing from the catalog, and flag those that a filter proves absent."""
    return lookups.unknown_ids(
        _read_lookups(spark, data_dir), read_table(spark, data_dir, "title_catalog")
    )


def shard_skipping_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reads of each daily load saved by a data-skipping index of one filter per load."""
    ratings = read_table(spark, data_dir, "title_ratings")
    index_path = scratch_path(spark, "load-index")
    return lookups.measure_shard_index(
        _read_lookups(spark, data_dir), ratings, "loaded_on", index_path
    )


def _read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "title_lookups")
