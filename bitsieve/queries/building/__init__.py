"""Build, save and load filters, and inspect their exact contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bitsieve.functions.buckets import BUCKETS
from bitsieve.functions.murmur import MURMUR2, MURMUR3
from bitsieve.jobs.staged_audit import DEFAULT_FILE_FP_RATE
from bitsieve.model import DEFAULT_FP_RATE
from bitsieve.operators import build
from bitsieve.operators.contents import compute_checksums, explode_filter_words
from bitsieve.operators.counting import count_by_group, sum_by
from bitsieve.operators.probe import might_contain
from bitsieve.operators.sizing import size_filters
from bitsieve.plans.materialize import checkpoint, scratch_path
from bitsieve.queries.inputs import build_default_bucket_filters, read_valid_ratings
from bitsieve.sources import filter_table
from bitsieve.sources.tables import read_table


def key_positions_murmur3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashes and bit positions of every rated id in its bucket's 1% murmur3 filter."""
    return _key_positions(read_valid_ratings(spark, data_dir), DEFAULT_FP_RATE, MURMUR3)


def key_positions_murmur2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashes and bit positions of every rated id in its bucket's 40% murmur2 filter."""
    return _key_positions(
        read_valid_ratings(spark, data_dir), DEFAULT_FILE_FP_RATE, MURMUR2
    )


def _key_positions(valid_ratings: DataFrame, fp_rate: float, scheme: str) -> DataFrame:
    shapes = size_filters(count_by_group(valid_ratings), fp_rate, scheme)
    return build.explode_key_positions(
        valid_ratings.select("title_id", "bucket").distinct(), shapes, scheme
    )


def build_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bucket's filter and return one row per word."""
    words = explode_filter_words(build_default_bucket_filters(spark, data_dir))
    return words.select("bucket", "word_idx", "m", "k", "word")


def build_partial_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one mergeable filter per daily load and bucket, and return the non-zero words."""
    valid_ratings = read_valid_ratings(spark, data_dir)
    partial_filters = build.build_partial_filters(
        valid_ratings, size_filters(count_by_group(valid_ratings)), "loaded_on"
    )
    words = explode_filter_words(partial_filters).where("word != 0")
    return words.select("loaded_on", "bucket", "word_idx", "m", "k", "word")


def build_site_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save one filter of requested ids per site, and return their checksums."""
    site_columns = ["site_id"]
    lookups = read_table(spark, data_dir, "title_lookups")
    requested_ids = checkpoint(
        lookups.select(*site_columns, "title_id").dropna().distinct()
    )
    shapes = checkpoint(size_filters(count_by_group(requested_ids, site_columns)))
    filters = build.build_filters(requested_ids, shapes, groups=site_columns)
    saved_filters = filter_table.save_filters(
        filters, scratch_path(spark, "site-filters")
    )
    summary = compute_checksums(saved_filters).join(
        shapes.select(*site_columns, "n"), site_columns
    )
    return summary.select(*site_columns, "n", "m", "k", "set_bits", "position_sum")


def save_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the bucket filters and return the checksums of the saved data."""
    filters = build_default_bucket_filters(spark, data_dir)
    return compute_checksums(
        filter_table.save_filters(filters, scratch_path(spark, "filters"))
    )


def load_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the filters by bucket from a saved table and return their words."""
    return explode_filter_words(_reload_filters(spark, data_dir)).select(
        "bucket", "word_idx", "m", "k", "word"
    )


def save_load_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reloaded filter's checksum and count of own rows accepted (should be all)."""
    loaded_filters = _reload_filters(spark, data_dir)
    probe_results = might_contain(read_valid_ratings(spark, data_dir), loaded_filters)
    member_hits = probe_results.selectExpr(
        "bucket", "bigint(might_contain) AS own_rows_accepted"
    )
    return compute_checksums(loaded_filters).join(
        sum_by(["bucket"], member_hits), "bucket"
    )


def _reload_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "filters")
    filter_table.save_filters(
        build_default_bucket_filters(spark, data_dir), path, partition_by=["bucket"]
    )
    return filter_table.load_filters(spark, path, {"bucket": BUCKETS})
