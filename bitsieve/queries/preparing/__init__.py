"""Preprocessing steps for building filters: parse, bucket, count and size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bitsieve.operators import counting, ratings, sizing
from bitsieve.plans.materialize import scratch_path, localize_or_checkpoint
from bitsieve.queries.inputs import read_valid_ratings
from bitsieve.sources import counts_tsv
from bitsieve.sources.quarantine import Quarantine
from bitsieve.sources.tables import read_table


def parse_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the dump into its id, rating and validation status."""
    parsed = ratings.parse_ratings(read_table(spark, data_dir, "rating_lines"), "keep")
    return parsed.select("file_name", "line_no", "title_id", "rating", "verdict")


def validate_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which dump files would fail a strict job, and on which line."""
    return ratings.validate_rating_files(read_table(spark, data_dir, "rating_lines"))


def bucket_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the ratings table with its bucket and validation status."""
    bucketed = ratings.bucket_ratings(
        read_table(spark, data_dir, "title_ratings"), "keep"
    )
    return bucketed.select("title_id", "rating", "bucket", "verdict")


def count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rating rows in each of the ten buckets."""
    return counting.count_by_group(
        read_valid_ratings(spark, data_dir), domain=counting.all_buckets(spark)
    )


def order_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket counts in numeric bucket order, as used in reports."""
    return counting.order_by_group(count_by_group(spark, data_dir))


def negatives_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rating rows inside each bucket and outside it (the false-positive rate denominator)."""
    return counting.with_negative_counts(
        localize_or_checkpoint(count_by_group(spark, data_dir))
    )


def size_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of bits and hashes each bucket needs under each valid setting."""
    settings = read_table(spark, data_dir, "filter_settings")
    shapes = sizing.size_for_settings(negatives_by_group(spark, data_dir), settings)
    return shapes.select("setting_id", "bucket", "n", "total", "negatives", "m", "k")


def attach_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every rating row to the shape (``m``, ``k``) of its bucket's 1% filter."""
    valid_ratings = read_valid_ratings(spark, data_dir)
    with_params = sizing.attach_params(
        valid_ratings, sizing.size_filters(counting.count_by_group(valid_ratings))
    )
    return with_params.select("title_id", "bucket", "m", "k")


def write_counts_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the bucket counts through TSV files, which omit empty buckets."""
    path = scratch_path(spark, "counts")
    counts_tsv.write_counts_tsv(
        counting.count_by_group(read_valid_ratings(spark, data_dir)), path
    )
    return counts_tsv.read_counts_tsv(spark, path).select("bucket", "n")


def read_counts_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each site's ten bucket counts from the lines of its count files."""
    lines = read_table(spark, data_dir, "count_lines")
    return counts_tsv.counts_from_lines(lines, ["site_id"], Quarantine())
