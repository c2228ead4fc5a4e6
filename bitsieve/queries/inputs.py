"""Common inputs shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bitsieve.operators.build import filters_for
from bitsieve.operators.ratings import select_valid_ratings
from bitsieve.plans.materialize import scratch_path
from bitsieve.sources.filter_table import FilterTable
from bitsieve.sources.lines import write_lines
from bitsieve.sources.ratings_tsv import valid_lines
from bitsieve.sources.tables import read_table


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of ``title_ratings`` that have an id and a ``bucket``."""
    return select_valid_ratings(read_table(spark, data_dir, "title_ratings"))


def read_valid_dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the latest dump (``rating_lines``), each with its ``bucket``."""
    return valid_lines(read_table(spark, data_dir, "rating_lines"))


def write_dump_files(spark: SparkSession, data_dir: str) -> str:
    """Write the raw lines of the latest dump to a directory of text files and return its path."""
    path = scratch_path(spark, "dump")
    write_lines(read_table(spark, data_dir, "rating_lines"), path)
    return path


def build_default_bucket_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one murmur3 filter with a 1% target false-positive rate per non-empty bucket."""
    return filters_for(read_valid_ratings(spark, data_dir))


def save_bucket_filters(spark: SparkSession, data_dir: str) -> str:
    """Save the filters from ``build_default_bucket_filters`` and return their path."""
    path = scratch_path(spark, "filters")
    FilterTable(spark, path).replace(build_default_bucket_filters(spark, data_dir))
    return path
