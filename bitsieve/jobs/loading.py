"""Validate ratings files before a run, and load them into a typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bitsieve.operators.ratings import file_verdicts, parse_ratings, verdict_aggregates
from bitsieve.sources.lines import SPLIT_COLUMNS, line_offset, read_split_lines
from bitsieve.sources.outputs import check_paths_disjoint, overwrite_output
from bitsieve.sources.quarantine import Quarantine
from bitsieve.sources.ratings_tsv import read_ratings_tsv


def validate_ratings(spark: SparkSession, input_path: str) -> DataFrame:
    """Report which ratings files would fail a strict job, and on which line.

    A single scan aggregates each input split, and line numbers are derived from those aggregates.
    """
    parsed = parse_ratings(read_split_lines(spark, input_path), "keep")
    split_stats = parsed.groupBy(*SPLIT_COLUMNS).agg(
        *verdict_aggregates("row_id"), line_offset().alias("offset")
    )
    return file_verdicts(
        split_stats.withColumn("first_bad_line", expr("first_bad_line + offset"))
    )


def load_ratings(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    header: bool = False,
    quarantine: Quarantine = Quarantine(),
) -> DataFrame:
    """Write the valid lines of ratings files as Parquet, overwriting any previous load.

    Returns the written table, ``(title_id, rating, bucket)``.
    """
    check_paths_disjoint(spark, input_path, table_path, quarantine.path)
    ratings = read_ratings_tsv(spark, input_path, header, quarantine)
    overwrite_output(ratings, table_path)
    return spark.read.schema(ratings.schema).parquet(table_path)
