"""Read ratings files: one ``id<TAB>rating`` line per title, with optional extra fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bitsieve.model import GROUP_COL, KEY_COL
from bitsieve.operators.counting import all_buckets, count_by_group
from bitsieve.operators.ratings import parse_ratings
from bitsieve.sources.lines import read_lines
from bitsieve.sources.quarantine import Quarantine


def read_ratings_tsv(
    spark: SparkSession,
    path: str,
    header: bool = False,
    quarantine: Quarantine = Quarantine(),
) -> DataFrame:
    """Read the valid lines of a file or directory as ``(title_id, rating, bucket)``.

    ``header`` skips each file's first line. Invalid lines are quarantined unchanged.
    """
    lines = read_lines(spark, path, header)
    quarantine.take(select_invalid_lines(lines), "invalid rating lines", "text")
    return valid_lines(lines)


def read_and_count_ratings(
    spark: SparkSession,
    path: str,
    header: bool = False,
    quarantine: Quarantine = Quarantine(),
) -> tuple[DataFrame, DataFrame]:
    """Return the result of ``read_ratings_tsv`` and ``(bucket, n)`` counts for all ten buckets."""
    ratings = read_ratings_tsv(spark, path, header, quarantine)
    return ratings, count_by_group(ratings, domain=all_buckets(spark))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``(title_id, rating, bucket)``, dropping invalid ones."""
    return parse_ratings(lines, "drop").select(KEY_COL, "rating", GROUP_COL)


def select_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the ``line_text`` of lines that fail validation."""
    return parse_ratings(lines, "keep").where("verdict != 'ok'").select("line_text")
