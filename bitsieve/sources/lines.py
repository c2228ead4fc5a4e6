"""Read and write text files as DataFrames with one row per line."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    posexplode_outer,
    regexp_extract_all,
)

from bitsieve.plans.materialize import checkpoint
from bitsieve.plans.skew import join_lookup
from bitsieve.sources.folders import read_files

SPLIT_COLUMNS = ("file_path", "file_name", "split_start")
_LINE_PATTERN = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"


def read_lines(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Read every line of a file or directory as ``line_text``, including blank lines.

    ``header`` skips each file's first line, identified as the first row of the split at offset 0,
    so the result does not depend on how Spark splits the files.
    """
    text = spark.read.text(path)
    if not header:
        return text.selectExpr("value AS line_text")
    first_split_file_id = "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path), NULL) AS file"
    tagged_lines = text.selectExpr("value AS line_text", first_split_file_id)
    return tagged_lines.mapInArrow(_skip_headers, "line_text string")


def _skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_file_id = pa.nulls(1, pa.int64())
    for batch in filter(len, batches):
        file_ids = batch["file"]
        is_same_file = pc.equal(
            file_ids, pa.concat_arrays([last_file_id, file_ids[:-1]])
        ).fill_null(False)
        yield batch.select(["line_text"]).filter(
            pc.or_(is_same_file, file_ids.is_null())
        )
        last_file_id = file_ids[-1:]


def read_split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their ``SPLIT_COLUMNS`` and a ``row_id`` that increments within each split.

    Both are valid for a single scan only, since the next may split the files differently.
    """
    text = spark.read.text(path).withColumnRenamed("value", "line_text")
    return text.selectExpr(
        "*",
        "_metadata.file_path AS file_path",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row_id",
    )


def line_offset() -> Column:
    """Return the offset from ``row_id`` to line number, as an aggregate over ``SPLIT_COLUMNS``."""
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    return running_count - F.max("row_id")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their ``file_name``, 1-based ``line_no`` and any partition columns.

    Large files are still read in parallel splits. A single scan is checkpointed, then each line's
    position within its split is offset by the line count of the file's preceding splits.
    """
    lines = checkpoint(read_split_lines(spark, path))
    offsets = lines.groupBy(*SPLIT_COLUMNS).agg(line_offset().alias("offset"))
    data_cols = lines.drop(*SPLIT_COLUMNS, "row_id").columns
    with_offsets = join_lookup(lines, offsets, SPLIT_COLUMNS)
    return with_offsets.select(
        "file_name", expr("row_id + offset AS line_no"), *data_cols
    )


def read_short_files(spark: SparkSession, path: str) -> DataFrame:
    """Read small files whole into numbered lines. An empty file yields one row with nulls."""
    files = read_files(spark, path, decompress=True)
    lines = regexp_extract_all(col("file_bytes").cast("string"), lit(_LINE_PATTERN))
    return files.select(
        "*", posexplode_outer(lines).alias("place", "line_text")
    ).select(
        "file_name", expr("place + 1L AS line_no"), "line_text", *files.columns[:-2]
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line_text`` column to a new directory of text files."""
    lines.select("line_text").write.text(path)
