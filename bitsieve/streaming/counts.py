"""Incrementally update bucket counts and required filter sizes as ratings files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bitsieve.model import DEFAULT_FP_RATE
from bitsieve.operators.counting import count_by_group
from bitsieve.operators.sizing import size_filters
from bitsieve.sources.outputs import check_paths_disjoint
from bitsieve.sources.ratings_tsv import select_invalid_lines, valid_lines
from bitsieve.sources.tables import rate_limited_reader
from bitsieve.sources.versioned import BatchId, VersionedTable
from bitsieve.streaming.schedule import StreamSchedule


def start_bucket_counts(
    spark: SparkSession,
    input_path: str,
    counts_path: str,
    invalid_path: str,
    schedule: StreamSchedule,
    p: float = DEFAULT_FP_RATE,
) -> list[StreamingQuery]:
    """Stream from a directory and maintain ``(bucket, n, scheme, m, k)`` in a versioned table.

    One query maintains the ten running counts; a second appends invalid lines to ``invalid_path``.
    """
    check_paths_disjoint(
        spark, input_path, counts_path, invalid_path, schedule.checkpoint_path
    )
    lines = rate_limited_reader(spark).text(input_path).selectExpr("value AS line_text")
    shapes = size_filters(count_by_group(valid_lines(lines)), p)
    table = VersionedTable(spark, counts_path)
    table.create(shapes.schema)

    def overwrite_counts(batch_df: DataFrame, _: BatchId) -> None:
        table.replace(batch_df.hint("rebalance"))

    return [
        (schedule / "counts").for_each_batch(shapes, overwrite_counts, "complete"),
        (schedule / "invalid")
        .writer(select_invalid_lines(lines))
        .start(invalid_path, "text"),
    ]
