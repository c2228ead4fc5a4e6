"""Helpers for creating small DataFrames and collecting their results."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bitsieve.model import get_group_columns
from bitsieve.operators.contents import compute_checksums

KEYED_SCHEMA = "title_id string, bucket int"
SHAPES_SCHEMA = "bucket int, scheme string, m bigint, k int"
PACKED_SCHEMA = f"{SHAPES_SCHEMA}, words array<bigint>"


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = KEYED_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def collect_tuples(df: DataFrame, *names: str) -> list[tuple]:
    """Collect the named columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*(names or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def checksum_by_group(filters: DataFrame) -> dict:
    (group_col,) = get_group_columns(filters)
    return {
        row[group_col]: (row.set_bits, row.position_sum)
        for row in compute_checksums(filters).collect()
    }


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in a Spark output directory."""
    part_files = sorted(output_dir.glob("part-*"))
    return [line for path in part_files for line in path.read_text().split("\n")[:-1]]


def count_shuffled_records(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())
