"""Distributed running totals that avoid moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lit,
    spark_partition_id,
    struct,
)

from bitsieve.plans.materialize import checkpoint


def with_running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    sum_exprs: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a column for each of ``sum_exprs`` with its sum over the group's preceding rows.

    Rows are grouped by ``group_cols``, including null keys. The data is range-partitioned evenly,
    so a large group spans many partitions. Each partition is summed independently, then its first
    group is offset by the total from earlier partitions: at most one broadcast row per partition.

    ``df`` is scanned twice, to sample range boundaries and to shuffle, so it should be cheap to read.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols)
    segment_key = struct(spark_partition_id().alias("_range"), *group_cols)
    segmented = checkpoint(partitioned.withColumn("_stretch", segment_key))

    subtotals = segmented.groupBy("_stretch").agg(
        *(F.sum(x).alias(name) for name, x in sum_exprs.items())
    )
    preceding_partitions = _preceding_rows_window(
        [f"_stretch.{name}" for name in group_cols], ["_stretch._range"]
    )
    offsets = subtotals.select(
        "_stretch",
        count("*").over(preceding_partitions).alias("_earlier_ranges"),
        *(
            F.sum(name).over(preceding_partitions).alias(f"_carried_{name}")
            for name in sum_exprs
        ),
    ).where("_earlier_ranges > 0")

    preceding_rows = _preceding_rows_window(["_stretch"], order_cols)
    zero = lit(0)
    totals = {
        name: coalesce(F.sum(x).over(preceding_rows), zero)
        + coalesce(f"_carried_{name}", zero)
        for name, x in sum_exprs.items()
    }
    joined = segmented.join(broadcast(offsets), "_stretch", "left")
    return joined.withColumns(totals).select(*df.columns, *sum_exprs)


def _preceding_rows_window(
    groups: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*groups)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
