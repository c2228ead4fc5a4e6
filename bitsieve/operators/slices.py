"""Support filters of any size by partitioning oversized shapes into equal slices.

``slices`` and ``slice_no`` become additional group columns. Keys are assigned to slices by a hash
independent of the filter hashes, so slices fill evenly and keep the overall false positive rate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pmod, xxhash64

from bitsieve.model import KEY_COL
from bitsieve.plans.skew import join_lookup

SLICE_COLUMNS = ("slices", "slice_no")
# 32 MiB, so that a task can hold several slices at once.
SLICE_BITS = 2**28


def slice_shapes(shapes: DataFrame, slice_bits: int = SLICE_BITS) -> DataFrame:
    """Split each shape's ``m`` bits into the fewest slices of at most ``slice_bits`` each."""
    return (
        shapes.withColumn("slices", expr(f"int(greatest(ceil(m / {slice_bits}), 1))"))
        .withColumn("m", expr("m div slices"))
        .withColumn("slice_no", expr("explode(sequence(0, slices - 1))"))
    )


def slice_index(key: str = KEY_COL) -> Column:
    """Return the key's slice index: its hash modulo the row's ``slices``."""
    return pmod(xxhash64(key), col("slices")).cast("int")


def with_slice_columns(
    df: DataFrame, shapes: DataFrame, groups: Mapping[str, str], key: str = KEY_COL
) -> DataFrame:
    """Add the slice columns. ``groups`` maps the shapes' group columns to their names in ``df``."""
    group_cols = (col(group).alias(name) for group, name in groups.items())
    slice_counts_df = shapes.where("slice_no = 1").select(*group_cols, "slices")
    joined_df = join_lookup(df, slice_counts_df, list(groups.values()), "left").fillna(
        1, ["slices"]
    )
    return joined_df.select(*df.columns, "slices", slice_index(key).alias("slice_no"))
