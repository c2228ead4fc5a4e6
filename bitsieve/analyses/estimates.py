"""Estimate id cardinality and overlap from the set bits of mergeable filters.

These filters are only counted, never probed, so they use a single hash and about one bit per id.
That gives a standard error below 0.4% (Whang et al., "A Linear-Time Probabilistic Counting
Algorithm for Database Applications", 1990). Very large id sets are hash-partitioned into
equal-sized slices.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    xxhash64,
)

from bitsieve.functions.formulas import estimate_cardinality_from_bits
from bitsieve.functions.murmur import MURMUR3
from bitsieve.model import GROUP_COL, KEY_COL
from bitsieve.operators.build import build_filters
from bitsieve.operators.contents import count_set_bits
from bitsieve.operators.counting import union_by_name, sum_by
from bitsieve.operators.merge import merge_filters, cumulative_union
from bitsieve.operators.sizing import distinct_sketch
from bitsieve.plans.materialize import checkpoint

_MIN_SKETCH_BITS = 2**17


def build_cardinality_sketches(
    df: DataFrame,
    groups: Sequence[str],
    key_col: str = KEY_COL,
    slice_bits: int = 2**26,
) -> DataFrame:
    """Build one filter per group and ``slice_no``, all sized for the overall key cardinality."""
    df = df.select(key_col, *groups).dropna()
    hll_sketches_df = checkpoint(
        df.groupBy(*groups).agg(distinct_sketch(key_col).alias("sketch"))
    )
    approx_key_count = hll_sketches_df.agg(
        hll_sketch_estimate(hll_union_agg("sketch"))
    ).first()[0]
    num_bits = 2 ** math.ceil(math.log2(max(approx_key_count, _MIN_SKETCH_BITS)))
    num_slices = math.ceil(num_bits / slice_bits)

    shapes_df = hll_sketches_df.selectExpr(
        *groups,
        f"explode(sequence(0, {num_slices - 1})) AS slice_no",
        f"'{MURMUR3}' AS scheme",
        f"{num_bits // num_slices}L AS m",
        "1 AS k",
    )
    sliced_df = df.withColumn("slice_no", pmod(xxhash64(key_col), lit(num_slices)))
    return build_filters(sliced_df, shapes_df, key_col, [*groups, "slice_no"])


def estimate_cardinality(
    sketches_df: DataFrame, groups: Sequence[str], output_col: str
) -> DataFrame:
    """Estimate each group's distinct key count across all its slices, as ``output_col``."""
    pooled_estimate = estimate_cardinality_from_bits(
        "sum(set_bits)", "sum(m)", "max(k)"
    )
    return (
        count_set_bits(sketches_df)
        .groupBy(*groups)
        .agg(pooled_estimate.alias(output_col))
    )


def estimate_running_cardinality(sketches_df: DataFrame, period_col: str) -> DataFrame:
    """Estimate per-period (``day_estimate``) and cumulative (``running_estimate``) cardinality."""
    return sum_by(
        [period_col],
        estimate_cardinality(sketches_df, [period_col], "day_estimate"),
        estimate_cardinality(
            cumulative_union(sketches_df, period_col), [period_col], "running_estimate"
        ),
    )


def estimate_overlap(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Estimate each bucket's old, new, union and intersection cardinality without a join."""
    combined_df = union_by_name(
        old_df.selectExpr(KEY_COL, GROUP_COL, "false AS is_new"),
        new_df.selectExpr(KEY_COL, GROUP_COL, "true AS is_new"),
    )
    sketches_df = checkpoint(
        build_cardinality_sketches(combined_df, ["is_new", GROUP_COL])
    )
    intersection_sql = "old_estimate + new_estimate - union_estimate"
    clamped_intersection_sql = (
        f"least(greatest({intersection_sql}, 0), old_estimate, new_estimate)"
    )
    return sum_by(
        [GROUP_COL],
        estimate_cardinality(
            sketches_df.where("NOT is_new"), [GROUP_COL], "old_estimate"
        ),
        estimate_cardinality(sketches_df.where("is_new"), [GROUP_COL], "new_estimate"),
        estimate_cardinality(
            merge_filters(sketches_df.drop("is_new")), [GROUP_COL], "union_estimate"
        ),
    ).withColumn("shared_estimate", expr(clamped_intersection_sql))
