"""Merge filters with bitwise OR. The union matches every key that any input filter matches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, bitmap_or_agg, desc, expr

from bitsieve.functions.bits import fit_to_page
from bitsieve.model import SHAPE_COLUMNS, get_group_columns

_COMMON_SHAPE_SQL = """
    CASE WHEN min(struct(scheme, m, k)) = max(struct(scheme, m, k)) THEN min(struct(scheme, m, k))
         ELSE raise_error('cannot merge filters that differ in scheme, m or k')
    END AS shape"""


def merge_filters(*tables: DataFrame) -> DataFrame:
    """Merge each group's filters across the given filter tables, page by page.

    To merge shards within one table, drop the shard column first. The merge is commutative,
    associative and idempotent. The job fails if a group's filters differ in scheme, m or k.
    """
    filters = reduce(lambda acc, df: acc.unionByName(df), tables)
    groups = get_group_columns(filters)
    return (
        filters.groupBy(*groups, "page")
        .agg(expr(_COMMON_SHAPE_SQL), expr("bitmap_or_agg(bits) AS bits"))
        .select(*groups, "shape.*", "page", "bits")
        .withColumn("bits", fit_to_page("bits"))
    )


def cumulative_union(
    filters: DataFrame, order_col: str, descending: bool = False, inclusive: bool = True
) -> DataFrame:
    """Merge each filter with all preceding filters, ordered by ``order_col``.

    Only filters that match on shape and the remaining group columns are merged. If ``inclusive`` is
    false, the current filter is excluded. Each page is a separate window partition.
    """
    partition_cols = [name for name in get_group_columns(filters) if name != order_col]
    window = (
        Window.partitionBy(*partition_cols, *SHAPE_COLUMNS, "page")
        .orderBy(desc(order_col) if descending else asc(order_col))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    merged_bits = bitmap_or_agg("bits").over(window)
    return filters.withColumn("bits", fit_to_page(merged_bits))
