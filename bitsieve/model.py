"""Schemas of the tables passed between operators. All are ordinary DataFrames.

Shapes
    ``(groups..., n, scheme, m, k)``: one row per filter to build, with its entry count, hash
    scheme, size in bits and number of hash functions.
Filters
    ``(groups..., scheme, m, k, page, bits)``: one row per 4 KiB page of each filter, so that a
    large filter is distributed across tasks. All other columns form the filter's group key.
Packed filters
    ``(..., scheme, m, k, words)``: one row per filter, used as the interchange format.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructType

KEY_COL = "title_id"
GROUP_COL = "bucket"
SHAPE_COLUMNS = ("scheme", "m", "k")
DEFAULT_FP_RATE = 0.01


class InvalidInput(ValueError):
    """Raised for a malformed row in strict mode, or a missing or corrupt file."""


def filter_schema(groups: StructType) -> StructType:
    """Return the schema of a filter table with the given group columns."""
    return (
        groups.toNullable()
        .add("scheme", "string")
        .add("m", "long")
        .add("k", "integer")
        .add("page", "integer")
        .add("bits", "binary")
    )


def get_group_columns(filters: DataFrame) -> list[str]:
    """Return the columns that identify each filter in a filter table."""
    return [
        name for name in filters.columns if name not in (*SHAPE_COLUMNS, "page", "bits")
    ]


def get_filter_shapes(filters: DataFrame) -> DataFrame:
    """Return one row per filter with its group, scheme, m and k."""
    return filters.where("page = 0").drop("page", "bits")


def align_key_and_group_columns(
    df: DataFrame, key: str, names: Mapping[str, str], filters: DataFrame
) -> list[Column]:
    """Return ``key`` as ``_key``, and the group columns cast and renamed to match ``filters``.

    ``names`` maps each group column to its name in ``df``. The key is cast to string unless it is
    an array produced by ``hash_chain``.
    """
    key_type = (
        "array<int>" if isinstance(df.schema[key].dataType, ArrayType) else "string"
    )
    filter_dtypes = dict(filters.dtypes)
    return [expr(f"cast(`{key}` AS {key_type}) AS _key")] + [
        expr(f"try_cast(`{source_col}` AS {filter_dtypes[group_col]}) AS `{group_col}`")
        for group_col, source_col in names.items()
    ]
