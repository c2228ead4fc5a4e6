"""Exact top-k inner product search using cover trees over blocks of queries and data.

Each (query block, data block) pair is processed in one task, which indexes both blocks and runs a
dual-tree search. Rows are hash-partitioned by id, so blocks are balanced regardless of the vector
distribution. Only each block's top ``k`` matches per query are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from bitsieve.llm.cover_tree import CoverTree, DualTreeSearch
from bitsieve.plans.materialize import checkpoint

# At this size, brute-force inner products are cheaper than computing a bound for each point.
_DATA_LEAF_SIZE = 32


def quantise_vector(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null, NaN or infinite."""
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_rows: int = 2**14,
) -> DataFrame:
    """Return each query's top ``k`` matches in ``data`` as ``(query_id, rank, <id_col>, score)``.

    Both inputs have integer ids and integer array vectors. A query never matches its own id, and
    returns fewer than ``k`` rows if there are too few candidates. Ties are broken by smallest id.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, so an
    empty vector scores 0. Scores that overflow 64 bits are clamped. Duplicate data rows are
    separate candidates, duplicate queries are deduplicated, and queries with the same id are ranked
    together. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        vector = col(vector_col).cast("array<long>").alias("vector")
        vectors_df = df.select(col(id_col).cast("long").alias("id"), vector)
        return vectors_df.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")

    query_df = checkpoint(select_valid_vectors(queries).distinct())
    data_df = checkpoint(select_valid_vectors(data))
    num_query_blocks, num_data_blocks = (
        math.ceil(df.count() / block_rows) or 1 for df in (query_df, data_df)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        block_id = pmod(xxhash64("id", spark_partition_id()), lit(num_blocks)).cast(
            "int"
        )
        other_block_ids = explode(sequence(lit(0), lit(num_other_blocks - 1)))
        replicated_df = df.withColumn(block_col, block_id).withColumn(
            other_col, other_block_ids
        )
        return replicated_df.groupBy("query_block", "data_block")

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        if not (query_block.num_rows and data_block.num_rows):
            return pa.table(
                dict.fromkeys(["query_id", "match_id", "score"], np.empty(0, np.int64))
            )
        max_dim = max(
            _vector_dimensions(query_block).max(), _vector_dimensions(data_block).max()
        )
        trees = _build_cover_tree(query_block, max_dim, 1), _build_cover_tree(
            data_block, max_dim, _DATA_LEAF_SIZE
        )
        return pa.table(DualTreeSearch(*trees, k).matches())

    matches_df = (
        group_by_block_pair(
            query_df, "query_block", num_query_blocks, "data_block", num_data_blocks
        )
        .cogroup(
            group_by_block_pair(
                data_df, "data_block", num_data_blocks, "query_block", num_query_blocks
            )
        )
        .applyInArrow(search_block_pair, "query_id long, match_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "match_id")
    )
    ranked_df = matches_df.select("query_id", rank.alias("rank"), "match_id", "score")
    return ranked_df.where(col("rank") <= k).withColumnRenamed("match_id", id_col)


def _vector_dimensions(table: pa.Table) -> np.ndarray:
    return pc.list_value_length(table["vector"]).to_numpy()


def _build_cover_tree(table: pa.Table, dim: int, leaf_size: int) -> CoverTree:
    vectors = np.zeros((table.num_rows, dim), np.int64)
    vectors[np.arange(dim) < _vector_dimensions(table)[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return CoverTree(table["id"].to_numpy(), vectors, leaf_size)
