"""Colocate rows and filters: broadcast the filters if they fit in one task, otherwise shuffle.

The shuffle splits the work into cogroups. A task holds the filters of one cogroup in memory at a
time and streams that cogroup's rows. Each cogroup is identified by three keys:

shard (``_shelf``)
    A hash of the join keys between rows and filters. Many small filters share a shard.
bin (``_lane``)
    When the filters that one row must probe exceed a task's memory budget, they are packed into
    bins, and the row is replicated to each bin.
salt (``_stripe``)
    A shard's rows are salted in proportion to their size, and its filters are replicated to each
    salt. A skewed group or key with a third of all rows just gets more salts. The rows per salt
    are larger than the shard's filters, so the extra replicas cost less to shuffle than the rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    dense_rank,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bitsieve.functions.bits import FILTER_BYTES_SQL
from bitsieve.model import get_group_columns, get_filter_shapes
from bitsieve.plans.bank import byte_sizes
from bitsieve.plans.materialize import (
    get_broadcast_budget,
    collect_if_small,
    localize_or_checkpoint,
)
from bitsieve.plans.skew import join_lookup

# Keep the average shard this many times smaller than the budget, so large filters rarely collide.
_SHARD_HEADROOM_FACTOR = 16
# Approximate overhead per filter and per row, excluding the filter's bits and the row's key.
_FILTER_OVERHEAD_BYTES = 128
_ROW_OVERHEAD_BYTES = 32
_MAX_SALTS = 2**28
_SALT_BYTES_PER_SHARD_BYTE = 2


def materialize_shapes(shapes: DataFrame) -> tuple[DataFrame, pa.Table | None]:
    """Materialize ``shapes``, also returning them as Arrow if all filters fit one task's budget."""
    shapes, collected = collect_if_small(shapes)
    fits_budget = collected is not None and byte_sizes(
        collected
    ).sum() <= get_broadcast_budget(shapes.sparkSession)
    return shapes, collected if fits_budget else None


def cogroup_with_filters(
    rows: DataFrame,
    filters: DataFrame,
    key: str,
    join_keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch], pa.Table], Iterable[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each cogroup's rows and filters. ``filters`` may contain only shapes."""
    budget = get_broadcast_budget(rows.sparkSession)
    binned_filters, num_bins = _bin_pack_filters(filters, join_keys, budget)
    sharded_rows, sharded_filters = _assign_shards(
        rows, binned_filters, key, join_keys, budget
    )

    # The partition id spreads duplicate keys, and unlike rand() it is stable under retries.
    row_salt = pmod(xxhash64(spark_partition_id(), key), col("_stripes"))
    all_salts = expr("explode(sequence(0, _stripes - 1))")
    all_bins = expr(f"explode(sequence(1, {num_bins}))")
    # A cogroup's filters get an even sort key and its rows the next value, so filters sort first.
    cogroup_id_sql = f"((_shelf * {num_bins} + _lane) * {_MAX_SALTS}L + _stripe)"
    keyed_filters = sharded_filters.withColumn("_stripe", all_salts).select(
        expr(f"2 * {cogroup_id_sql} AS _turn"), *filters.columns
    )
    keyed_rows = sharded_rows.withColumns(
        {"_stripe": row_salt, "_lane": all_bins}
    ).select(expr(f"2 * {cogroup_id_sql} + 1 AS _turn"), *rows.columns)
    sorted_df = (
        keyed_filters.unionByName(keyed_rows, allowMissingColumns=True)
        .repartition(expr("_turn div 2"))
        .sortWithinPartitions("_turn")
    )
    empty_filters = to_arrow_schema(filters.schema).empty_table()
    row_columns = rows.columns

    def process_cogroups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_filters = {}
        for sort_key, chunks in itertools.groupby(
            _split_batches_by_group(batches), itemgetter(0)
        ):
            if sort_key % 2 == 0:
                cogroup_filters = pa.Table.from_batches(chunk for _, chunk in chunks)
                pending_filters = {
                    sort_key + 1: cogroup_filters.select(empty_filters.column_names)
                }
            else:
                cogroup_rows = (chunk.select(row_columns) for _, chunk in chunks)
                yield from func(
                    cogroup_rows, pending_filters.get(sort_key, empty_filters)
                )

    return sorted_df.mapInArrow(process_cogroups, schema)


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split sorted batches wherever the sort key (``_turn``) changes."""
    for batch in batches:
        sort_keys = batch["_turn"].to_numpy()
        starts = np.flatnonzero(np.diff(sort_keys, prepend=-1))
        for start, end in itertools.pairwise([*starts, len(sort_keys)]):
            yield int(sort_keys[start]), batch[start:end]


def _assign_shards(
    rows: DataFrame, filters: DataFrame, key: str, join_keys: Sequence[str], budget: int
) -> tuple[DataFrame, DataFrame]:
    """Add the shard id (``_shelf``) and the shard's salt count (``_stripes``) to both sides."""
    row_bytes = expr(
        f"coalesce(octet_length(string({key})), 0) + {_ROW_OVERHEAD_BYTES}"
    )
    if not join_keys:
        bytes_per_salt = max(budget, _SALT_BYTES_PER_SHARD_BYTE * _total_bytes(filters))
        num_salts = math.ceil(
            (rows.agg(F.sum(row_bytes)).first()[0] or 1) / bytes_per_salt
        )
        single_shard_columns = {"_shelf": lit(0), "_stripes": lit(num_salts)}
        return rows.withColumns(single_shard_columns), filters.withColumns(
            single_shard_columns
        )

    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_shards = _SHARD_HEADROOM_FACTOR * max(
        _total_bytes(filters) // budget + 1, parallelism
    )
    shard_id = pmod(xxhash64(*join_keys), lit(num_shards))
    rows = rows.withColumn("_shelf", shard_id)
    filters = filters.withColumn("_shelf", shard_id)
    sizes = rows.select("_shelf", row_bytes.alias("rows")).unionByName(
        _shapes(filters).select("_shelf", _filter_bytes().alias("filters")), True
    )
    bytes_per_salt = greatest(
        lit(budget), _SALT_BYTES_PER_SHARD_BYTE * F.sum("filters")
    )
    num_salts = ceil(F.sum("rows") / bytes_per_salt).alias("_stripes")
    salt_counts = localize_or_checkpoint(
        sizes.groupBy("_shelf").agg(num_salts).dropna()
    )
    return join_lookup(rows, salt_counts, ["_shelf"]), join_lookup(
        filters, salt_counts, ["_shelf"]
    )


def _bin_pack_filters(
    filters: DataFrame, join_keys: Sequence[str], budget: int
) -> tuple[DataFrame, int]:
    """Assign each filter a 1-based bin (``_lane``). A bin exceeds the budget by at most one filter.

    Window partitions hold no filter bits, only one small row per filter that a key must probe.
    """
    groups = get_group_columns(filters)
    if set(groups) <= set(join_keys):
        return filters.withColumn("_lane", lit(1)), 1
    window = Window.partitionBy(*join_keys).orderBy(*groups)
    preceding_bytes = F.sum(_filter_bytes()).over(window) - _filter_bytes()
    sparse_bins = _shapes(filters).select(
        *groups, floor(preceding_bytes / budget).alias("_stretch")
    )
    bin_id = dense_rank().over(Window.partitionBy(*join_keys).orderBy("_stretch"))
    bins = localize_or_checkpoint(sparse_bins.select(*groups, bin_id.alias("_lane")))
    return filters.join(bins, groups), bins.agg(F.max("_lane")).first()[0] or 1


def _shapes(filters: DataFrame) -> DataFrame:
    return get_filter_shapes(filters) if "page" in filters.columns else filters


def _total_bytes(filters: DataFrame) -> int:
    return _shapes(filters).agg(F.sum(_filter_bytes())).first()[0] or 0


def _filter_bytes() -> Column:
    return expr(f"{FILTER_BYTES_SQL} + {_FILTER_OVERHEAD_BYTES}")
