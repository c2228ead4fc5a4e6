"""Shard rows into contiguous ranges of a Hilbert curve over several metadata columns.

Neighbours on the curve are close in every dimension, so each shard has a small bounding box, and a
filter on any one dimension can skip most files using min/max statistics. Only built-in Spark
functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from bitsieve.llm.columns import let
from bitsieve.llm.ordering import with_running_totals
from bitsieve.plans.materialize import checkpoint

_MAX_DIMENSIONS = 8
_MAX_BITS_PER_DIMENSION = 16
_ADDED_COLUMNS = ("curve_index", "shard", "slot")


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size: Column | None = None,
    id_col: str = "doc_id",
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` (0-based) and ``slot`` (0-based row number in the shard).

    Shard row counts differ by at most one. If ``size`` is given, each shard is instead within one
    row's size of an even share of the total. A null size, or one below 1, counts as 1.

    Nulls sort first in the dimensions and the id. Ties on the curve index are broken by id, so a
    very common combination of values can span several shards. Duplicate rows get consecutive
    slots, and empty input produces no rows.

    All columns are carried through the sort. Pass only the metadata, or use ``write_shards``.
    """
    points = checkpoint(_rows_to_points(df, dimensions, id_col, size))
    sharded = _with_position_and_shard(
        _with_curve_index(points, _compute_quantile_boundaries(points, bits), bits),
        num_shards,
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("position").alias("start"))
    slot = (col("position") - col("start")).alias("slot")
    return sharded.join(broadcast(shard_starts), "shard").select(
        "row.*", "curve_index", "shard", slot
    )


def write_shards(
    df: DataFrame,
    path: str,
    dimensions: Sequence[str],
    num_shards: int,
    size: Column | None = None,
    id_col: str = "doc_id",
    bits: int = 8,
) -> None:
    """Write the shards of ``assign_hilbert_shards`` as Parquet under ``shard=N`` in a new ``path``.

    Shard boundaries are computed from the metadata, and full rows are then shuffled once. A large
    shard is written by many tasks. Rows with the same id and dimensions stay in one shard.
    """
    full_points = _rows_to_points(df, dimensions, id_col, size)
    points = checkpoint(full_points.withColumn("row", col("size")))
    quantiles = _compute_quantile_boundaries(points, bits)
    sort_key = struct("curve_index", "id")
    shard_boundaries = _compute_level_boundaries(
        _with_position_and_shard(
            _with_curve_index(points, quantiles, bits), num_shards
        ),
        sort_key,
        col("shard"),
    )
    range_partitioned = _with_curve_index(
        full_points, quantiles, bits
    ).repartitionByRange("curve_index", "id")
    (
        _with_level(range_partitioned, "shard", shard_boundaries, sort_key)
        .select("row.*", "curve_index", "shard")
        .sortWithinPartitions("shard", "curve_index", id_col)
        .write.partitionBy("shard")
        .parquet(path)
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point whose coordinates have ``bits`` bits each.

    From the most significant bit down, the coordinates select a corner of the current hypercube.
    The corner's rank in Gray-code order, after undoing the hypercube's reflection and rotation, is
    the next digit of the index. See Hamilton, "Compact Hilbert Indices" (2006).
    """
    num_dims = len(coordinates)
    num_corners = 2 ** len(coordinates)
    ranks = sorted(range(num_corners), key=_gray_code)
    entry_corners = [_gray_code(max(rank - 1, 0) & ~1) for rank in range(num_corners)]
    rotations = [
        _count_trailing_ones((rank - 1) | 1) + 1 if rank else 1
        for rank in range(num_corners)
    ]

    def rotate_left(corner: Column, shift: Column) -> Column:
        repeated_bits = corner * (num_corners + 1)
        return (
            call_function("shiftright", repeated_bits, num_dims - shift) % num_corners
        )

    def make_state(index: Column, entry: Column, rotation: Column) -> Column:
        return struct(
            index.alias("index"), entry.alias("entry"), rotation.alias("turn")
        )

    def descend(acc: Column, corner: Column) -> Column:
        canonical_corner = rotate_left(
            corner.bitwiseXOR(acc["entry"]), num_dims - acc["turn"]
        )
        return let(
            lit(ranks)[canonical_corner],
            lambda rank: make_state(
                acc["index"] * num_corners + rank,
                acc["entry"].bitwiseXOR(
                    rotate_left(lit(entry_corners)[rank], acc["turn"])
                ),
                (acc["turn"] + lit(rotations)[rank]) % num_dims,
            ),
        )

    def extract_corners(point: Column) -> Column:
        return transform(
            sequence(lit(bits - 1), lit(0)),
            lambda bit: sum(
                bit_get(point[axis], bit) * 2**axis for axis in range(num_dims)
            ),
        )

    initial_state = make_state(lit(0).cast("long"), lit(0), lit(1 % num_dims))
    return aggregate(let(array(*coordinates), extract_corners), initial_state, descend)[
        "index"
    ]


def _gray_code(number: int) -> int:
    return number ^ number >> 1


def _count_trailing_ones(number: int) -> int:
    return (number ^ number + 1).bit_length() - 1


def _rows_to_points(
    df: DataFrame, dimensions: Sequence[str], id_col: str, size: Column | None
) -> DataFrame:
    """Return ``(id, point, size, row)``, nesting the input in ``row`` to avoid name collisions."""
    weight = lit(1) if size is None else greatest(size.cast("long"), lit(1))
    passthrough_cols = (
        f"`{name}`" for name in df.columns if name.lower() not in _ADDED_COLUMNS
    )
    return df.select(
        col(id_col).alias("id"),
        struct(*dimensions).alias("point"),
        weight.alias("size"),
        struct(*passthrough_cols).alias("row"),
    )


def _compute_quantile_boundaries(points: DataFrame, bits: int) -> dict[str, DataFrame]:
    """Return each dimension's boundaries for ``2**bits`` buckets of roughly equal row count."""
    dimensions = points.schema["point"].dataType.names
    if not (
        0 < len(dimensions) <= _MAX_DIMENSIONS and 0 < bits <= _MAX_BITS_PER_DIMENSION
    ):
        raise ValueError(
            f"use 1 to {_MAX_DIMENSIONS} dimensions of 1 to {_MAX_BITS_PER_DIMENSION} bits"
        )
    if len(dimensions) * bits > 63:
        raise ValueError("the dimensions may have 63 bits together")
    total = max(points.count(), 1)
    bucket = floor((col("before") + col("count") / 2) / total * 2**bits).cast("int")

    def compute_boundaries(name: str) -> DataFrame:
        counts = points.groupBy(col("point")[name].alias("value")).count()
        ranked = with_running_totals(counts, ["value"], {"before": col("count")})
        return _compute_level_boundaries(ranked, struct("value"), bucket)

    return {name: compute_boundaries(name) for name in dimensions}


def _with_curve_index(
    points: DataFrame, quantiles: dict[str, DataFrame], bits: int
) -> DataFrame:
    """Replace each ``point`` with the ``curve_index`` of its quantile buckets."""
    bucket_cols = [f"cell_{i}" for i in range(len(quantiles))]
    for bucket_col, (name, boundaries) in zip(bucket_cols, quantiles.items()):
        points = _with_level(
            points, bucket_col, boundaries, struct(col("point")[name].alias("value"))
        )
    index = hilbert_index([col(bucket_col) for bucket_col in bucket_cols], bits)
    return points.withColumn("curve_index", index).drop("point", *bucket_cols)


def _with_position_and_shard(points: DataFrame, num_shards: int) -> DataFrame:
    """Add each row's ``position`` in curve order, and the ``shard`` that contains its midpoint."""
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    indexed = checkpoint(
        points.withColumn("tiebreak", xxhash64(col("row").cast("string")))
    )
    total = indexed.agg(F.sum("size")).first()[0] or 1
    increments = {"position": lit(1), "before": col("size")}
    ordered = with_running_totals(
        indexed, ["curve_index", "id", "tiebreak"], increments
    )
    shard_expr = (
        f"int(CAST(2 * before + size AS DECIMAL(20)) * {num_shards} div {2 * total})"
    )
    return ordered.withColumn("shard", expr(shard_expr))


def _compute_level_boundaries(df: DataFrame, key: Column, level: Column) -> DataFrame:
    """Collect the minimum ``key`` of each ``level`` into one row. The level count is bounded."""
    starts = df.groupBy(level.alias("level")).agg(F.min(key).alias("start"))
    return checkpoint(starts.agg(sort_array(collect_list(struct("start", "level")))))


def _with_level(
    df: DataFrame, output_col: str, boundaries: DataFrame, key: Column
) -> DataFrame:
    """Add the level of the last boundary at or before ``key``, found by binary search."""
    boundary_array = col("steps")

    def advance(index: Column, power: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), power)
        return when(
            get(boundary_array, next_index)["start"] <= key, next_index
        ).otherwise(index)

    powers = sequence(log2(F.size(boundary_array)).cast("int"), lit(0))
    level = get(boundary_array, aggregate(powers, lit(0), advance))["level"]
    return (
        df.withColumn("steps", boundaries.scalar())
        .withColumn(output_col, level)
        .drop("steps")
    )
