"""Build Bloom filters: each task sets bits in local pages, which Spark merges with bitwise OR."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bitmap_or_agg, col, explode, expr, posexplode

from bitsieve.functions.bits import PAGE_BYTES, fit_to_page, page_numbers
from bitsieve.functions.hashing import bit_position, first_position, hash_chain
from bitsieve.functions.murmur import MURMUR2, MURMUR3, validate_scheme
from bitsieve.model import (
    DEFAULT_FP_RATE,
    GROUP_COL,
    KEY_COL,
    SHAPE_COLUMNS,
    filter_schema,
    align_key_and_group_columns,
)
from bitsieve.operators.counting import count_by_group
from bitsieve.operators.sizing import attach_params, size_filters
from bitsieve.plans.bank import FilterBank, coalesce_batches
from bitsieve.plans.materialize import checkpoint
from bitsieve.plans.routing import cogroup_with_filters, materialize_shapes

_PAGES_PER_BATCH = 1024


def build_filters(
    df: DataFrame,
    shapes: DataFrame,
    key: str = KEY_COL,
    groups: Sequence[str] = (GROUP_COL,),
    on: Sequence[str] | None = None,
) -> DataFrame:
    """Build one filter per row of ``shapes`` from the keys of the matching group in ``df``.

    A shape with no matching rows produces an all-zero filter. Rows with a null key or no matching
    shape are ignored. If ``on``, a subset of ``groups``, is given, each key is inserted into every
    filter that matches on those columns, so several variants of a filter are built in one pass.

    If all filters fit in a task's memory budget, the rows are never shuffled. Otherwise they are
    shuffled to tasks that each build a subset of the filters, and the result is checkpointed.
    """
    partial_pages, shapes, is_shuffled = _build_partial_pages(
        df, shapes, key, groups, on
    )
    filters = _merge_partial_pages(partial_pages, shapes)
    return checkpoint(filters) if is_shuffled else filters


def build_nonzero_pages(
    df: DataFrame,
    shapes: DataFrame,
    key: str = KEY_COL,
    groups: Sequence[str] = (GROUP_COL,),
    on: Sequence[str] | None = None,
    new: DataFrame | None = None,
) -> DataFrame:
    """Build only the nonzero pages of ``build_filters``, for merging into stored filters.

    Each key touches at most ``k`` pages, regardless of filter size. Shapes listed in ``new`` have
    no stored pages yet, so all of their pages are returned.
    """
    partial_pages, shapes, _ = _build_partial_pages(df, shapes, key, groups, on)
    return _merge_partial_pages(
        partial_pages, shapes.limit(0) if new is None else new.select(shapes.columns)
    )


def _build_partial_pages(
    df: DataFrame,
    shapes: DataFrame,
    key: str,
    groups: Sequence[str],
    on: Sequence[str] | None,
) -> tuple[DataFrame, DataFrame, bool]:
    """Return per-task partial pages, the materialized shapes, and whether rows are shuffled."""
    on = list(groups if on is None else on)
    shapes = shapes.select(
        *groups, "scheme", expr("bigint(m) AS m"), expr("int(k) AS k")
    )
    entries = df.select(align_key_and_group_columns(df, key, dict(zip(on, on)), shapes))
    schema = filter_schema(shapes.schema[: len(groups)])

    def build_pages(
        batches: Iterable[pa.RecordBatch], bank_shapes: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        bank = FilterBank(bank_shapes, None, "_key", on)
        for batch in coalesce_batches(batches):
            bank.add(batch)
        yield from bank.pages().to_batches(_PAGES_PER_BATCH)

    shapes, collected_shapes = materialize_shapes(shapes)
    if collected_shapes is None:
        partial_pages = cogroup_with_filters(
            entries, shapes, "_key", on, build_pages, schema
        )
    else:
        broadcast_shapes = df.sparkSession.sparkContext.broadcast(collected_shapes)
        partial_pages = entries.mapInArrow(
            lambda batches: build_pages(batches, broadcast_shapes.value), schema
        )
    return partial_pages, shapes, collected_shapes is None


def filters_from_positions(
    positions: DataFrame, shapes: DataFrame, groups: Sequence[str] = (GROUP_COL,)
) -> DataFrame:
    """Build filters for ``shapes`` with only the given ``(groups..., pos)`` bits set."""
    page_bits = 8 * PAGE_BYTES
    shapes = shapes.select(*groups, *SHAPE_COLUMNS)
    # Spark's bitmaps are little-endian; ``^ 56`` reverses the bytes within each word.
    pages = positions.groupBy(*groups, expr(f"int(pos div {page_bits}) AS page")).agg(
        expr(f"bitmap_construct_agg((pos % {page_bits}) ^ 56) AS bits")
    )
    return _merge_partial_pages(pages.join(shapes, list(groups)), shapes)


def _merge_partial_pages(partial_pages: DataFrame, shapes: DataFrame) -> DataFrame:
    """Merge partial pages with bitwise OR, zero-filling any missing pages of ``shapes``."""
    empty_pages = shapes.withColumn("page", explode(page_numbers()))
    merged_bits = fit_to_page(bitmap_or_agg("bits"))
    pages = partial_pages.unionByName(empty_pages, allowMissingColumns=True)
    return pages.groupBy(*empty_pages.columns).agg(merged_bits.alias("bits"))


def filters_for(
    df: DataFrame,
    p: float = DEFAULT_FP_RATE,
    scheme: str = MURMUR3,
    key: str = KEY_COL,
    groups: Sequence[str] = (GROUP_COL,),
    domain: DataFrame | None = None,
) -> DataFrame:
    """Build one filter per group, sized for its row count and the false-positive rate ``p``."""
    df = df.where(col(key).isNotNull())
    shapes = size_filters(count_by_group(df, groups, domain), p, scheme)
    return build_filters(df, shapes, key, groups)


def build_partial_filters(
    df: DataFrame,
    shapes: DataFrame,
    shard_col: str,
    key: str = KEY_COL,
    groups: Sequence[str] = (GROUP_COL,),
) -> DataFrame:
    """Build one filter per shard and group. A group's filters share a shape and can be merged."""
    shard_groups = df.select(shard_col, *groups).dropna().distinct()
    return build_filters(
        df, shard_groups.join(shapes, list(groups)), key, [shard_col, *groups]
    )


def with_slices(
    df: DataFrame, num_slices: int, key: str = KEY_COL, scheme: str = MURMUR3
) -> DataFrame:
    """Add ``slice_no``, an extra group column that splits filters of ``scheme`` into smaller ones.

    The slice is the key's first hash position among ``num_slices`` under the *other* scheme, so it
    is independent of the key's bit positions. Each key is inserted and probed only in its slice.
    """
    other_scheme = MURMUR2 if validate_scheme(scheme) == MURMUR3 else MURMUR3
    return df.withColumn("slice_no", first_position(key, other_scheme, num_slices))


def explode_key_positions(
    df: DataFrame,
    shapes: DataFrame,
    scheme: str,
    key: str = KEY_COL,
    groups: Sequence[str] = (GROUP_COL,),
) -> DataFrame:
    """Explode each row over ``i = 1..k``, adding its filter's ``m``, the ``hash`` and ``pos``."""
    hash_steps = posexplode(hash_chain(key, scheme, col("k"))).alias("step", "hash")
    pos = bit_position(col("hash"), col("m"), scheme).alias("pos")
    return (
        attach_params(df, shapes, groups)
        .select(*df.columns, "m", hash_steps)
        .select(*df.columns, expr("step + 1 AS i"), "m", "hash", pos)
    )
