"""Probe Bloom filters for key membership. Filters never return false negatives."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode_outer,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, DataType, StructType

from bitsieve.model import (
    GROUP_COL,
    KEY_COL,
    get_group_columns,
    align_key_and_group_columns,
    get_filter_shapes,
)
from bitsieve.plans.bank import FilterBank, concat_pages
from bitsieve.plans.materialize import to_local_relation, checkpoint, collect_if_small
from bitsieve.plans.routing import cogroup_with_filters
from bitsieve.plans.skew import join_salted, repartition_if_small

# Probing a key against this many filters costs more than shuffling it.
_MANY_FILTERS_THRESHOLD = 50
_ProbeFn = Callable[[FilterBank, pa.RecordBatch], pa.Array]
_MapBatchesFn = Callable[
    [FilterBank, Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]
]


class Sieve:
    """A filter table prepared for repeated probing by DataFrames or micro-batches.

    Filters that fit the broadcast budget are broadcast once and probed map-side. Larger filter
    tables stay distributed and are cogrouped with the input. Both strategies give the same results.

    Methods that take ``on`` probe each row against all filters that match it on those columns.
    The key is hashed once, and no intermediate row is produced for a filter that rejects it.
    """

    def __init__(self, filters: DataFrame) -> None:
        self.groups = get_group_columns(filters)
        self._filters, pages = collect_if_small(filters)
        self._shapes = self._broadcast = None
        if pages is not None:
            self._shapes, bits = concat_pages(pages)
            self._broadcast = filters.sparkSession.sparkContext.broadcast(
                (self._shapes, bits)
            )

    def shapes(self) -> DataFrame:
        """Return one row per filter with its group, scheme, m and k."""
        shapes = get_filter_shapes(self._filters)
        return (
            shapes if self._shapes is None else to_local_relation(self._shapes, shapes)
        )

    def might_contain(
        self,
        df: DataFrame,
        key: str = KEY_COL,
        asked: Mapping[str, str] | None = None,
        without_filter: bool | None = False,
    ) -> DataFrame:
        """Add ``might_contain``: whether the filter for the row's group accepts its key.

        The result is null if the key or group is null, and ``without_filter`` if the group has
        no filter. ``asked`` maps the filters' group columns to their names in ``df``.
        """
        on = {group: (asked or {}).get(group, group) for group in self.groups}
        result = coalesce("_answer", lit(without_filter))
        for name in (key, *on.values()):
            result = when(isnotnull(name), result)
        probed_df = self._answer(df, key, on, FilterBank.accepts, BooleanType())
        return probed_df.withColumn("might_contain", result).drop("_answer")

    def hits(
        self,
        df: DataFrame,
        key: str = KEY_COL,
        on: Sequence[str] = (),
        outer: bool = False,
        as_list: bool = False,
    ) -> DataFrame:
        """Return each row once per filter that accepts its key, with the filter's group as ``hit``.

        With ``outer``, a row that no filter accepts is returned once with a null ``hit``. With
        ``as_list``, every row is returned once with an unordered, possibly empty ``hits`` array.
        """
        is_sharded = self._broadcast is None and not set(self.groups) <= set(on)
        if as_list and is_sharded:
            return self._gather_hits(checkpoint(df), key, on)
        probe_fn = partial(FilterBank.accepting, names=self.groups)
        hits_type = ArrayType(self._group_schema())
        probed_df = self._answer(df, key, dict(zip(on, on)), probe_fn, hits_type)
        if as_list:
            return probed_df.withColumnRenamed("_answer", "hits")
        explode = explode_outer if outer and not is_sharded else F.explode
        hits_df = probed_df.withColumn("hit", explode("_answer")).drop("_answer")
        if not (outer and is_sharded):
            return hits_df
        # Each filter shard sees only its own hits, so unmatched rows need a separate anti join.
        hits_df = checkpoint(hits_df)
        join_keys = [key, *on]
        unmatched_df = join_salted(
            df, hits_df.select(join_keys).distinct(), join_keys, "left_anti"
        )
        return hits_df.unionByName(unmatched_df, allowMissingColumns=True)

    def tally(
        self,
        df: DataFrame,
        key: str = KEY_COL,
        on: Sequence[str] = (),
        other_than: str | None = None,
    ) -> DataFrame:
        """Return per-task ``(groups..., tested, accepted)`` counts to aggregate with ``sum_by``.

        If ``other_than`` names a group column, each row skips the filters of its own group.
        """
        schema = self._group_schema().add("tested", "long").add("accepted", "long")
        group_mapping = {name: name for name in (*on, other_than) if name}
        valid_df = df.where(isnotnull(other_than)) if other_than else df

        def count_probes(
            bank: FilterBank, batches: Iterable[pa.RecordBatch]
        ) -> Iterable[pa.RecordBatch]:
            return bank.tally(batches, other_than).select(schema.names).to_batches()

        probe_df = valid_df.select(
            align_key_and_group_columns(df, key, group_mapping, self._filters)
        )
        if (
            not on
            and self._shapes is not None
            and len(self._shapes) >= _MANY_FILTERS_THRESHOLD
        ):
            probe_df = repartition_if_small(probe_df)
        return self._run(probe_df, on, count_probes, schema)

    def _gather_hits(self, df: DataFrame, key: str, on: Sequence[str]) -> DataFrame:
        """Add ``hits`` by merging partial results when a row's filters span several shards."""
        join_keys = [key, *on]
        hits_df = self.hits(df.select(join_keys), key, on)
        hit_lists_df = hits_df.groupBy(join_keys).agg(collect_set("hit").alias("hits"))
        joined_df = join_salted(df, hit_lists_df, join_keys, "left")
        return joined_df.select(*df.columns, coalesce("hits", array()).alias("hits"))

    def _group_schema(self) -> StructType:
        return StructType(
            [self._filters.schema[name] for name in self.groups]
        ).toNullable()

    def _answer(
        self,
        df: DataFrame,
        key: str,
        on: Mapping[str, str],
        probe_fn: _ProbeFn,
        dtype: DataType,
    ) -> DataFrame:
        """Add the ``_answer`` column by applying ``probe_fn`` to each record batch."""
        strategy = self._ask_in_cells if self._broadcast is None else self._ask_in_place
        return strategy(
            df,
            align_key_and_group_columns(df, key, on, self._filters),
            list(on),
            probe_fn,
            dtype,
        )

    def _ask_in_place(
        self,
        df: DataFrame,
        probe_cols: list[Column],
        on: list[str],
        probe_fn: _ProbeFn,
        dtype: DataType,
    ) -> DataFrame:
        """Probe broadcast filters, sending only the probe columns from the JVM to Python."""
        broadcast = self._broadcast

        @arrow_udf(dtype)
        def probe_filters(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            bank = FilterBank(*broadcast.value, "_key", on)
            for columns in batches:
                arrays = list(columns) if on else [columns]
                yield probe_fn(bank, pa.record_batch(arrays, ["_key", *on]))

        # Mark the UDF non-deterministic so that filtering on its result does not evaluate it twice.
        return df.withColumn("_answer", probe_filters.asNondeterministic()(*probe_cols))

    def _ask_in_cells(
        self,
        df: DataFrame,
        probe_cols: list[Column],
        on: list[str],
        probe_fn: _ProbeFn,
        dtype: DataType,
    ) -> DataFrame:
        """Probe via a cogroup, aliasing input columns to avoid collisions with probe columns."""
        passthrough_names = [f"_{i}" for i in range(len(df.columns))]
        aliased_cols = (df[i].alias(name) for i, name in enumerate(passthrough_names))
        schema = df.toDF(*passthrough_names).schema.toNullable().add("_answer", dtype)

        def append_result(
            bank: FilterBank, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.select(passthrough_names).append_column(
                    "_answer", probe_fn(bank, batch)
                )

        probed_df = self._run(
            df.select(*aliased_cols, *probe_cols), on, append_result, schema
        )
        return probed_df.toDF(*df.columns, "_answer")

    def _run(
        self,
        df: DataFrame,
        on: Sequence[str],
        map_fn: _MapBatchesFn,
        schema: StructType,
    ) -> DataFrame:
        """Apply ``map_fn`` to record batches, with a ``FilterBank`` of the filters they need."""
        broadcast = self._broadcast

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from map_fn(FilterBank(*broadcast.value, "_key", on), batches)

        def map_cogroup(
            batches: Iterator[pa.RecordBatch], pages: pa.Table
        ) -> Iterable[pa.RecordBatch]:
            return map_fn(FilterBank(*concat_pages(pages), "_key", on), batches)

        if broadcast is None:
            return cogroup_with_filters(
                df, self._filters, "_key", on, map_cogroup, schema
            )
        return df.mapInArrow(map_partition, schema)


def might_contain(
    df: DataFrame,
    filters: DataFrame,
    key: str = KEY_COL,
    asked: Mapping[str, str] | None = None,
) -> DataFrame:
    """Probe each row against its own group's filter; see ``Sieve.might_contain``."""
    return Sieve(filters).might_contain(df, key, asked)


def probe_other_groups(
    df: DataFrame, filters: DataFrame, key: str = KEY_COL, group: str = GROUP_COL
) -> DataFrame:
    """Pair each row with every *other* group whose filter accepts it, as ``filter_<group>``."""
    hits_df = Sieve(filters).hits(df.select(key, group), key)
    hit_group = col("hit")[group]
    return hits_df.where(hit_group != col(group)).select(
        key, group, hit_group.alias(f"filter_{group}")
    )
