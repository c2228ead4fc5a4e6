"""Save and load filter tables as Parquet, and add keys to the saved filters."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bitsieve.model import KEY_COL, get_group_columns, get_filter_shapes
from bitsieve.operators.build import build_nonzero_pages
from bitsieve.operators.merge import merge_filters
from bitsieve.plans.materialize import localize_or_checkpoint
from bitsieve.sources.versioned import BatchId, VersionedTable


class FilterTable(VersionedTable):
    """A versioned filter table. Upserts bitwise-OR into existing filters and insert new ones."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] | None = None
    ) -> None:
        super().__init__(spark, path, merge_filters, partition_by)

    def add_keys(
        self,
        df: DataFrame,
        key_col: str = KEY_COL,
        batch: BatchId | None = None,
        wanted: DataFrame | None = None,
    ) -> None:
        """Insert each row's key into its group's filter, if one exists. Shapes are unchanged.

        ``wanted`` holds the shapes of filters to create if missing. Apart from those new filters,
        only the pages affected by the new keys are shuffled and written.
        """

        def build_pages(existing: DataFrame) -> DataFrame:
            shapes = get_filter_shapes(existing)
            group_cols = get_group_columns(existing)
            if wanted is None:
                return build_nonzero_pages(df, shapes, key_col, group_cols)
            new_shapes = localize_or_checkpoint(
                wanted.select(shapes.columns).join(shapes, group_cols, "left_anti")
            )
            return build_nonzero_pages(
                df, shapes.unionByName(new_shapes), key_col, group_cols, new=new_shapes
            )

        self.upsert(build_pages, batch)


def save_filters(
    filters: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Save a filter table, replacing any existing one, and return the saved table.

    Set ``partition_by`` to the low-cardinality group columns that reads will filter on. The
    previous version stays available to active readers until ``FilterTable.vacuum`` deletes it.
    """
    table = FilterTable(filters.sparkSession, path, partition_by)
    table.replace(filters)
    return table.read()


def load_filters(
    spark: SparkSession, path: str, group_values: Mapping[str, Collection] | None = None
) -> DataFrame:
    """Load saved filters, optionally limited to ``group_values``, e.g. ``{"bucket": [9, 10]}``."""
    filters = FilterTable(spark, path).read()
    for group_col, values in (group_values or {}).items():
        filters = filters.where(col(group_col).isin(list(values)))
    return filters
