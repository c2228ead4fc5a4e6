"""Materialize results once so that they survive executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
BANK_BYTES_CONF = "spark.bitsieve.bankBytes"
DEFAULT_BANK_BYTES = 128 * 2**20
# Per-row memory overhead in a hash table or task state, excluding the row's values.
_ROW_OVERHEAD_BYTES = 96
_SINGLE_PARTITION_MAX_BYTES = 2**18
_LOCAL_RELATION_MAX_BYTES = 2**22
_METRIC_NAME = "bitsieve_figure"


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the filter broadcast limit in bytes, which also sets the size of shuffle tasks."""
    return int(spark.conf.get(BANK_BYTES_CONF, str(DEFAULT_BANK_BYTES)))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every machine can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bitsieve-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/bitsieve/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def checkpoint_with_metric(
    df: DataFrame, metric: Column
) -> tuple[DataFrame, int | float | None]:
    """Checkpoint ``df`` and compute the numeric aggregate ``metric`` in the same job."""
    # Use a named metric because an ``Observation`` would break MLlib in the caller's session.
    observed_df = df.observe(_METRIC_NAME, metric.alias(_METRIC_NAME))
    checkpointed_df = checkpoint(observed_df)
    observed_metric = (
        observed_df._jdf.queryExecution().observedMetrics().get(_METRIC_NAME)
    )
    if observed_metric.isEmpty():
        # Spark drops the metric when it optimizes the plan to an empty relation.
        return checkpointed_df, checkpointed_df.select(metric).collect()[0][0]
    return checkpointed_df, observed_metric.get().get(0)


def evaluate_once(column: Column) -> Column:
    """Wrap ``column`` in a generator so the optimizer does not inline it into later predicates."""
    return explode_outer(array(column))


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and estimate its size in bytes without collecting its rows.

    This size check precedes every broadcast and collect. The checkpoint tasks also sum the row
    sizes, so the check needs no extra job.
    """
    size_exprs = [
        _size_estimate_sql(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    total_size = F.expr(
        f"coalesce(sum({' + '.join([f'{_ROW_OVERHEAD_BYTES}L', *size_exprs])}), 0)"
    )
    materialized_df, size_bytes = (
        (df, None) if _is_local_relation(df) else checkpoint_with_metric(df, total_size)
    )
    if materialized_df._jdf.queryExecution().toRdd().getNumPartitions() == 1:
        # Declare the single partition so Spark can aggregate and sort without a shuffle.
        materialized_df = materialized_df.coalesce(1)
    return materialized_df, (
        materialized_df.select(total_size).collect()[0][0]
        if size_bytes is None
        else size_bytes
    )


def collect_if_small(
    df: DataFrame, max_bytes: float = math.inf
) -> tuple[DataFrame, pa.Table | None]:
    """Materialize ``df`` and collect it if it fits both ``max_bytes`` and the broadcast budget.

    The collected table is either complete or None, never partial.
    """
    limit = min(max_bytes, get_broadcast_budget(df.sparkSession))
    if _is_local_relation(df):
        arrow_table = df.toArrow()
        return df, (
            arrow_table
            if arrow_table.nbytes + _ROW_OVERHEAD_BYTES * len(arrow_table) <= limit
            else None
        )
    materialized_df, size_bytes = materialize_with_size(df)
    return materialized_df, materialized_df.toArrow() if size_bytes <= limit else None


def to_local_relation(arrow_table: pa.Table, source_df: DataFrame) -> DataFrame:
    """Convert size-checked rows of ``source_df`` to a local relation, independent of executors.

    Very small tables are coalesced to one partition so sorting or aggregating needs no shuffle.
    """
    local_df = source_df.sparkSession.createDataFrame(
        arrow_table.combine_chunks(), source_df.schema
    )
    return (
        local_df.coalesce(1)
        if arrow_table.nbytes <= _SINGLE_PARTITION_MAX_BYTES
        else local_df
    )


def localize_or_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize per-group aggregates as a local relation if small, otherwise as a checkpoint."""
    materialized_df, arrow_table = collect_if_small(df, _LOCAL_RELATION_MAX_BYTES)
    return (
        materialized_df
        if arrow_table is None
        else to_local_relation(arrow_table, materialized_df)
    )


def _is_local_relation(df: DataFrame) -> bool:
    """Return whether ``df`` only projects, filters or repartitions a local relation."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while (node_name := plan.nodeName()) in ("Project", "Filter", "Repartition"):
        plan = plan.child()
    return node_name == "LocalRelation"


def _size_estimate_sql(expr: str, dtype: DataType) -> str:
    """Return SQL that estimates the in-memory size of ``expr`` in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        return f"8 + coalesce(octet_length({expr}), 0)"
    if isinstance(dtype, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _size_estimate_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in dtype
                ),
            ]
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _size_estimate_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(dtype, ArrayType):
        element_size_sql = _size_estimate_sql("element", dtype.elementType)
        return f"coalesce(aggregate({expr}, 8L, (total, element) -> total + {element_size_sql}), 8)"
    return "8"
