"""Keep tasks balanced when data is skewed toward a few keys or input splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from bitsieve.plans.materialize import (
    get_broadcast_budget,
    checkpoint,
    materialize_with_size,
)

_SAMPLE_FRACTION = 0.001
_SAMPLE_SEED = 1
# About 100,000 input rows, which one task can handle no matter how rare the other keys are.
_MIN_SAMPLED_ROWS_PER_SALT = 100
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive work if there is less than one split per core.

    Inputs that are large or of unknown size are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        rows.repartition(parallelism)
        if size_bytes < parallelism * _MIN_SPLIT_BYTES
        else rows
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a table with few rows per key: broadcast if it is small, else salted."""
    lookup, size_bytes = materialize_with_size(lookup)
    if size_bytes > get_broadcast_budget(lookup.sparkSession):
        return join_salted(facts, lookup, keys, how)
    return facts.join(broadcast(lookup), list(keys), how)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a table with few rows per key, salting hot keys to spread them over tasks.

    Hot keys are detected by sampling ``sample_source``, which defaults to ``facts``; a cheaper
    table with a similar key distribution also works. The sample only affects partitioning, so the
    result matches a plain join. Adaptive query execution would not split these skewed partitions
    on its own when ``lookup`` has just been aggregated on the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot repeat the rows of its right side")
    key_hash = xxhash64(*(col(name).cast("string") for name in keys)).alias("_digest")
    hot_keys = broadcast(
        _find_hot_keys(
            (facts if sample_source is None else sample_source).select(key_hash)
        )
    )
    num_salts = coalesce("_salts", lit(1))
    # The partition id spreads even exact duplicates, and unlike rand() it is stable under retries.
    row_salt = spark_partition_id() % num_salts
    all_salts = explode(sequence(lit(0), num_salts - 1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(hot_keys, "_digest", "left")
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    joined = add_salt(facts, row_salt).join(
        add_salt(lookup, all_salts), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def _find_hot_keys(key_hashes: DataFrame) -> DataFrame:
    """Return the keys with more rows than an average partition, and the salt count for each.

    There are fewer hot keys than partitions, so the result is safe to broadcast.
    """
    counts = (
        key_hashes.sample(_SAMPLE_FRACTION, _SAMPLE_SEED).groupBy("_digest").count()
    )
    rows_per_partition = F.sum("count") / shuffle_partitions(key_hashes.sparkSession)
    rows_per_salt = counts.select(
        greatest(rows_per_partition, lit(_MIN_SAMPLED_ROWS_PER_SALT))
    ).scalar()
    num_salts = ceil(col("count") / rows_per_salt).alias("_salts")
    return checkpoint(counts.select("_digest", num_salts).where("_salts > 1"))
