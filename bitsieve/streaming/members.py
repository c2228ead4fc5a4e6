"""Exact bucket membership, hash-partitioned so that a small batch reads only a few partitions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from bitsieve.model import GROUP_COL, KEY_COL
from bitsieve.sources.files import StoragePath
from bitsieve.sources.versioned import VersionedTable

SHARD = "shard"
SHARD_ROWS = 2**18


class MemberShards:
    """The distinct ``(title_id, bucket)`` rows of ``ratings``, partitioned by a hash of the id.

    The table is written to ``path`` unless it already exists, as it does when a job restarts.
    """

    def __init__(
        self, ratings: DataFrame, path: str, shard_rows: int = SHARD_ROWS
    ) -> None:
        shard_count_path = StoragePath(ratings.sparkSession, path) / "_shards"
        if not shard_count_path.exists():
            shard_count_path.create_text(
                str(math.ceil(ratings.count() / shard_rows) or 1)
            )
        self._shards = int(shard_count_path.read_text())
        table = VersionedTable(ratings.sparkSession, path, partition_by=[SHARD])
        if not table.exists():
            table.replace(
                self.with_shard(
                    ratings.select(KEY_COL, GROUP_COL).distinct()
                ).repartition(SHARD)
            )
        self.rows = table.read()

    def with_shard(self, df: DataFrame) -> DataFrame:
        """Add a ``shard`` column derived from the hash of each row's id."""
        return df.withColumn(SHARD, pmod(F.hash(KEY_COL), lit(self._shards)))

    def needed_by(self, df: DataFrame) -> Column:
        """Return a partition-pruning predicate that selects the shards of the ids in ``df``."""
        if self._shards == 1:
            return lit(True)
        return col(SHARD).isin(self.with_shard(df).agg(collect_set(SHARD)).first()[0])
