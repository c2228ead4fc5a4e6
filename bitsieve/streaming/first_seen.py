"""Deduplicate an unbounded stream by id, using fixed-size Bloom filters as the only state."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bitsieve.analyses.lookups import LOOKUP_ID_COL
from bitsieve.functions.bits import WORD_BITS
from bitsieve.functions.murmur import MURMUR3
from bitsieve.model import KEY_COL
from bitsieve.plans.bank import FilterBank, coalesce_batches
from bitsieve.sources.files import StoragePath
from bitsieve.streaming.schedule import StreamSchedule

EMITTED_SCHEMA = f"{KEY_COL} string, {LOOKUP_ID_COL} bigint"
# The state of each shard is a single filter of at most 64 KiB.
_SHARD_BITS = 2**19
_DEDUP_BUFFER_BYTES = 32 * 2**20


def first_seen(lookups: DataFrame, total_bits: int, k: int = 7) -> DataFrame:
    """Emit one ``(title_id, lookup_id)`` per id not matched by the filters of previously seen ids.

    Each id is emitted at most once. False positives drop a few new ids: about one in a thousand
    when ``total_bits`` allows ten bits per distinct id.
    """
    if total_bits < WORD_BITS:
        raise ValueError(f"total_bits must be at least {WORD_BITS}")
    num_shards = math.ceil(total_bits / _SHARD_BITS)
    m = total_bits // num_shards // WORD_BITS * WORD_BITS
    shape = pa.table({"scheme": [MURMUR3], "m": [m], "k": [k]})

    def emit_unseen_ids(
        _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        bits = bytearray(state.get[0] if state.exists else m // 8)
        bank = FilterBank(shape, np.frombuffer(bits, np.uint8), KEY_COL, on=[])
        for frame in frames:
            ids = _deduplicate_by_id(pa.Table.from_pandas(frame))
            unseen_ids = ids.filter(pc.invert(bank.accepts(ids)))
            bank.add(unseen_ids)
            yield unseen_ids.to_pandas()
        state.update((bytes(bits),))

    # Deduplicate each batch before the shuffle so that a hot key does not skew its shard.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _DEDUP_BUFFER_BYTES):
            yield _deduplicate_by_id(pa.table(batch))

    return (
        lookups.select(KEY_COL, LOOKUP_ID_COL)
        .where(isnotnull(KEY_COL))
        .mapInArrow(deduplicate_batches, EMITTED_SCHEMA)
        .withColumn("shard", pmod(xxhash64(KEY_COL), lit(num_shards)))
        .groupBy("shard")
        .applyInPandasWithState(
            emit_unseen_ids,
            EMITTED_SCHEMA,
            "bits binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )


def _deduplicate_by_id(table: pa.Table) -> pa.RecordBatch:
    deduped = table.group_by(KEY_COL, use_threads=False).aggregate(
        [(LOOKUP_ID_COL, "min")]
    )
    return pa.record_batch(
        {
            KEY_COL: deduped[KEY_COL].combine_chunks(),
            LOOKUP_ID_COL: deduped[f"{LOOKUP_ID_COL}_min"].combine_chunks(),
        }
    )


def start_first_seen(
    lookups: DataFrame, total_bits: int, output_path: str, schedule: StreamSchedule
) -> StreamingQuery:
    """Append the output of ``first_seen`` to a Parquet table.

    Checkpointed state depends on the filter size, so a restart reuses the original ``total_bits``.
    """
    total_bits_path = (
        StoragePath(lookups.sparkSession, schedule.checkpoint_path) / "total_bits"
    )
    if not total_bits_path.exists():
        total_bits_path.write_text(str(total_bits))
    deduped = first_seen(lookups, int(total_bits_path.read_text()))
    return (schedule / "progress").writer(deduped).start(output_path, "parquet")
