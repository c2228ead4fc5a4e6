"""Rebatch a task's Arrow data so that memory usage is independent of the input batch sizes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield rows in order as tables of up to ``max_bytes``. An oversized row gets its own table."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in _split_oversized_batch(batch, max_bytes // 4):
            if buffer and buffered_bytes + chunk.nbytes > max_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer)
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain freed buffers.
    pa.default_memory_pool().release_unused()


def _split_oversized_batch(
    batch: pa.RecordBatch, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from _split_oversized_batch(batch[: batch.num_rows // 2], max_bytes)
        yield from _split_oversized_batch(batch[batch.num_rows // 2 :], max_bytes)
    elif batch.num_rows:
        yield batch


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, end)`` for each pair of ``starts`` and ``ends`` into one array."""
    lengths = ends - starts
    return np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
