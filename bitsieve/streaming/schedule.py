"""Trigger and checkpoint configuration for streaming queries."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bitsieve.sources.files import StoragePath
from bitsieve.sources.versioned import BatchId


@dataclass(frozen=True)
class StreamSchedule:
    """Trigger at the interval ``every``, such as "1 minute", or use ``availableNow`` if unset.

    ``checkpoint_path`` must be on storage shared by all executors.
    """

    checkpoint_path: str
    every: str | None = None

    def __truediv__(self, name: str) -> StreamSchedule:
        """Return a copy with its own checkpoint subdirectory, for jobs that run several queries."""
        return replace(self, checkpoint_path=f"{self.checkpoint_path}/{name}")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a writer for ``stream`` with this trigger and checkpoint location."""
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": self.every}
        )
        writer = stream.writeStream.trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint_path)

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, BatchId], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` per batch. A restart retries the unfinished one."""
        metadata_path = (
            StoragePath(stream.sparkSession, self.checkpoint_path) / "metadata"
        )

        def process_batch(batch_df: DataFrame, batch_no: int) -> None:
            # Batch numbers reset with a new checkpoint, so scope them by query id.
            handler(
                batch_df, BatchId(json.loads(metadata_path.read_text())["id"], batch_no)
            )

        return self.writer(stream).outputMode(mode).foreachBatch(process_batch).start()
