"""Quarantine invalid rows for later inspection."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from bitsieve.model import InvalidInput
from bitsieve.plans.materialize import scratch_path
from bitsieve.sources.outputs import overwrite_output

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quarantine:
    """Policy for handling a job's invalid rows.

    Rows are written to ``path``, overwriting the previous run's. Without a path, they go to a new
    directory under ``spark.checkpoint.dir``, which is logged. With ``strict`` the job fails instead.
    """

    path: str | None = None
    strict: bool = False

    def __truediv__(self, name: str) -> Quarantine:
        """Return a quarantine for the subdirectory ``name``, or this one if it has no path."""
        return self if self.path is None else replace(self, path=f"{self.path}/{name}")

    def take(
        self, df: DataFrame, description: str, file_format: str = "parquet"
    ) -> None:
        """Quarantine ``df`` in one pass without a shuffle. ``description`` is used in messages."""
        if self.strict:
            if sample := df.take(1):
                raise InvalidInput(f"found {description}, such as {sample[0]!s:.300}")
            return
        path = self.path or scratch_path(df.sparkSession, "quarantine")
        overwrite_output(df, path, file_format)
        _log.info("any %s are in %s", description, path)
