"""A Parquet table with atomic commits: an interrupted write leaves the old or the new contents.

Rows are written to a new data directory, then a numbered manifest in ``_versions`` lists the
directories that make up the table. Manifests are immutable. Writes use optimistic concurrency: if
two writers start from the same version, one commits the next and the other retries on top of it.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bitsieve.sources.files import StoragePath, ManagedDirectory

# How long readers may keep using a version after it is superseded.
RETENTION = timedelta(hours=24)
_MAX_ATTEMPTS = 10

# A DataFrame, or a function that derives one from the table's current contents.
RowsOrTransform = DataFrame | Callable[[DataFrame], DataFrame]

# Data directories written by this process, keyed by name. No others are ever deleted.
_own_folders: dict[str, ManagedDirectory] = {}


class ConcurrentModificationError(RuntimeError):
    """Raised when a write is aborted because other writers modified the table concurrently."""


class BatchId(NamedTuple):
    """Identifies a batch of rows so that retried writes are idempotent."""

    source: str
    number: int

    @property
    def label(self) -> str:
        """A name for the batch that can be used in a path."""
        return f"{self.source}-{self.number}"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    partition_by: list[str] = field(default_factory=list)
    published_at: float = 0.0

    def holds(self, batch: BatchId | None) -> bool:
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number


class VersionedTable:
    """A merge-on-read table that supports full replacement and upserts.

    ``merge_fn`` combines rows with the same key into one, and must accept its own output. Each
    upsert goes to its own directory and is merged on read, so small changes are cheap to write.
    When the directory count would exceed ``max_folders``, the newest small ones are compacted.

    ``partition_by`` applies when the table is created or replaced, and is kept for later writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: Sequence[str] | None = None,
        max_folders: int = 8,
    ) -> None:
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._notes = self._root / "_versions"
        self._merge = merge_fn
        self._partition_by = partition_by
        self._max_folders = max_folders
        self._seen = _Version()
        self._vacuumed_at = time.time()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest().number > 0

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether this batch has already been applied."""
        return self._latest().holds(batch)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(_Version(), schema, [], None, list(self._partition_by or ()))

    def read(self, merged: bool = True) -> DataFrame:
        """Read the latest committed version.

        With ``merged=False``, rows are returned as stored, with no shuffle and possibly duplicate
        keys. This suits callers that select a few keys and merge only those.
        """
        return self._contents(self._latest(), merged)

    def replace(self, rows: RowsOrTransform, batch: BatchId | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        self._change(rows, batch, whole=True)

    def upsert(self, rows: RowsOrTransform, batch: BatchId | None = None) -> None:
        """Merge ``rows``, which must have unique keys, into the table."""
        self._change(rows, batch, whole=False)

    @contextmanager
    def replacing(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df`` and yield the staged data, which replaces the table if the block succeeds."""
        base = self._latest()
        partition_cols = self._new_layout(base)
        data_dirs = [self._write(df, partition_cols)]
        yield self._scan(df.schema, data_dirs)
        if not self._publish(base, df.schema, data_dirs, None, partition_cols):
            raise ConcurrentModificationError(
                f"{self._root} changed while it was being replaced"
            )

    def vacuum(self, retention: timedelta = RETENTION) -> list[str]:
        """Delete data directories written by this process and unreferenced for ``retention``.

        Returns the paths of expired directories from earlier runs, which their owner may delete.
        A long-running writer calls this automatically once per ``RETENTION`` period.
        """
        self._vacuumed_at = time.time()
        cutoff = self._vacuumed_at - retention.total_seconds()
        expired, referenced = set(), set()
        for name in self._note_names():
            version = self._load(name)
            if version.published_at <= cutoff:
                expired |= referenced
                referenced = set()
            referenced.update(version.folders)
        unreferenced = (expired - referenced) & set(self._root.names())
        unowned_paths = sorted(
            f"{self._root}/{name}" for name in unreferenced - _own_folders.keys()
        )
        for name in unreferenced & _own_folders.keys():
            _own_folders.pop(name).remove()
        return unowned_paths

    def _change(
        self, rows: RowsOrTransform, batch: BatchId | None, whole: bool
    ) -> None:
        for _ in range(_MAX_ATTEMPTS):
            base = self._latest()
            if base.holds(batch):
                return
            new_df = rows(self._contents(base)) if callable(rows) else rows
            retained_dirs = [] if whole else base.folders
            if len(retained_dirs) >= self._max_folders:
                retained_dirs, dirs_to_compact = self._large_and_small(retained_dirs)
                new_df = self._merge(
                    self._scan(new_df.schema, dirs_to_compact).unionByName(new_df)
                )
            partition_cols = (
                self._new_layout(base)
                if whole or not base.number
                else base.partition_by
            )
            new_dir = self._write(new_df, partition_cols)
            if self._publish(
                base, new_df.schema, [*retained_dirs, new_dir], batch, partition_cols
            ):
                return
            _own_folders.pop(new_dir).remove()
        raise ConcurrentModificationError(
            f"{self._root} changed during each of {_MAX_ATTEMPTS} attempts"
        )

    def _large_and_small(self, data_dirs: list[str]) -> tuple[list[str], list[str]]:
        """Split the data directories into those to retain and those to compact.

        The split falls after the newest directory that is over twice the size of all later ones
        combined, so a large one is rewritten only once at least half its size has been added.
        """
        sizes = [(self._root / name).size() for name in data_dirs]
        split_index = len(data_dirs) - 1
        while split_index and sizes[split_index - 1] <= 2 * sum(sizes[split_index:]):
            split_index -= 1
        return data_dirs[:split_index], data_dirs[split_index:]

    def _new_layout(self, base: _Version) -> list[str]:
        return (
            base.partition_by
            if self._partition_by is None
            else list(self._partition_by)
        )

    def _latest(self) -> _Version:
        """Return the latest version, listing manifests only if the cached one is unset or stale."""
        if self._seen.number == 0 or self._note(self._seen.number + 1).exists():
            if names := self._note_names():
                self._seen = self._load(names[-1])
        return self._seen

    def _note_names(self) -> list[str]:
        return [name for name in self._notes.names() if name.endswith(".json")]

    def _note(self, version_number: int) -> StoragePath:
        return self._notes / f"{version_number:012d}.json"

    def _load(self, name: str) -> _Version:
        return _Version(**json.loads((self._notes / name).read_text()))

    def _contents(self, version: _Version, merged: bool = True) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table has been saved at {self._root}")
        df = self._scan(StructType.fromJson(version.schema), version.folders)
        return self._merge(df) if merged and len(version.folders) > 1 else df

    def _scan(self, schema: StructType, data_dirs: Sequence[str]) -> DataFrame:
        if not data_dirs:
            return self._spark.createDataFrame([], schema).limit(0)
        # Without this option, partition discovery fails across multiple base directories.
        reader = self._spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        return reader.parquet(*(f"{self._root}/{name}" for name in data_dirs)).select(
            *schema.names
        )

    def _write(self, df: DataFrame, partition_cols: list[str]) -> str:
        data_dir = ManagedDirectory(self._root, "rows")
        df.write.partitionBy(partition_cols).parquet(str(data_dir))
        _own_folders[data_dir.name] = data_dir
        return data_dir.name

    def _publish(
        self,
        base: _Version,
        schema: StructType,
        data_dirs: list[str],
        batch: BatchId | None,
        partition_cols: list[str],
    ) -> bool:
        """Commit the version after ``base``. Return ``False`` if another writer did so first."""
        batches = base.batches | dict([batch] if batch else [])
        version = _Version(
            base.number + 1,
            schema.jsonValue(),
            data_dirs,
            batches,
            partition_cols,
            time.time(),
        )
        if not self._note(version.number).create_text(json.dumps(asdict(version))):
            return False
        self._seen = version
        if version.published_at - self._vacuumed_at > RETENTION.total_seconds():
            self.vacuum()
        return True
