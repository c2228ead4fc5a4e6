"""Safety checks against overwriting unrelated files or reading incomplete job output."""

from __future__ import annotations

import itertools
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from bitsieve.model import InvalidInput
from bitsieve.sources.files import StoragePath

_STATUS_FILE = "_STATUS"
_FINISHED = "finished\n"
_UNFINISHED = "unfinished\n"
# Name prefixes of the entries in a Spark or Hadoop output directory.
_OUTPUT_PREFIXES = ("part-", "_", ".")


def check_paths_disjoint(spark: SparkSession, *paths: str | None) -> None:
    """Reject equal or nested paths, since overwriting one would corrupt the other.

    A path may be a glob pattern, such as ``home/*.tsv``, which covers every path it matches.
    """
    qualified_paths = [
        str(StoragePath(spark, path)).rstrip("/") for path in paths if path is not None
    ]
    for outer, inner in itertools.permutations(qualified_paths, 2):
        patterns, names = outer.split("/"), inner.split("/")
        matches = (
            name == pattern or fnmatchcase(name, pattern)
            for name, pattern in zip(names, patterns)
        )
        if len(names) >= len(patterns) and all(matches):
            raise ValueError(f"{inner} must not be or lie within {outer}")


def overwrite_output(
    df: DataFrame, path: str, file_format: str = "parquet", **options
) -> None:
    """Overwrite previous job output with ``df``. Raise if ``path`` contains anything else."""
    for name in StoragePath(df.sparkSession, path).names():
        if not name.startswith(_OUTPUT_PREFIXES):
            raise FileExistsError(
                f"will not replace {path}, since {name} is not a job's output"
            )
    df.write.save(path, file_format, "overwrite", **options)


def set_finished(
    directory: StoragePath, finished: bool, prefix: str | None = None
) -> None:
    """Write the status marker for a directory, or only for its files with the given ``prefix``.

    ``overwrite_output`` clears the marker.
    """
    _status_path(directory, prefix).write_text(_FINISHED if finished else _UNFINISHED)


def check_finished(directory: StoragePath, prefix: str | None = None) -> None:
    """Refuse a folder that is missing or empty, or that was left stale or half-written."""
    status_path = _status_path(directory, prefix)
    status = status_path.read_text() if status_path.exists() else _FINISHED
    in_progress = prefix is None and (directory / "_temporary").exists()
    if directory.is_empty() or in_progress or status != _FINISHED:
        raise InvalidInput(f"{directory} is missing, stale or half-written")


def _status_path(directory: StoragePath, prefix: str | None) -> StoragePath:
    return directory / (_STATUS_FILE if prefix is None else f"{_STATUS_FILE}-{prefix}")
