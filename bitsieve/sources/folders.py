"""Read every file in a directory tree, including those that Spark's built-in readers skip.

Spark returns no rows for empty files and ignores names starting with ``_`` or ``.``. Here tasks
list and read through PyArrow filesystems, so no file is missed and no listing is collected to the
driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, regexp_extract

from bitsieve.plans.materialize import checkpoint
from bitsieve.plans.skew import shuffle_partitions
from bitsieve.sources.files import StoragePath, resolve_filesystem

# Matches Hadoop checksum files and this library's status markers and staging files.
_METADATA_FILE_PATTERN = re.compile(
    r"/(\.[^/]*\.crc$|_STATUS(-[^/]*)?$|_drafts?-[0-9a-f]{32}(/|$))"
)
_BATCH_BYTES = 2**22


def read_files(spark: SparkSession, path: str, decompress: bool = False) -> DataFrame:
    """Read all files under ``path`` as ``(file_name, file_bytes)``. Unreadable files fail the job.

    Partition directories such as ``x=1`` add leading columns, each cast to long if all its values
    are integers.
    """
    directory = StoragePath(spark, path)
    uri = directory.uri()
    subdir = directory.first_folder()

    def list_entries(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(uri)
        entries = [entry.path for entry in fs.get_file_info(FileSelector(root))]
        yield pa.record_batch({"entry": pa.array(entries, pa.string())})

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, root), rows, buffered_bytes = resolve_filesystem(uri), [], 0
        entries = (
            entry or root for batch in batches for entry in batch["entry"].to_pylist()
        )
        for file in (file for entry in entries for file in _list_data_files(fs, entry)):
            with fs.open_input_stream(file, "detect" if decompress else None) as stream:
                rows.append(
                    {"path": file.removeprefix(f"{root}/"), "file_bytes": stream.read()}
                )
            buffered_bytes += len(file) + len(rows[-1]["file_bytes"])
            if buffered_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    entries = spark.range(1, numPartitions=1).selectExpr("'' AS entry")
    if subdir:
        entries = entries.mapInArrow(list_entries, "entry string")
        entries = entries.repartition(shuffle_partitions(spark), "entry")
    files = entries.mapInArrow(read_entries, "path string, file_bytes binary")

    partition_exprs = {}
    while subdir and "=" in subdir.name:
        name = subdir.name.partition("=")[0]
        partition_exprs[name] = regexp_extract(
            "path", f"(?:^|/){re.escape(name)}=([^/]*)/", 1
        )
        subdir = subdir.first_folder()
    if partition_exprs:
        files = checkpoint(files)
        numeric_flags = files.agg(
            *(bool_and(x.rlike("^(-?[0-9]{1,18})?$")) for x in partition_exprs.values())
        )
        for name, is_numeric in zip(list(partition_exprs), numeric_flags.first()):
            partition_exprs[name] = partition_exprs[name].try_cast(
                "long" if is_numeric else "string"
            )
    partition_cols = (expr.alias(name) for name, expr in partition_exprs.items())
    return files.select(
        *partition_cols,
        F.expr("substring_index(path, '/', -1) file_name"),
        "file_bytes",
    )


def _list_data_files(fs: FileSystem, path: str) -> list[str]:
    file_infos = [fs.get_file_info(path)]
    if not file_infos[0].is_file:
        file_infos = fs.get_file_info(FileSelector(path, recursive=True))
    return [
        info.path
        for info in file_infos
        if info.is_file and not _METADATA_FILE_PATTERN.search(info.path)
    ]
