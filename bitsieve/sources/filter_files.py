"""Read and write raw filter files, such as ``filter1`` to ``filter10``, in portable binary format.

Spark has no writer for raw binary files, so tasks write them through PyArrow filesystems: local
or mounted paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import itertools
import struct
from collections.abc import Callable, Collection, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bitsieve.functions.bits import PAGE_BYTES, PAGE_WORDS, WORD_BYTES
from bitsieve.functions.murmur import MURMUR2
from bitsieve.model import GROUP_COL, InvalidInput, get_group_columns
from bitsieve.operators.blobs import (
    FILE_PREFIX,
    HEADER_FORMAT,
    validate_filter_blobs,
    file_names,
    filters_from_blobs,
)
from bitsieve.sources.files import StoragePath, ManagedDirectory, resolve_filesystem
from bitsieve.sources.folders import read_files
from bitsieve.sources.outputs import check_finished, set_finished

# A filter's word count, excluding trailing zero words. Each word is 16 hex digits.
_USED_WORDS_SQL = f"""
    max(CASE WHEN bitmap_count(bits) = 0 THEN 0
             ELSE page * {PAGE_WORDS} + ceil(length(trim(TRAILING '0' FROM hex(bits))) / 16)
        END) OVER (PARTITION BY {GROUP_COL})"""


def write_filter_files(
    filters: DataFrame,
    path: str,
    prefix: str = FILE_PREFIX,
    on_written: Callable[[str], None] = lambda name: None,
) -> None:
    """Write one filter file per bucket to the directory ``path``, overwriting existing ones.

    Each task attempt writes its own staging files, so a retry cannot corrupt a file. The staged
    files are then renamed, and ``on_written`` is called with each file name once it is in place.
    Other contents of the directory are left untouched.
    """
    if get_group_columns(filters) != [GROUP_COL]:
        raise ValueError(
            f"filter files need filters that are grouped by {GROUP_COL} alone"
        )
    output_dir = StoragePath(filters.sparkSession, path)
    staging_dir = ManagedDirectory(output_dir, "_drafts")
    staging_dir.make_folder()
    staging_uri = staging_dir.uri()

    def write_staged_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in batch.to_pylist())
        for bucket, bucket_pages in itertools.groupby(pages, itemgetter(GROUP_COL)):
            staged_name = f"{bucket}-{TaskContext.get().taskAttemptId()}"
            _write_blob(bucket_pages, f"{staging_uri}/{staged_name}")
            yield pa.record_batch(
                {"name": [f"{prefix}{bucket}"], "draft": [staged_name]}
            )

    sorted_pages = (
        filters.repartition(GROUP_COL)
        .withColumn("used_words", expr(_USED_WORDS_SQL))
        .sortWithinPartitions(GROUP_COL, "page")
    )
    try:
        set_finished(output_dir, False, prefix)
        staged_files = sorted_pages.mapInArrow(
            write_staged_files, "name string, draft string"
        )
        for name, staged_name in sorted(staged_files.collect()):
            (staging_dir / staged_name).move_to(output_dir / name)
            on_written(name)
        set_finished(output_dir, True, prefix)
    finally:
        staging_dir.remove()


def _write_blob(pages: Iterator[dict], uri: str) -> None:
    """Stream one filter's pages to a file, omitting trailing zero words."""
    fs, path = resolve_filesystem(uri)
    with fs.open_output_stream(path, compression=None, buffer_size=2**20) as file:
        for page in pages:
            if page["page"] == 0:
                file.write(
                    struct.pack(HEADER_FORMAT, page["m"], page["k"], page["used_words"])
                )
            remaining_bytes = (
                page["used_words"] * WORD_BYTES - page["page"] * PAGE_BYTES
            )
            file.write(page["bits"][: max(remaining_bytes, 0)])


def read_filter_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all files in a directory as ``(file_name, file_bytes)`` plus any partition columns."""
    return read_files(spark, path)


def load_filter_files(
    spark: SparkSession, path: str, scheme: str = MURMUR2, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Load a directory's ten bucket filters as a filter table, without reading its other files.

    Raises ``InvalidInput`` if a file is missing or invalid, or if a write did not complete.
    """
    directory = StoragePath(spark, path)
    expected_names = file_names(prefix)

    def require_all_files(found_names: Collection[str], reason: str) -> None:
        if missing := [name for name in expected_names if name not in found_names]:
            raise InvalidInput(f"{reason} filter files in {path}: {missing}")

    check_finished(directory, prefix)
    require_all_files(
        [name for name in expected_names if (directory / name).exists()], "missing"
    )
    raw_files = spark.read.format("binaryFile").load(
        [f"{directory}/{name}" for name in expected_names]
    )
    files = raw_files.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "content AS file_bytes"
    )
    validated = validate_filter_blobs(files, scheme, prefix)
    valid_files = validated.where("status = 'ok'").select("file_name")
    require_all_files([row.file_name for row in valid_files.collect()], "unsound")
    return filters_from_blobs(validated, [GROUP_COL])
