"""Read and write deduplicated WARC archives, storing duplicate payloads as revisit records.

Only headers are shuffled to identify originals and resolve revisits. Tasks stream the files
through PyArrow filesystems: local or mounted paths, HDFS, S3, GCS and Azure. The format is
WARC 1.1, with one gzip member per record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    upper,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bitsieve.model import InvalidInput
from bitsieve.plans.materialize import checkpoint
from bitsieve.plans.skew import join_lookup, join_salted
from bitsieve.sources.files import StoragePath, ManagedDirectory, resolve_filesystem

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_LEVEL = 4
_BATCH_BYTES = 4 * 2**20

# The header fields that are read into columns.
_COLUMN_TO_WARC_HEADER = {
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys([*_COLUMN_TO_WARC_HEADER, "payload_digest"], pa.string())
    | {"payload_bytes": pa.int64(), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row, with generated headers, to the new or empty directory ``path``.

    Among rows with the same payload, the first by id (nulls last), then URL, is written as a
    response and the rest as revisits of it. Exact duplicate rows produce identical records. A null
    payload is written as empty, a null URL as ``about:blank``, and line breaks in URLs are
    percent-encoded. Empty input produces a directory with no records. ``_SUCCESS`` is written last.
    """
    output_dir = StoragePath(pages.sparkSession, path)
    if output_dir.names():
        raise FileExistsError(f"{path} is not empty")
    url = coalesce(url_col, lit(UNKNOWN_URL))
    captures = pages.select(
        struct(
            isnull(id_col).alias("unnamed"),
            col(id_col).alias("id"),
            regexp_replace(regexp_replace(url, "\r", "%0D"), "\n", "%0A").alias("url"),
        ).alias("page"),
        coalesce(col(payload_col).cast("binary"), lit(b"")).alias("payload"),
    ).withColumn("content_digest", sha2("payload", 256))

    # Deduplicate on SHA-256. The headers use SHA-1 by convention, but it allows collision attacks.
    originals = (
        captures.groupBy("content_digest")
        .agg(F.min("page").alias("original"), count("*").alias("captures"))
        .where("captures > 1")
        .drop("captures")
    )
    joined_df = join_lookup(captures, originals, ["content_digest"], "left")
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    _write_records(_build_record_headers(joined_df, warc_date), output_dir)


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """Read response and revisit records from a directory's ``.warc`` and ``.warc.gz`` files.

    Returns ``page_id`` (null in third-party archives), ``url``, ``record_type``, ``record_id``,
    ``refers_to_record``, ``payload_digest`` and ``payload_bytes``, plus ``payload`` if ``payloads``
    is set. A response's digest and length are computed from its payload; a revisit has only the
    digest declared in its header. A truncated or non-WARC file fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            for headers, block in _iter_records(uri):
                if headers.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_to_row(headers, block, payloads))
                    buffered_bytes += len(block) + 2**10
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    uris = files.select(col("_metadata.file_path").alias("uri"))
    declared_digest = upper(regexp_replace("stated_digest", "(?i)^sha-?1:", ""))
    records = uris.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(
        {
            "page_id": col("page_id").try_cast("long"),
            "payload_digest": coalesce("payload_digest", declared_digest),
        }
    )
    return records.drop("stated_digest", *([] if payloads else ["payload"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from ``read_archives`` to the payload columns of its original response.

    The original is matched on digest and referenced record id. A revisit with no reference uses the
    smallest record id with that digest. Adds ``refers_to``, the original's ``page_id``. Unmatched
    revisits are kept with nulls. If payloads are included, the result can be passed to
    ``write_archives`` to merge several crawls into one deduplicated set.
    """
    checkpointed_df = checkpoint(records)
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in checkpointed_df.columns
    ]
    responses = checkpointed_df.where("record_type = 'response'")
    revisits = checkpointed_df.where("record_type = 'revisit'").drop(*payload_cols)

    default_refs = responses.groupBy("payload_digest").agg(
        F.min("record_id").alias("refers_to_record")
    )
    revisits_without_ref = revisits.where("refers_to_record IS NULL").drop(
        "refers_to_record"
    )
    revisits_with_ref = revisits.where("refers_to_record IS NOT NULL").unionByName(
        join_salted(revisits_without_ref, default_refs, ["payload_digest"], "left")
    )
    join_keys = ["payload_digest", "refers_to_record"]
    originals = responses.selectExpr(
        "payload_digest",
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        *payload_cols,
    )
    resolved_df = join_salted(
        revisits_with_ref, originals.dropDuplicates(join_keys), join_keys, "left"
    )
    return responses.unionByName(resolved_df, allowMissingColumns=True)


def _build_record_headers(captures: DataFrame, warc_date: str) -> DataFrame:
    """Build ``(fields, http_head, revisit, payload)`` rows; ``fields`` omits digests and length."""
    page = col("page")
    original = when(col("original") != col("page"), col("original"))

    def build_record_id(capture: Column) -> Column:
        id_hash = md5(
            concat_ws(
                " ", lit(warc_date), "content_digest", capture["id"], capture["url"]
            )
        )
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return when(
            capture.isNotNull(),
            regexp_replace(id_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"),
        )

    headers = {
        "WARC-Type": when(original.isNull(), "response").otherwise("revisit"),
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["id"].cast("string"),
        "WARC-Profile": when(original.isNotNull(), REVISIT_PROFILE),
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": when(original.isNotNull(), warc_date),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
    return captures.select(
        concat_ws("\r\n", *header_lines).alias("fields"),
        format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
        .cast("binary")
        .alias("http_head"),
        original.isNotNull().alias("revisit"),
        "payload",
    )


def _write_records(records: DataFrame, output_dir: StoragePath) -> None:
    """Write one file per partition, staged and renamed on completion so retries are idempotent."""
    staging_dir = ManagedDirectory(output_dir, "_drafts")
    staging_dir.make_folder()
    output_uri = output_dir.uri()
    staging_name = staging_dir.name

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        members = (
            _encode_gzip_member(*(value.as_py() for value in row)) for row in rows
        )
        if first_member := next(members, None):
            (fs, root), task_context = resolve_filesystem(output_uri), TaskContext.get()
            staging_path = f"{root}/{staging_name}/{task_context.taskAttemptId()}"
            with fs.open_output_stream(
                staging_path, compression=None, buffer_size=2**20
            ) as file:
                file.write(first_member)
                file.writelines(members)
            fs.move(
                staging_path, f"{root}/part-{task_context.partitionId():06d}.warc.gz"
            )
        yield from ()

    try:
        records.mapInArrow(write_partition, "done boolean").write.format("noop").mode(
            "append"
        ).save()
    finally:
        staging_dir.remove()
    (output_dir / "_SUCCESS").write_text("")


def _encode_gzip_member(
    header_fields: str, http_header: bytes, is_revisit: bool, payload: bytes
) -> bytes:
    block = http_header if is_revisit else http_header + payload
    warc_header = (
        f"WARC/1.1\r\n{header_fields}\r\n"
        f"WARC-Payload-Digest: sha1:{_digest(payload)}\r\n"
        f"WARC-Block-Digest: sha1:{_digest(block)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(
        warc_header.encode() + block + b"\r\n\r\n", _GZIP_LEVEL, mtime=0
    )


def _iter_records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    fs, path = resolve_filesystem(uri)
    with io.BufferedReader(fs.open_input_stream(path), 2**20) as file:
        for version_line in filter(bytes.strip, file):
            if not version_line.startswith(b"WARC/"):
                raise InvalidInput(f"{uri} holds something other than WARC records")
            headers = {}
            while line := file.readline().rstrip(b"\r\n"):
                name, _, value = line.decode(errors="replace").partition(":")
                headers[name.lower()] = value.strip(" \t")
            length = headers.get("content-length", "")
            if not length.isdigit() or len(block := file.read(int(length))) < int(
                length
            ):
                raise InvalidInput(f"{uri} is cut short")
            yield headers, block


def _record_to_row(
    headers: dict[str, str], block: bytes, include_payload: bool
) -> dict:
    row = {column: headers.get(name) for column, name in _COLUMN_TO_WARC_HEADER.items()}
    if row["record_type"] == "response":
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else block
        row |= {"payload_digest": _digest(payload), "payload_bytes": len(payload)}
        row["payload"] = payload if include_payload else None
    return row


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()
