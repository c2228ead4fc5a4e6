"""Exact deduplication by comparing chunk manifests: the ordered ids of a text's chunks.

Content-defined chunking gives duplicates and shared passages the same chunks. The only text that
is shuffled is each task's distinct chunks, once, to check for fingerprint collisions. Documents are
shuffled only as manifests (the ``recipe`` column). Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_union,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    get,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from bitsieve.llm.columns import let, collapse_whitespace
from bitsieve.plans.materialize import checkpoint
from bitsieve.plans.skew import join_salted

# Chunks whose fingerprints collide are broadcast up to this size, and shuffled beyond it.
_BROADCAST_BYTES = 16 * 2**20
_ROW_OVERHEAD_BYTES = 64


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_words: int = 256,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of each input row.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. Each duplicate group keeps exactly one row, the one with the smallest id (nulls last).
    Repeated rows count as duplicates of each other. ``text_sha256`` is the digest of the
    normalised text. Empty input returns no rows.

    The result is independent of ``chunk_words`` and of ``fingerprint`` collisions.
    """
    texts = docs.select(
        col(id_col).alias("id"), collapse_whitespace(text_col).alias("text")
    )
    chunks = texts.withColumn("text_sha256", sha2("text", 256)).select(
        "id",
        "text_sha256",
        posexplode_outer(content_defined_chunks(col("text"), chunk_words)).alias(
            "place", "chunk"
        ),
    )
    manifests = checkpoint(_build_chunk_manifests(_with_chunk_ids(chunks, fingerprint)))
    duplicate_groups = manifests.groupBy("recipe").agg(
        F.min("id").alias("keep_id"), F.sum("repeats").alias("group_size")
    )
    occurrence = explode(sequence(lit(1), "repeats"))
    is_canonical = col("id").eqNullSafe(col("keep_id")) & (col("repeat") == 1)
    return (
        join_salted(manifests, duplicate_groups, ["recipe"])
        .withColumn("repeat", occurrence)
        .withColumn("kept", is_canonical)
        .select(col("id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256")
    )


def content_defined_chunks(text: Column, chunk_words: int) -> Column:
    """Split ``text`` at spaces into chunks of ``chunk_words`` words on average.

    A space is a chunk boundary if its two adjacent words hash to a multiple of ``chunk_words``, so
    an edit changes only the chunks it touches. Joining the chunks with spaces restores the text.
    """

    def build_chunks(words: Column) -> Column:
        def is_boundary(pos: Column) -> Column:
            return F.hash(get(words, pos - 1), get(words, pos)) % chunk_words == 0

        def split_at(boundaries: Column) -> Column:
            return transform(
                F.slice(boundaries, 2, size(boundaries)),
                lambda end, i: concat_ws(
                    " ", F.slice(words, boundaries[i] + 1, end - boundaries[i])
                ),
            )

        split_points = F.filter(sequence(lit(1), size(words)), is_boundary)
        return let(
            array_union(array_prepend(split_points, 0), array(size(words))), split_at
        )

    return let(split(text, " "), build_chunks)


def _with_chunk_ids(
    chunks: DataFrame, fingerprint: Callable[[Column], Column]
) -> DataFrame:
    """Add ``fingerprint`` and ``variant``, which together uniquely identify a chunk's bytes.

    Distinct chunks with the same fingerprint are numbered from 0. Collisions are rare, so only
    nonzero variants need a lookup.
    """
    fingerprinted = chunks.withColumn("fingerprint", fingerprint(col("chunk")))
    chunks_by_fingerprint = fingerprinted.groupBy("fingerprint").agg(
        collect_set("chunk").alias("distinct")
    )
    collisions = checkpoint(
        chunks_by_fingerprint.where(size("distinct") > 1)
        .select(posexplode(sort_array("distinct")).alias("variant", "chunk"))
        .where("variant > 0")
    )
    estimated_bytes = (
        collisions.agg(F.sum(octet_length("chunk") + _ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )
    if estimated_bytes <= _BROADCAST_BYTES:
        joined = fingerprinted.join(broadcast(collisions), "chunk", "left")
    else:
        joined = join_salted(fingerprinted, collisions, ["chunk"], "left")
    return joined.fillna(0, ["variant"])


def _build_chunk_manifests(chunks: DataFrame) -> DataFrame:
    """Return each document's chunk manifest (``recipe``) and input row count (``repeats``)."""
    chunk_refs = collect_set(struct("place", "fingerprint", "variant"))
    return chunks.groupBy("id", "text_sha256").agg(
        sort_array(chunk_refs).alias("recipe"),
        count_if(col("place") == 0).alias("repeats"),
    )
