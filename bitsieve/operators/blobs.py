"""Serialize and deserialize filters in a portable binary format.

A blob is big-endian and signed: int32 ``m``, int32 ``k``, int32 ``L``, then ``L`` int64 words.
Trailing zero words are not written, and bytes after the ``L`` words are ignored. Neither the hash
scheme nor the bucket is stored: the bucket is the numeric suffix of the file name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    struct,
    substring,
    when,
)

from bitsieve.functions import bits
from bitsieve.functions.buckets import BUCKETS
from bitsieve.functions.murmur import MURMUR2, validate_scheme
from bitsieve.operators.packed import VALID_SHAPE_SQL, is_valid_filter, pages_from_bytes
from bitsieve.plans.materialize import evaluate_once

FILE_PREFIX = "filter"
HEADER_FORMAT = ">iii"
HEADER_BYTES = 12

_BODY_SQL = f"""
    CASE WHEN {VALID_SHAPE_SQL}
          AND used_words BETWEEN 0 AND ceil(m / 64)
          AND length(file_bytes) >= {HEADER_BYTES} + 8L * used_words
         THEN substring(file_bytes, {HEADER_BYTES + 1}, 8 * used_words)
    END"""


def file_names(prefix: str = FILE_PREFIX) -> list[str]:
    """Return the file names of the ten bucket filters."""
    return [f"{prefix}{bucket}" for bucket in BUCKETS]


def export_filter_blobs(packed: DataFrame) -> DataFrame:
    """Serialize valid packed filters, replacing ``words`` with ``used_words`` (L) and ``blob``."""
    used_words = expr(
        "array_max(transform(words, (word, i) -> if(word = 0, 0, i + 1)))"
    )
    header = (bits.int32_to_bytes(col(name)) for name in ("m", "k", "used_words"))
    body = bits.words_to_bytes(F.slice("words", 1, "used_words"))
    return (
        packed.where(is_valid_filter())
        .withColumn("used_words", coalesce(used_words, lit(0)))
        .withColumn("blob", concat(*header, body))
        .drop("words")
    )


def validate_filter_blobs(
    files: DataFrame, scheme: str = MURMUR2, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Validate each ``(file_name, file_bytes)`` row without decoding its words.

    ``status`` is ``stray`` if the name is not in ``file_names``, ``corrupt`` if the bytes do not
    encode a valid filter, and ``ok`` otherwise. ``bucket`` is null for ``stray`` files. Only ``ok``
    files have ``scheme``, ``m``, ``k`` and ``body`` (the bytes of the L words).
    """
    header = [
        bits.bytes_to_int32(substring("file_bytes", 1 + 4 * index, 4)).alias(name)
        for index, name in enumerate(("m", "k", "used_words"))
    ]
    last_word = bits.bytes_to_int64(
        substring("body", -bits.WORD_BYTES, bits.WORD_BYTES)
    )
    has_valid_padding = expr("used_words < ceil(m / 64)") | bits.has_zero_padding(
        last_word
    )
    status = (
        when(~col("file_name").isin(file_names(prefix)), "stray")
        .when(isnotnull("body") & has_valid_padding, "ok")
        .otherwise("corrupt")
    )
    bucket_sql = f"try_cast(substring(file_name, {len(prefix) + 1}) AS int)"
    return (
        files.withColumn("header", evaluate_once(struct(header)))
        .select("*", "header.*")
        .withColumn("body", expr(_BODY_SQL))
        .withColumn("status", status)
        .selectExpr(
            *(f"`{name}`" for name in files.columns),
            "status",
            f"if(status = 'stray', NULL, {bucket_sql}) AS bucket",
            f"if(status = 'ok', '{validate_scheme(scheme)}', NULL) AS scheme",
            "if(status = 'ok', bigint(m), NULL) AS m",
            "if(status = 'ok', k, NULL) AS k",
            "if(status = 'ok', body, NULL) AS body",
        )
    )


def import_filter_blobs(
    files: DataFrame, scheme: str = MURMUR2, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Decode files into packed filters, each with its ``status`` from ``validate_filter_blobs``."""
    return with_decoded_words(validate_filter_blobs(files, scheme, prefix))


def with_decoded_words(validated_df: DataFrame) -> DataFrame:
    """Replace the raw bytes in the output of ``validate_filter_blobs`` with decoded ``words``."""
    words = bits.bytes_to_words(
        expr(f"rpad(body, int({bits.FILTER_BYTES_SQL}), X'00')")
    )
    return validated_df.withColumn("words", words).drop("body", "file_bytes")


def filters_from_blobs(validated_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Build a filter table by slicing ``ok`` blobs from ``validate_filter_blobs`` into pages."""
    return pages_from_bytes(validated_df.where("status = 'ok'"), groups, col("body"))
