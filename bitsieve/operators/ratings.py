"""Parse and validate raw lines and typed ratings, and assign ids to rating buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    count_if,
    expr,
    format_string,
    isnotnull,
    raise_error,
    regexp_extract,
    spark_partition_id,
    when,
)

from bitsieve.functions.buckets import (
    BUCKETS,
    bucket_to_bitmask,
    rating_to_bucket,
    bitmask_to_buckets,
    is_in_bucket_range,
)
from bitsieve.model import GROUP_COL, KEY_COL
from bitsieve.plans.materialize import evaluate_once

ON_INVALID_MODES = ("error", "drop", "keep")

# Captures the second tab-separated field if it is a decimal number, optionally padded with spaces.
_RATING_FIELD_PATTERN = r"^[^\t]*+\t *+([+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+) *+(?:\t|\z)"
_DECIMAL_RATING_SQL = "try_cast(number AS decimal(38, 18))"
# A double rounds correctly around ties for up to 15 digits, and is cheaper than a decimal.
# The range check also keeps exponents such as 1e-999999999 out of the decimal arithmetic.
_ROUNDED_RATING_SQL = f"""
    CASE WHEN NOT rough BETWEEN 0.25D AND 16D THEN NULL
         WHEN length(number) <= 15 THEN int(rough + 0.5D)
         ELSE int(round({_DECIMAL_RATING_SQL}))
    END"""
_IN_RANGE_SQL = f"rounded BETWEEN {BUCKETS[0]} AND {BUCKETS[-1]}"
_LINE_VERDICT_SQL = rf"""
    CASE WHEN {_IN_RANGE_SQL} THEN 'ok'
         WHEN NOT contains(line_text, '\t') THEN 'short_line'
         WHEN number = '' THEN 'not_number'
         ELSE 'out_of_range'
    END"""
_LINE_COUNT_CONDITIONS = {
    "line_count": "true",
    "valid_lines": "verdict = 'ok'",
    "short_lines": "verdict = 'short_line'",
    "not_numbers": "verdict = 'not_number'",
    "out_of_range": "verdict = 'out_of_range'",
}
_INVALID_REASON_SQL = f"""
    CASE WHEN {KEY_COL} IS NULL THEN 'no_id'
         WHEN rating IS NULL THEN 'no_rating'
         ELSE 'out_of_range'
    END"""


def parse_ratings(lines: DataFrame, on_invalid: str = "error") -> DataFrame:
    """Parse each ``line_text`` into ``title_id`` and ``rating``; add ``bucket`` and ``verdict``.

    Fields are tab-separated and unquoted; those after the second are ignored. The id is kept
    verbatim. The verdict is short_line, not_number, out_of_range or ok. Only ok lines have a rating
    and a bucket. ``on_invalid`` controls whether other lines fail the job, are dropped or are kept.
    """
    parsed_df = (
        lines.withColumn(
            "number",
            evaluate_once(regexp_extract("line_text", _RATING_FIELD_PATTERN, 1)),
        )
        .withColumn("rough", evaluate_once(expr("double(nullif(number, ''))")))
        .withColumn("rounded", expr(_ROUNDED_RATING_SQL))
        .selectExpr(
            "* EXCEPT (number, rough, rounded)",
            rf"if(contains(line_text, '\t'), substring_index(line_text, '\t', 1), NULL) AS {KEY_COL}",
            f"if({_IN_RANGE_SQL}, {_DECIMAL_RATING_SQL}, NULL) AS rating",
            f"if({_IN_RANGE_SQL}, rounded, NULL) AS {GROUP_COL}",
            f"{_LINE_VERDICT_SQL} AS verdict",
        )
    )
    return _handle_invalid(
        parsed_df, on_invalid, expr(f"{GROUP_COL} IS NOT NULL"), "line_text"
    )


def bucket_ratings(
    ratings: DataFrame, on_invalid: str = "error", buckets: range = BUCKETS
) -> DataFrame:
    """Add ``bucket`` and ``verdict`` (no_id, no_rating, out_of_range or ok) to typed ratings.

    Only ok rows have a bucket. Other rows fail the job, are dropped or kept, per ``on_invalid``.
    """
    is_valid = isnotnull(KEY_COL) & is_in_bucket_range("rating", buckets)
    bucketed_df = ratings.withColumns(
        {
            GROUP_COL: when(is_valid, rating_to_bucket("rating")),
            "verdict": coalesce(when(is_valid, "ok"), expr(_INVALID_REASON_SQL)),
        }
    )
    return _handle_invalid(
        bucketed_df, on_invalid, is_valid, f"to_json(struct({KEY_COL}, rating))"
    )


def select_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the valid typed ratings with a ``bucket`` column added."""
    valid_df = ratings.where(isnotnull(KEY_COL)).where(is_in_bucket_range("rating"))
    return valid_df.withColumn(GROUP_COL, rating_to_bucket("rating"))


def validate_rating_files(lines: DataFrame) -> DataFrame:
    """Report line counts by verdict and the first invalid line for each ``file_name``.

    ``passes`` indicates whether a strict job would succeed. ``passes_with_header`` indicates the
    same for a job that skips each file's first line.
    """
    parsed_df = parse_ratings(lines, "keep")
    return file_verdicts(
        parsed_df.groupBy("file_name").agg(*verdict_aggregates("line_no"))
    )


def verdict_aggregates(position_sql: str) -> list[Column]:
    """Return aggregates for line counts by verdict and the position of the first invalid line."""
    counts = (
        count_if(expr(condition)).alias(name)
        for name, condition in _LINE_COUNT_CONDITIONS.items()
    )
    return [
        *counts,
        expr(f"min(if(verdict = 'ok', NULL, {position_sql})) AS first_bad_line"),
    ]


def file_verdicts(partial_stats: DataFrame) -> DataFrame:
    """Merge partial ``verdict_aggregates`` results into the ``validate_rating_files`` report."""
    invalid_header_sql = "if(first_bad_line <= 1, 1, 0)"
    return partial_stats.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in _LINE_COUNT_CONDITIONS),
        expr("min(first_bad_line) AS first_bad_line"),
        expr("bool_and(line_count = valid_lines) AS passes"),
        expr(
            f"bool_and(line_count = valid_lines + {invalid_header_sql}) AS passes_with_header"
        ),
    )


def collect_bucket_flags(df: DataFrame) -> DataFrame:
    """Return one row per distinct id, with its buckets encoded in the ``flags`` bitmask."""
    return df.groupBy(KEY_COL).agg(bit_or(bucket_to_bitmask(GROUP_COL)).alias("flags"))


def collect_bucket_lists(df: DataFrame) -> DataFrame:
    """Return one row per distinct id, with its ``buckets`` as an ascending array."""
    return collect_bucket_flags(df).select(
        KEY_COL, bitmask_to_buckets("flags").alias("buckets")
    )


def _handle_invalid(
    df: DataFrame, on_invalid: str, is_valid: Column, record_sql: str
) -> DataFrame:
    if on_invalid not in ON_INVALID_MODES:
        raise ValueError(
            f"on_invalid must be one of {ON_INVALID_MODES}, not {on_invalid!r}"
        )
    if on_invalid == "keep":
        return df
    if on_invalid == "drop":
        return df.where(is_valid)
    # The partition id makes the check non-deterministic, which blocks predicate pushdown past it.
    error_args = spark_partition_id(), "verdict", expr(record_sql)
    error_message = format_string(
        "invalid rating in partition %d (%s): %s", *error_args
    )
    return df.where(when(is_valid, True).otherwise(raise_error(error_message)))
