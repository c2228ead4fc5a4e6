"""Synthetic texts and DataFrame helpers shared by the corpus tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


def random_text(num_words: int, seed: int = 0, alphabet: str = "aeinorst") -> str:
    """Generate space-separated random words from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


LONG_TEXT = random_text(80_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    " one  two\nthree ",
    " one two three ",
    "one\xa0two three\x85\x1c",
    "Ünï ǅ İ ß 漢字 😀 𐐀 é \x00 ▁ a▁ ▁b",
    "12345 !?",
    "la " * 3000,
    LONG_TEXT,
    LONG_TEXT + " end",
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "id size key row point steps shard slot curve_index position count before group weight target "
    "copies chunk recipe fingerprint variant kept keep_id root anchor cell label score lang_pred "
    "rejected secrets words ids decoded address payload page original rank _salt _digest _stretch"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: lit("clash")
            for name in _INTERNAL_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_text_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with conflicting columns added."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID and null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (4, "other"),
        (None, "one"),
        (None, "nameless"),
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
