"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    transform,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single space. Null becomes the empty string."""
    # Most runs are already a single space and need no replacement, so the pattern skips them.
    return regexp_replace(null_to_empty(text), r"\s(?:\s+|(?<! ))", " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), body)[0]


def running_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an array in log2(length) passes."""

    def scan(initial: Column) -> Column:
        passes = sequence(lit(0), log2(greatest(size(initial), lit(1))).cast("int"))
        offsets = transform(passes, lambda n: F.pow(2, n).cast("int"))
        return aggregate(offsets, initial, add_shifted)

    def add_shifted(sums: Column, offset: Column) -> Column:
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - offset), lit(0)))

    return let(values, scan)
