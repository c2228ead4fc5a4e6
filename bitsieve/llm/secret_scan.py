"""Detect credentials in text, using regex rules for known kinds and entropy for unknown ones.

The scan is a single column expression of built-in Spark functions, so it needs no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    get,
    instr,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from bitsieve.llm.columns import let, null_to_empty, running_sums

ENTROPY_KIND = "entropy"


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports each full match of the Java regex ``pattern`` as a secret.

    Matches are leftmost and do not overlap. Those whose ``group`` has fewer than ``least_length``
    characters are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and its entropy threshold.

    A run of ``alphabet`` characters is a secret if any sliding window of length ``window`` has an
    entropy of at least ``least_bits`` bits per character.
    """

    alphabet: str
    window: int
    least_bits: float


DEFAULT_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Hexadecimal and base64. Over 90% of random window-length strings meet these entropy thresholds.
DEFAULT_CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=24, least_bits=3.1),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, least_bits=4.0
    ),
)

# High-entropy false positives: UUIDs, placeholders, sequential characters, plain numbers, and
# identifiers or paths that are made of words.
DEFAULT_ALLOWLIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)01234567|abcdefgh",
    r"^[0-9]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[/_-]++[0-9]*+)++$",
)


def scan_secrets(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
    char_classes: Sequence[CharacterClass] = DEFAULT_CHARACTER_CLASSES,
    allowlist: Sequence[str] = DEFAULT_ALLOWLIST,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` in code points, with the end exclusive.

    Spans are ordered by start, then by kind as in ``rules``, and spans of different kinds may
    overlap. A run of a character class that contains a high-entropy window is reported in full,
    with the kind ``entropy``, unless it contains a match for an ``allowlist`` pattern. The
    allowlist never suppresses rule matches.

    Each row is scanned independently and without truncation. A null or empty text has no spans.
    """
    text = null_to_empty(text_col)
    span_arrays = [
        _find_rule_spans(text, rule, rank) for rank, rule in enumerate(rules)
    ]
    span_arrays += [
        _find_entropy_spans(text, char_class, allowlist, len(rules))
        for char_class in char_classes
    ]
    kinds = lit([rule.kind for rule in rules] + [ENTROPY_KIND])

    def label_span(span: Column) -> Column:
        bounds = (span[name].alias(name) for name in ("start", "end"))
        return struct(kinds[span["rank"]].alias("kind"), *bounds)

    sorted_spans = sort_array(concat(*span_arrays))
    return docs.withColumn(
        "secrets", transform(let(sorted_spans, _deduplicate_spans), label_span)
    )


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all full sliding windows.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over the counts ``c`` of its symbols.
    Each step updates only the counts and terms of the incoming and outgoing symbols.
    """
    window = char_class.window
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    term_deltas = lit([higher - lower for lower, higher in zip(terms, terms[1:])])

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]
        decrement = coalesce(get(term_deltas, get(counts, outgoing) - 1), lit(0.0))
        total = acc["total"] + term_deltas[counts[incoming]] - decrement
        updated_counts = transform(
            counts,
            lambda count, symbol: when(symbol == incoming, count + 1)
            .when(symbol == outgoing, count - 1)
            .otherwise(count),
        )
        min_total = least(acc["least"], when(step["full"], total))
        return when(incoming == outgoing, acc).otherwise(
            make_state(updated_counts, total, min_total)
        )

    def build_steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, i: struct(
                symbol.alias("enters"),
                get(symbols, i - window).alias("leaves"),
                (i >= window - 1).alias("full"),
            ),
        )

    symbols = transform(
        split(candidate, ""), lambda c: instr(lit(char_class.alphabet), c) - 1
    )
    initial_state = make_state(
        array_repeat(lit(0), len(char_class.alphabet)), lit(0.0), lit(terms[-1])
    )
    return (
        math.log2(window)
        - aggregate(let(symbols, build_steps), initial_state, slide_window)["least"]
        / window
    )


def _find_rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        match_text = match["text"]
        value = (
            regexp_extract(match_text, rule.pattern, rule.group)
            if rule.group
            else match_text
        )
        return length(value) >= rule.least_length

    valid_matches = F.filter(_find_matches(text, rule.pattern), meets_min_length)
    return transform(
        valid_matches, lambda match: _make_span(match["text"], match["end"], rank)
    )


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, allowlist: Sequence[str], rank: int
) -> Column:
    def is_likely_secret(candidate: Column) -> Column:
        is_secret = peak_entropy(candidate["text"], char_class) >= char_class.least_bits
        for pattern in allowlist:
            is_secret = ~candidate["text"].rlike(pattern) & is_secret
        return is_secret

    candidates = _find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    return transform(
        F.filter(candidates, is_likely_secret),
        lambda x: _make_span(x["text"], x["end"], rank),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match as ``(text, end)``; ``end`` is the cumulative gap and match length."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_sums(zip_with(gaps, matches, lambda a, b: length(a) + length(b)))
        return zip_with(
            matches,
            when(size(matches) > 0, ends).otherwise(array()),
            lambda match, end: struct(match.alias("text"), end.alias("end")),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _make_span(value: Column, end: Column, rank: int) -> Column:
    start = end - length(value)
    return struct(start.alias("start"), lit(rank).alias("rank"), end.alias("end"))


def _deduplicate_spans(ordered: Column) -> Column:
    return F.filter(ordered, lambda span, i: ~span.eqNullSafe(get(ordered, i - 1)))
