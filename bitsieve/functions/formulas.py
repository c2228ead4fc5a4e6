"""Bloom filter formulas for entries ``n``, bits ``m``, hashes ``k`` and false-positive rate ``p``.

The column functions take the names of their input columns, or aggregates such as ``sum(m)``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

LN2 = math.log(2)
LN2_SQUARED = LN2 * LN2
# Positions come from signed 32-bit hashes, and filter files store m as an int32.
MAX_BITS = 2**31 - 1


def validate_fp_rate(p: float) -> float:
    """Return ``p`` if it is a valid target false-positive rate, else raise ``ValueError``."""
    if not 0 < p < 1:
        raise ValueError(
            f"the target rate must lie strictly between 0 and 1, not {p!r}"
        )
    return p


def ideal_bits(n: str, p: float | str) -> Column:
    """Return the unrounded number of bits that ``n`` entries need for the rate ``p``."""
    return expr(_ideal_bits_sql(n, p))


def optimal_num_bits(n: str, p: float | str) -> Column:
    """Return ``ideal_bits`` rounded to the nearest integer: at least 1, or 0 if ``n`` is 0."""
    return expr(f"bigint(if({n} > 0, greatest(rint({_ideal_bits_sql(n, p)}), 1), 0))")


def optimal_num_hashes(m: str, n: str) -> Column:
    """Return the optimal hash count for ``n`` entries in ``m`` bits: at least 1, or 0 if ``n`` is 0."""
    return expr(f"int(if({n} > 0, greatest(rint({m} * ln(2) / {n}), 1), 0))")


def max_num_hashes(p: float) -> int:
    """Return an upper bound on ``optimal_num_hashes`` at the rate ``p``, for any number of entries."""
    return max(1, round(-math.log2(validate_fp_rate(p)) + LN2 / 2))


def expected_fp_rate(n: str, m: str, k: str) -> Column:
    """Return the theoretical false-positive rate for ``n`` distinct entries."""
    return expr(f"pow(1 - exp(-{k} * {n} / {m}), {k})")


def implied_rate(set_bits: str, m: str, k: str) -> Column:
    """Return the probability that ``k`` random positions are all set; 0 for a zero-bit filter."""
    return expr(f"pow({set_bits} / greatest({m}, 1), greatest({k}, 1))")


def estimate_cardinality_from_bits(set_bits: str, m: str, k: str) -> Column:
    """Estimate a filter's cardinality from ``set_bits``, capped at ``m - 0.5`` when saturated."""
    return expr(f"abs({m} / {k} * log1p(-least({set_bits}, {m} - 0.5D) / {m}))")


def _ideal_bits_sql(n: str, p: float | str) -> str:
    rate_sql = p if isinstance(p, str) else f"{validate_fp_rate(p)}D"
    return f"-{n} * ln({rate_sql}) / (ln(2) * ln(2))"
