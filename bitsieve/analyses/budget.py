"""Allocate a fixed bit budget across filters to minimise false positives on observed traffic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from bitsieve.functions.formulas import LN2_SQUARED
from bitsieve.model import GROUP_COL, KEY_COL
from bitsieve.operators.counting import one, sum_by


def share_bits(
    demand_df: DataFrame, budgets: Sequence[int], least_per_entry: float = 1.0
) -> DataFrame:
    """Allocate each budget across filters, adding ``budget``, ``bits`` and ``target_rate``.

    ``demand_df`` is a small table of each filter's ``n`` and ``misses`` (non-member lookups).
    Budgets are in bits per 100 entries. The allocation minimises the sum of
    ``misses * target_rate``, subject to a minimum of ``least_per_entry`` bits per entry. It uses
    water-filling: surplus bits go to the filters with the highest marginal gain until their gains
    are equal. If there are no misses, every entry gets the same number of bits.
    """
    if min(budgets) < 100 * least_per_entry:
        raise ValueError(f"every budget must cover {least_per_entry} bits per entry")
    n, log_gain = col("n"), col("log_gain")
    budget_window = Window.partitionBy("budget")
    gain_window = budget_window.orderBy(desc_nulls_last("log_gain"))
    surplus_per_entry = col("budget") / 100 - least_per_entry
    surplus_bits = surplus_per_entry * F.sum(n).over(budget_window)
    # Equalised gain if only the filters ranked up to this row shared the surplus. The maximum
    # over all rows is the water-filling level.
    candidate_level = (
        F.sum(n * log_gain).over(gain_window) - LN2_SQUARED * surplus_bits
    ) / F.sum(n).over(gain_window)
    water_level = F.max("level").over(budget_window)
    extra_per_entry = when(isnull(water_level), surplus_per_entry).otherwise(
        greatest((log_gain - water_level) / LN2_SQUARED, lit(0.0))
    )
    return (
        demand_df.withColumn("budget", explode(lit(list(budgets))))
        .withColumn("log_gain", expr("ln(misses / n)"))
        .withColumn("level", when(isnotnull(log_gain), candidate_level))
        .withColumn("bits", n * (least_per_entry + extra_per_entry))
        .withColumn("target_rate", exp(-LN2_SQUARED * col("bits") / n))
        .select("budget", *demand_df.columns, "bits", "target_rate")
    )


def compute_bucket_demand(ratings_df: DataFrame, lookups_df: DataFrame) -> DataFrame:
    """Count the rows (``n``) and non-member lookups (``misses``) of each non-empty bucket."""
    distinct_lookups_df = (
        lookups_df.select("lookup_id", KEY_COL, expr("asked_bucket AS bucket"))
        .dropna()
        .distinct()
    )
    id_counts_df = sum_by(
        [KEY_COL, GROUP_COL],
        ratings_df.select(KEY_COL, GROUP_COL, one("n")),
        distinct_lookups_df.select(KEY_COL, GROUP_COL, one("lookups")),
    )
    misses_df = id_counts_df.selectExpr(
        GROUP_COL, "n", "if(n = 0, lookups, 0) AS misses"
    )
    return sum_by([GROUP_COL], misses_df).where("n > 0")
