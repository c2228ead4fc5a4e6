"""Classify keys as new or returning by probing the merged filters of all earlier periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bitsieve.model import DEFAULT_FP_RATE
from bitsieve.operators.build import build_partial_filters
from bitsieve.operators.counting import count_by_group, one, sum_by
from bitsieve.operators.merge import cumulative_union
from bitsieve.operators.probe import might_contain
from bitsieve.operators.sizing import size_filters
from bitsieve.plans.materialize import checkpoint


def count_returning_users(
    visits_df: DataFrame,
    key_col: str,
    group_col: str,
    period_col: str,
    p: float = DEFAULT_FP_RATE,
) -> DataFrame:
    """Count distinct ``users``, ``maybe_returning`` and ``truly_returning`` per group and period.

    A returning key always passes the filter and sets no new bits, so only each key's first visit
    is hashed, added to its period's filter, and tested against the union of earlier periods.
    """
    visits_df = visits_df.select(key_col, group_col, period_col).dropna()
    first_visits_df = checkpoint(
        visits_df.groupBy(key_col, group_col).agg(F.min(period_col).alias(period_col))
    )
    shapes_df = size_filters(count_by_group(first_visits_df, [group_col]), p)
    period_filters_df = build_partial_filters(
        first_visits_df, shapes_df, period_col, key_col, [group_col]
    )
    prior_filters_df = cumulative_union(period_filters_df, period_col, inclusive=False)
    new_users_df = might_contain(first_visits_df, prior_filters_df, key_col).select(
        group_col, period_col, one("new"), expr("bigint(might_contain) AS mistaken")
    )
    users_df = visits_df.distinct().select(group_col, period_col, one("users"))
    return sum_by([group_col, period_col], users_df, new_users_df).select(
        group_col,
        period_col,
        "users",
        expr("users - new + mistaken AS maybe_returning"),
        expr("users - new AS truly_returning"),
    )
