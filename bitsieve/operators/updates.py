"""Process a change feed: ``(update_id, title_id, op, rating, changed_at, ...)``.

An update is valid if it has a title id and either withdraws the title or rates it within the
bucket range. Updates may be duplicated or arrive out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull

from bitsieve.functions.buckets import is_in_bucket_range
from bitsieve.model import GROUP_COL, KEY_COL
from bitsieve.operators.counting import union_by_name, sum_by
from bitsieve.operators.ratings import select_valid_ratings
from bitsieve.plans.skew import join_salted


def is_valid_update() -> Column:
    """Return a predicate that is true for valid updates and never null."""
    is_valid_rating = expr("op = 'rate'") & is_in_bucket_range("rating")
    return (
        isnotnull(KEY_COL) & (is_valid_rating | expr("op = 'withdraw'"))
    ).eqNullSafe(True)


def rate_updates(updates: DataFrame) -> DataFrame:
    """Return the valid ``rate`` updates with a ``bucket`` column added."""
    return select_valid_ratings(updates.where("op = 'rate'"))


def latest_updates(updates: DataFrame, *kept: str) -> DataFrame:
    """Return each title's latest valid update by ``changed_at``, then by greatest ``update_id``.

    ``kept`` names additional columns to retain, which must depend only on the title.
    """
    latest = expr("max(struct(changed_at, update_id, op, rating)) AS latest")
    return (
        updates.where(is_valid_update())
        .groupBy(KEY_COL, *kept)
        .agg(latest)
        .select(KEY_COL, "latest.*", *kept)
    )


def apply_updates(ratings: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Replace all rows of each updated title with its new rating, or delete them if withdrawn."""
    unchanged_df = join_salted(
        ratings, latest_df.select(KEY_COL), [KEY_COL], "left_anti"
    )
    return union_by_name(
        unchanged_df, rate_updates(latest_df).select(KEY_COL, "rating", GROUP_COL)
    )


def compute_membership_changes(ratings: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return ``before`` and ``after`` row counts per updated title and bucket where they differ."""
    before_df = ratings.groupBy(KEY_COL, GROUP_COL).agg(expr("count(*) AS before"))
    after_df = rate_updates(latest_df).select(KEY_COL, GROUP_COL, expr("1L AS after"))
    affected_df = before_df.join(latest_df, KEY_COL, "left_semi")
    return sum_by([KEY_COL, GROUP_COL], affected_df, after_df).where("before != after")
