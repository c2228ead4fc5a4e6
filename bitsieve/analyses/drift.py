"""Measure filter drift: staleness against newer data, saturation and future capacity needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lag, lit, unix_date

from bitsieve.functions.buckets import (
    bucket_to_bitmask,
    all_buckets_array,
    bitmask_to_buckets,
    bitmask_contains,
)
from bitsieve.functions.formulas import ideal_bits, implied_rate
from bitsieve.functions.utc import utc_date
from bitsieve.model import DEFAULT_FP_RATE, GROUP_COL, KEY_COL
from bitsieve.operators.build import build_filters, filters_for
from bitsieve.operators.contents import count_set_bits
from bitsieve.operators.counting import (
    all_buckets,
    count_by_group,
    union_by_name,
    sum_by,
)
from bitsieve.operators.merge import cumulative_union
from bitsieve.operators.probe import might_contain
from bitsieve.operators.ratings import collect_bucket_flags
from bitsieve.operators.sizing import size_filters
from bitsieve.operators.updates import rate_updates
from bitsieve.plans.materialize import localize_or_checkpoint


def check_stale_filters(
    old_df: DataFrame, new_df: DataFrame, p: float = DEFAULT_FP_RATE
) -> DataFrame:
    """Probe each bucket's filter of old rows with its new rows, and count the misses by cause.

    A row is missed if its id is new or has moved from another bucket; ``missed_known`` would be an
    actual false negative. ``lucky`` counts false positives: accepted rows whose id was never added.
    """
    probed_df = might_contain(
        count_by_group(new_df, [KEY_COL, GROUP_COL]), filters_for(old_df, p)
    )
    causes_df = (
        probed_df.join(collect_bucket_flags(old_df), KEY_COL, "left")
        .withColumn("known", bitmask_contains("flags", GROUP_COL))
        .selectExpr(
            GROUP_COL,
            "n AS line_count",
            "if(NOT might_contain AND flags IS NULL, n, 0) AS missed_new",
            "if(NOT might_contain AND flags IS NOT NULL AND NOT known, n, 0) AS missed_moved",
            "if(NOT might_contain AND known, n, 0) AS missed_known",
            "if(might_contain AND NOT known, n, 0) AS lucky",
        )
    )
    return sum_by([GROUP_COL], causes_df, all_buckets(old_df.sparkSession))


def compute_membership_delta(
    old_df: DataFrame, new_df: DataFrame, p: float = DEFAULT_FP_RATE
) -> DataFrame:
    """Return each ``(title_id, bucket)`` that was ``added`` or ``removed`` between two snapshots.

    ``proved_by_filter`` is true if the other snapshot's filter alone would detect the change.
    """
    combined_df = union_by_name(
        old_df.selectExpr(KEY_COL, GROUP_COL, "false AS is_new"),
        new_df.selectExpr(KEY_COL, GROUP_COL, "true AS is_new"),
    )
    changes_df = (
        combined_df.withColumn("flag", bucket_to_bitmask(GROUP_COL))
        .groupBy(KEY_COL)
        .agg(
            expr("bit_or(if(is_new, 0, flag)) AS was"),
            expr("bit_or(if(is_new, flag, 0)) AS now"),
        )
        .where("was != now")
        .withColumn(GROUP_COL, explode(bitmask_to_buckets("was ^ now")))
        .withColumn("removed", bitmask_contains("was", GROUP_COL))
    )
    filters_df = filters_for(combined_df, p, groups=["is_new", GROUP_COL])
    return might_contain(
        changes_df, filters_df, asked={"is_new": "removed"}
    ).selectExpr(
        KEY_COL,
        GROUP_COL,
        "if(removed, 'removed', 'added') AS delta",
        "was != 0 AND now != 0 AS id_on_both_sides",
        "NOT might_contain AS proved_by_filter",
    )


def compute_daily_saturation(
    ratings_df: DataFrame,
    updates_df: DataFrame,
    p: float = DEFAULT_FP_RATE,
    tolerance: float = 2.0,
) -> DataFrame:
    """Compute each bucket filter's saturation as daily rating updates are added without resizing.

    ``rebuild_due`` flags the days when the implied false-positive rate exceeds ``tolerance * p``.
    """
    group_cols = [GROUP_COL, "arrival_date"]
    dated_updates_df = updates_df.withColumn("arrival_date", utc_date("arrived_at"))
    shapes_df = localize_or_checkpoint(size_filters(count_by_group(ratings_df), p))
    bucket_dates_df = (
        dated_updates_df.select("arrival_date")
        .distinct()
        .withColumn(GROUP_COL, explode(all_buckets_array()))
    )
    daily_filters_df = build_filters(
        rate_updates(dated_updates_df),
        bucket_dates_df.join(shapes_df, GROUP_COL),
        groups=group_cols,
    )
    # The baseline filters have a null date, so they sort before all daily filters.
    cumulative_filters_df = cumulative_union(
        union_by_name(daily_filters_df, build_filters(ratings_df, shapes_df)),
        "arrival_date",
    )

    set_bits = col("set_bits")
    prev_set_bits = lag(set_bits).over(
        Window.partitionBy(GROUP_COL).orderBy("arrival_date")
    )
    fp_rate = implied_rate("set_bits", "m", "k")
    return (
        count_set_bits(cumulative_filters_df)
        .withColumns({"new_bits": set_bits - prev_set_bits, "implied_rate": fp_rate})
        .select(*group_cols, "new_bits", "set_bits", "implied_rate")
        .where("arrival_date IS NOT NULL")
        .withColumn("rebuild_due", col("implied_rate") > tolerance * p)
    )


def forecast_capacity(
    ratings_df: DataFrame,
    updates_df: DataFrame,
    days_ahead: int = 30,
    p: float = DEFAULT_FP_RATE,
) -> DataFrame:
    """Forecast each bucket's filter size from a linear fit of its cumulative distinct ids by day.

    An id first seen on day ``d`` counts on every day from then on, so it adds ``num_days - d`` to
    the sum of the series and ``d * (num_days - d) / 2`` to its co-moment with the day number.
    """
    epoch_day = unix_date(utc_date("arrived_at"))
    first_day, last_day = (
        bound or 0
        for bound in updates_df.agg(F.min(epoch_day), F.max(epoch_day)).first()
    )
    num_days = last_day - first_day + 1
    sum_sq_deviations = num_days * (num_days**2 - 1) / 12
    days_from_midpoint = (num_days - 1) / 2 + days_ahead

    occurrences_df = union_by_name(
        ratings_df.selectExpr(KEY_COL, GROUP_COL, "0L AS day"),
        rate_updates(updates_df).select(
            KEY_COL, GROUP_COL, (epoch_day - first_day).alias("day")
        ),
    )
    slope = col("co_moment") / sum_sq_deviations if sum_sq_deviations else lit(0.0)
    return (
        occurrences_df.groupBy(KEY_COL, GROUP_COL)
        .agg(F.min("day").alias("day"))
        .groupBy(GROUP_COL)
        .agg(
            expr("count(*) AS current_ids"),
            expr(f"sum({num_days} - day) / {num_days} AS mean"),
            expr(f"sum(day * ({num_days} - day) / 2) AS co_moment"),
        )
        .withColumn("ids_per_day", slope)
        .withColumn(
            "forecast_ids",
            greatest(col("mean") + slope * days_from_midpoint, "current_ids"),
        )
        .withColumn("forecast_bits", ideal_bits("forecast_ids", p))
        .drop("mean", "co_moment")
    )
