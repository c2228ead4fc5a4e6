"""Estimate distinct and returning key counts from filters and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date
from pyspark.sql.types import TimestampType

from bitsieve.analyses import estimates
from bitsieve.analyses.lookups import REQUESTED_BUCKET_COL, VALID_LOOKUP_SQL
from bitsieve.analyses.returning import count_returning_users
from bitsieve.functions.utc import utc_date
from bitsieve.operators import sizing
from bitsieve.plans.materialize import scratch_path
from bitsieve.queries.inputs import read_valid_dump_rows, read_valid_ratings
from bitsieve.sources.filter_table import save_filters
from bitsieve.sources.tables import read_table


def estimate_distinct_from_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct requested ids using only the saved daily filters."""
    lookups = read_table(spark, data_dir, "title_lookups")
    dated_lookups = lookups.withColumn("arrival_date", utc_date("arrived_at"))
    daily_sketches = estimates.build_cardinality_sketches(
        dated_lookups, ["arrival_date"]
    )
    saved_sketches = save_filters(daily_sketches, scratch_path(spark, "daily-filters"))
    return estimates.estimate_running_cardinality(saved_sketches, "arrival_date")


def estimate_dump_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-bucket overlap between the loaded table and the latest dump."""
    return estimates.estimate_overlap(
        read_valid_ratings(spark, data_dir), read_valid_dump_rows(spark, data_dir)
    )


def size_from_distinct_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size filters for each bucket's requested ids by estimated distinct count and by row count."""
    lookups = read_table(spark, data_dir, "title_lookups").where(VALID_LOOKUP_SQL)
    return sizing.size_from_distinct_estimate(
        lookups, groups=[REQUESTED_BUCKET_COL]
    ).drop("scheme")


def returning_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate and exact returning-user counts per event type and day."""
    events = read_table(spark, data_dir, "events")
    is_tz_aware = isinstance(events.schema["ts"].dataType, TimestampType)
    dated_events = events.withColumn(
        "event_date", utc_date("ts") if is_tz_aware else to_date("ts")
    )
    return count_returning_users(dated_events, "user_id", "event_type", "event_date")
