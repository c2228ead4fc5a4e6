"""Screen a stream of lookups with saved filters and monitor the observed false-positive rate."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bitsieve.analyses.lookups import REQUESTED_BUCKET_COL, VALID_LOOKUP_SQL
from bitsieve.functions.utc import utc_hour
from bitsieve.model import GROUP_COL, KEY_COL
from bitsieve.operators.audit import with_fp_rate
from bitsieve.operators.counting import union_by_name, sum_by
from bitsieve.operators.probe import Sieve
from bitsieve.plans.materialize import scratch_path
from bitsieve.sources.filter_table import load_filters
from bitsieve.sources.versioned import BatchId, VersionedTable
from bitsieve.streaming.ledger import LookupLedger
from bitsieve.streaming.members import MemberShards
from bitsieve.streaming.schedule import StreamSchedule

_HOURLY_KEYS = ["hour_start", REQUESTED_BUCKET_COL]
_HOURLY_SCHEMA = (
    "hour_start timestamp, asked_bucket int, "
    "lookups bigint, negatives bigint, false_positives bigint, fp_rate double"
)


def route_lookups(lookups: DataFrame, sieve: Sieve) -> DataFrame:
    """Add ``route``: invalid, forward if the requested bucket's filter matches, else refuse."""
    route_sql = f"""
        CASE WHEN NOT ({VALID_LOOKUP_SQL}) THEN 'invalid'
             WHEN might_contain THEN 'forward'
             ELSE 'refuse'
        END"""
    probe_results = sieve.might_contain(
        lookups, asked={GROUP_COL: REQUESTED_BUCKET_COL}
    )
    return probe_results.withColumn("route", expr(route_sql)).drop("might_contain")


def count_true_positives(
    routed: DataFrame, members: DataFrame, *group_cols: str
) -> DataFrame:
    """Count the lookups whose id is in the requested bucket, per id, bucket and ``group_cols``.

    All other lookups are negatives. There are no false negatives, so only forwarded lookups are
    joined to the distinct ``(title_id, bucket)`` rows of ``members``. Pre-aggregation limits skew
    from hot keys, and the inner join lets Spark broadcast a small batch and just scan the members.
    """
    forwarded_counts = (
        routed.where("route = 'forward'")
        .groupBy(KEY_COL, REQUESTED_BUCKET_COL, *group_cols)
        .count()
    )
    return forwarded_counts.join(
        members.withColumnRenamed(GROUP_COL, REQUESTED_BUCKET_COL),
        [KEY_COL, REQUESTED_BUCKET_COL],
    )


def start_screening(
    lookups: DataFrame, filters_path: str, output_path: str, schedule: StreamSchedule
) -> StreamingQuery:
    """Deduplicate and route lookups, appending them to the ``LookupLedger`` at ``output_path``."""
    add_route = partial(
        route_lookups, sieve=Sieve(load_filters(lookups.sparkSession, filters_path))
    )
    ledger = LookupLedger(lookups, output_path)
    return schedule.for_each_batch(lookups, partial(ledger.record, add_route=add_route))


def hourly_errors_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the hourly lookup and false-positive table maintained by ``start_hourly_monitor``."""
    return VersionedTable(spark, path, _merge_hourly_counts)


def start_hourly_monitor(
    lookups: DataFrame,
    ratings: DataFrame,
    filters: DataFrame,
    ledger_path: str,
    hourly_path: str,
    schedule: StreamSchedule,
) -> StreamingQuery:
    """Maintain false-positive counts per bucket and UTC hour of ``asked_at`` in a versioned table.

    ``filters`` must contain all of ``ratings``. A late lookup updates its hour regardless of age.
    Each batch reads only the member shards it needs and writes only the affected hours.
    """
    sieve = Sieve(filters)
    buckets_with_filter = sieve.shapes().selectExpr(
        f"{GROUP_COL} AS {REQUESTED_BUCKET_COL}"
    )
    members = MemberShards(ratings, scratch_path(ratings.sparkSession, "members"))
    ledger = LookupLedger(lookups, ledger_path)
    hourly_table = hourly_errors_table(lookups.sparkSession, hourly_path)
    hourly_table.create(StructType.fromDDL(_HOURLY_SCHEMA))

    def upsert_hourly_counts(batch_df: DataFrame, batch: BatchId) -> None:
        recorded = ledger.record(batch_df, batch, partial(route_lookups, sieve=sieve))
        routed = recorded.withColumn("hour_start", utc_hour("asked_at"))
        raw_counts = routed.selectExpr(
            *_HOURLY_KEYS,
            "1L AS lookups",
            "1L AS negatives",
            "bigint(route = 'forward') AS false_positives",
        )
        candidate_members = members.rows.where(
            members.needed_by(routed.where("route = 'forward'"))
        )
        true_positive_deltas = count_true_positives(
            routed, candidate_members, "hour_start"
        ).selectExpr(*_HOURLY_KEYS, "-count AS negatives", "-count AS false_positives")
        hourly_counts = _merge_hourly_counts(
            union_by_name(raw_counts, true_positive_deltas)
        )
        hourly_table.upsert(
            hourly_counts.join(
                buckets_with_filter, REQUESTED_BUCKET_COL, "left_semi"
            ).select(hourly_counts.columns),
            batch,
        )

    return schedule.for_each_batch(
        lookups.where(VALID_LOOKUP_SQL).dropna(subset=["asked_at"]),
        upsert_hourly_counts,
    )


def _merge_hourly_counts(tallies: DataFrame) -> DataFrame:
    return with_fp_rate(sum_by(_HOURLY_KEYS, tallies.drop("fp_rate")))
