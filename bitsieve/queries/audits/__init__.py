"""Measure false positives on the loaded ratings and on other keys and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from bitsieve.analyses import row_audits, set_audits
from bitsieve.functions.murmur import MURMUR2
from bitsieve.jobs.staged_audit import DEFAULT_FILE_FP_RATE
from bitsieve.operators import audit, probe
from bitsieve.operators.counting import all_buckets, count_by_group
from bitsieve.operators.ratings import collect_bucket_lists
from bitsieve.plans.materialize import checkpoint, scratch_path
from bitsieve.queries.inputs import (
    build_default_bucket_filters,
    read_valid_dump_rows,
    read_valid_ratings,
)
from bitsieve.sources import counts_tsv
from bitsieve.sources.tables import read_table


def probe_other_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each rating row with every other bucket whose filter accepts its id."""
    return probe.probe_other_groups(
        read_valid_ratings(spark, data_dir),
        build_default_bucket_filters(spark, data_dir),
    )


def false_positive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows from other buckets that each bucket's filter accepts."""
    return audit.false_positive_counts(
        read_valid_ratings(spark, data_dir),
        build_default_bucket_filters(spark, data_dir),
    )


def false_positive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of rows from other buckets that each bucket's filter accepts."""
    return audit.false_positive_rates(
        read_valid_ratings(spark, data_dir),
        build_default_bucket_filters(spark, data_dir),
    )


def write_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten-line false-positive rate report for the loaded ratings and read it back."""
    valid_ratings = read_valid_ratings(spark, data_dir)
    path = scratch_path(spark, "report")
    result = audit.audit(
        valid_ratings, counts=count_by_group(valid_ratings, domain=all_buckets(spark))
    )
    counts_tsv.write_rate_report(result, path)
    return counts_tsv.read_rate_report(spark, path)


def false_positive_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down false positives by the row's bucket and the filter's bucket."""
    return row_audits.false_positive_matrix(read_valid_ratings(spark, data_dir))


def audit_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dump under every valid setting to compare memory use against error rate."""
    settings = read_table(spark, data_dir, "filter_settings")
    return row_audits.sweep_settings(
        read_valid_dump_rows(spark, data_dir), settings
    ).drop("negatives")


def audit_fine_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit with one filter for each tenth of a rating point."""
    rows = read_valid_ratings(spark, data_dir).withColumn(
        "tenths", expr("int(round(rating, 1) * 10)")
    )
    return audit.audit(rows, group="tenths")


def audit_names_by_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit 40% murmur2 filters of title names by kind. A name may occur in several kinds."""
    catalog = read_table(spark, data_dir, "title_catalog")
    result = row_audits.audit_with_real_members(
        catalog, "title_name", "kind", DEFAULT_FILE_FP_RATE, MURMUR2
    )
    return result.select(
        "kind", "n", "m", "k", "negatives", "false_positives", "real_members", "fp_rate"
    )


def audit_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit with full document texts as keys, grouped by language."""
    return row_audits.audit_long_keys(
        read_table(spark, data_dir, "documents"), "text", "lang"
    )


def split_large_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit with each bucket's filter split into sixteen slices."""
    return row_audits.audit_slices(read_valid_ratings(spark, data_dir), slices=16)


def sampled_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each filter's false-positive rate from a 10% random sample of the rows."""
    return row_audits.audit_sample(read_valid_ratings(spark, data_dir), fraction=0.1)


def audit_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dump on distinct ids, so duplicate lines do not affect the result."""
    keys = checkpoint(collect_bucket_lists(read_valid_dump_rows(spark, data_dir)))
    return set_audits.audit_sets(keys).withColumnRenamed("n", "members")


def audit_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit overlapping groups, inserting each title into the filter of each of its genres."""
    return set_audits.audit_sets(
        read_table(spark, data_dir, "title_catalog"), "genres", "genre"
    )


def audit_against_theory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measured and theoretical false positives for both hash schemes."""
    return set_audits.audit_against_theory(read_valid_ratings(spark, data_dir))


def audit_unrated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each filter's false-positive rate on unrated titles, which are in no filter."""
    rated_ids = read_valid_ratings(spark, data_dir).select("title_id").distinct()
    unrated = read_table(spark, data_dir, "title_catalog").join(
        rated_ids, "title_id", "left_anti"
    )
    filters = build_default_bucket_filters(spark, data_dir)
    return audit.false_positive_rates(unrated, filters, group=None).drop("m", "k")


def threshold_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit filters that test whether a title might be rated at or above a threshold."""
    return set_audits.audit_thresholds(read_valid_ratings(spark, data_dir))
