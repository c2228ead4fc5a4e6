"""Variants of the false-positive audit that count rows, as ``operators.audit`` does."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, octet_length

from bitsieve.functions.buckets import (
    bucket_to_bitmask,
    all_buckets_array,
    bitmask_to_buckets,
)
from bitsieve.functions.formulas import max_num_hashes
from bitsieve.functions.hashing import hash_chain
from bitsieve.functions.long_keys import murmur3_chain
from bitsieve.functions.murmur import MURMUR3
from bitsieve.model import DEFAULT_FP_RATE, GROUP_COL, KEY_COL
from bitsieve.operators.audit import (
    audit,
    false_positive_rates,
    count_false_positives,
    with_fp_rate,
)
from bitsieve.operators.build import build_filters, with_slices
from bitsieve.operators.contents import count_set_bits
from bitsieve.operators.counting import (
    all_buckets,
    count_by_group,
    with_negative_counts,
    one,
    sum_by,
)
from bitsieve.operators.probe import Sieve, probe_other_groups
from bitsieve.operators.sizing import (
    size_filters,
    size_for_settings,
    split_valid_settings,
)
from bitsieve.plans.materialize import checkpoint, localize_or_checkpoint
from bitsieve.plans.skew import repartition_if_small
from bitsieve.sources.quarantine import Quarantine


def sweep_settings(
    df: DataFrame, settings_df: DataFrame, quarantine: Quarantine = Quarantine()
) -> DataFrame:
    """Audit all ten buckets under every valid ``(setting_id, scheme, p)``.

    All settings share one count pass, one build pass and one probe pass, and each key is hashed
    once per scheme and pass. Invalid settings are quarantined first.
    """
    quarantine.take(split_valid_settings(settings_df)[1], "invalid settings")
    group_cols = ["setting_id", GROUP_COL]
    counts_df = count_by_group(df, domain=all_buckets(df.sparkSession))
    shapes_df = localize_or_checkpoint(size_for_settings(counts_df, settings_df))
    sieve = Sieve(build_filters(df, shapes_df, groups=group_cols, on=[GROUP_COL]))
    filter_params_df = shapes_df.select(*group_cols, "n", "m", "k")
    return with_fp_rate(
        sum_by(group_cols, filter_params_df, count_false_positives(sieve, df))
    )


def audit_with_real_members(
    df: DataFrame,
    key_col: str,
    group_col: str,
    p: float = DEFAULT_FP_RATE,
    scheme: str = MURMUR3,
) -> DataFrame:
    """Run the audit and add a ``real_members`` column.

    It counts the reported false positives whose key also belongs to the filter's group.
    """
    key_counts_df = (
        df.dropna(subset=[key_col, group_col]).groupBy(key_col, group_col).count()
    )
    count_in_other_groups = F.sum("count").over(Window.partitionBy(key_col)) - col(
        "count"
    )
    real_members_df = sum_by(
        [group_col],
        key_counts_df.select(group_col, count_in_other_groups.alias("real_members")),
    )
    return audit(df, p, scheme, key_col, group_col).join(real_members_df, group_col)


def audit_long_keys(
    df: DataFrame,
    key_col: str,
    group_col: str,
    p: float = DEFAULT_FP_RATE,
    scheme: str = MURMUR3,
) -> DataFrame:
    """Run the audit on document-length keys and add each filter's ``set_bits``.

    Keys are read and hashed once; the count, build and probe passes reuse the checkpointed hashes.
    For murmur3 the keys stay in the JVM. For murmur2, which Spark lacks, each task sorts them by
    length so that the longest are hashed together in one batch.
    """
    keys_df = df.select(key_col, group_col).dropna()
    if scheme == MURMUR3:
        hashes = murmur3_chain(key_col, max_num_hashes(p))
    else:
        hashes = hash_chain(key_col, scheme, max_num_hashes(p))
        keys_df = repartition_if_small(keys_df).sortWithinPartitions(
            octet_length(key_col)
        )
    hashed_df = checkpoint(keys_df.select(group_col, hashes.alias(key_col)))
    shapes_df = localize_or_checkpoint(
        size_filters(count_by_group(hashed_df, [group_col]), p, scheme)
    )
    filters_df = checkpoint(build_filters(hashed_df, shapes_df, key_col, [group_col]))
    metrics_df = sum_by(
        [group_col],
        shapes_df.select(group_col, "n", "m", "k"),
        count_set_bits(filters_df).select(group_col, "set_bits"),
        count_false_positives(Sieve(filters_df), hashed_df, key_col, group_col),
    )
    return with_fp_rate(metrics_df)


def audit_slices(
    df: DataFrame, slices: int, p: float = DEFAULT_FP_RATE, scheme: str = MURMUR3
) -> DataFrame:
    """Audit sliced filters, probing each slice only with the rows assigned to it."""
    group_cols = [GROUP_COL, "slice_no"]
    sliced_df = checkpoint(
        with_slices(df.select(KEY_COL, GROUP_COL), slices, scheme=scheme)
    )
    shapes_df = localize_or_checkpoint(
        size_filters(count_by_group(sliced_df, group_cols), p, scheme)
    )
    sieve = Sieve(build_filters(sliced_df, shapes_df, groups=group_cols))
    filter_params_df = shapes_df.select(*group_cols, "n", "m", "k")
    return sum_by(
        group_cols,
        filter_params_df,
        count_false_positives(sieve, sliced_df, on=["slice_no"]),
    )


def audit_sample(
    df: DataFrame, fraction: float, p: float = DEFAULT_FP_RATE, seed: int = 0
) -> DataFrame:
    """Build filters from all rows and estimate their false-positive rates on a random sample."""
    shapes_df = localize_or_checkpoint(size_filters(count_by_group(df), p))
    fp_rates_df = false_positive_rates(
        df.sample(fraction, seed), build_filters(df, shapes_df)
    )
    estimates_df = fp_rates_df.selectExpr(
        GROUP_COL,
        "negatives AS sampled",
        "false_positives AS hits",
        "fp_rate AS rate_estimate",
    )
    return (
        with_negative_counts(shapes_df)
        .select(GROUP_COL, "negatives")
        .join(estimates_df, GROUP_COL)
    )


def false_positive_matrix(df: DataFrame, p: float = DEFAULT_FP_RATE) -> DataFrame:
    """For each pair of non-empty buckets, count the rows of one that pass the other's filter.

    ``real_members`` counts the ``accepted`` rows whose id is rated in both buckets.
    """
    pair_cols = [GROUP_COL, "filter_bucket"]
    shapes_df = localize_or_checkpoint(size_filters(count_by_group(df), p))
    accepted_df = probe_other_groups(df, build_filters(df, shapes_df)).select(
        *pair_cols, one("accepted")
    )
    probe_counts_df = shapes_df.select(
        GROUP_COL, explode(all_buckets_array()), "n"
    ).toDF(*pair_cols, "probes")
    real_members_df = (
        count_by_group(df, [KEY_COL, GROUP_COL])
        .withColumn(
            "flags",
            bit_or(bucket_to_bitmask(GROUP_COL)).over(Window.partitionBy(KEY_COL)),
        )
        .where("bit_count(flags) > 1")
        .select(GROUP_COL, explode(bitmask_to_buckets("flags")), "n")
        .toDF(*pair_cols, "real_members")
    )
    return (
        sum_by(pair_cols, probe_counts_df, accepted_df, real_members_df)
        .where("bucket != filter_bucket")
        .join(
            shapes_df.selectExpr("bucket AS filter_bucket"),
            "filter_bucket",
            "left_semi",
        )
        .selectExpr(
            *pair_cols,
            "probes",
            "accepted",
            "real_members",
            "accepted / probes AS accept_rate",
        )
    )
