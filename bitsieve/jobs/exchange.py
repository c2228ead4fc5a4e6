"""Import, validate, merge and export filters exchanged with other sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from bitsieve.functions.buckets import all_buckets_array
from bitsieve.functions.formulas import optimal_num_bits, optimal_num_hashes
from bitsieve.jobs.staged_audit import DEFAULT_FILE_FP_RATE
from bitsieve.model import GROUP_COL
from bitsieve.operators.blobs import (
    validate_filter_blobs,
    export_filter_blobs,
    filters_from_blobs,
    with_decoded_words,
)
from bitsieve.operators.counting import union_by_name
from bitsieve.operators.packed import is_valid_filter, merge_shards, unpack_filters
from bitsieve.plans.materialize import checkpoint
from bitsieve.sources.counts_tsv import counts_from_lines
from bitsieve.sources.filter_table import save_filters
from bitsieve.sources.outputs import overwrite_output
from bitsieve.sources.quarantine import Quarantine

SITE_ID_COL = "site_id"


def export_filters(
    packed_filters: DataFrame, blobs_path: str, quarantine: Quarantine = Quarantine()
) -> DataFrame:
    """Write the valid packed filters as a table of portable blobs, and return that table."""
    quarantine.take(packed_filters.where(~is_valid_filter()), "unsound filters")
    blobs = export_filter_blobs(packed_filters)
    overwrite_output(blobs, blobs_path)
    return packed_filters.sparkSession.read.schema(blobs.schema).parquet(blobs_path)


def import_filters(
    files: DataFrame,
    filters_path: str,
    per: Sequence[str] = (),
    quarantine: Quarantine = Quarantine(),
) -> DataFrame:
    """Save the valid files as a filter table grouped by ``per`` and bucket.

    ``files`` is a table of ``(file_name, file_bytes)``, as returned by ``read_filter_files``.
    Corrupt files are quarantined. Returns every file with its validation status and decoded words.
    """
    validated = checkpoint(validate_filter_blobs(files))
    corrupt = validated.where("status = 'corrupt'").select(*files.columns)
    quarantine.take(corrupt, "corrupt filter files")
    save_filters(filters_from_blobs(validated, [*per, GROUP_COL]), filters_path)
    return with_decoded_words(validated)


def merge_shard_filters(
    packed_filters: DataFrame,
    groups: Sequence[str],
    filters_path: str,
    quarantine: Quarantine = Quarantine(),
) -> DataFrame:
    """Merge each group's shards, save them as a filter table and return the ``merge_shards`` result.

    Invalid filters, and groups whose shards differ in shape, are quarantined.
    """
    (quarantine / "unsound").take(
        packed_filters.where(~is_valid_filter()), "unsound filters"
    )
    merged = checkpoint(merge_shards(packed_filters, groups))
    mismatched = merged.where("status = 'mismatch'").select(*groups, "inputs")
    (quarantine / "mismatched").take(
        mismatched, "groups of filters that differ in shape"
    )
    save_filters(
        unpack_filters(merged.where("status = 'merged'"), groups), filters_path
    )
    return merged


def reconcile_site_runs(
    count_lines: DataFrame, files: DataFrame, p: float = DEFAULT_FILE_FP_RATE
) -> DataFrame:
    """Check that the filter file for each site and bucket has the shape expected from its count.

    ``status`` is missing, corrupt, other_shape or ok.
    """
    actual_shapes = validate_filter_blobs(files).selectExpr(
        SITE_ID_COL, GROUP_COL, "status AS file_status", "m AS found_m", "k AS found_k"
    )
    sites = union_by_name(
        count_lines.select(SITE_ID_COL), files.select(SITE_ID_COL)
    ).distinct()
    status = expr("""
        CASE WHEN file_status IS NULL THEN 'missing'
             WHEN file_status = 'corrupt' THEN 'corrupt'
             WHEN found_m != expected_m OR found_k != expected_k THEN 'other_shape'
             ELSE 'ok'
        END AS status""")
    return (
        sites.withColumn(GROUP_COL, explode(all_buckets_array()))
        .join(
            counts_from_lines(count_lines, [SITE_ID_COL]),
            [SITE_ID_COL, GROUP_COL],
            "left",
        )
        .join(actual_shapes, [SITE_ID_COL, GROUP_COL], "left")
        .fillna({"n": 0})
        .withColumn("expected_m", optimal_num_bits("n", p))
        .withColumn("expected_k", optimal_num_hashes("expected_m", "n"))
        .select(
            SITE_ID_COL,
            GROUP_COL,
            "n",
            "expected_m",
            "expected_k",
            "found_m",
            "found_k",
            status,
        )
    )
