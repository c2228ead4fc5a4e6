"""Process the filters that mirror sites submit as packed rows and binary files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from bitsieve.functions.formulas import implied_rate
from bitsieve.functions.murmur import MURMUR2
from bitsieve.jobs import exchange
from bitsieve.jobs.shrinking import shrink_filters
from bitsieve.jobs.staged_audit import DEFAULT_FILE_FP_RATE
from bitsieve.model import DEFAULT_FP_RATE
from bitsieve.operators import packed
from bitsieve.operators.contents import compute_checksums
from bitsieve.plans.materialize import scratch_path
from bitsieve.sources.tables import read_table


def describe_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored filter's validity, shape, used length, fill ratio and implied FP rate."""
    return packed.describe_filters(
        read_table(spark, data_dir, "stored_filters")
    ).select(
        "filter_id", "m", "k", "sound", "bit_length", "set_bits", "fill", "implied_rate"
    )


def filter_set_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per set bit of every valid stored filter."""
    return packed.filter_set_bits(
        read_table(spark, data_dir, "stored_filters"), ["filter_id"]
    )


def compare_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two replicas of each stored filter."""
    stored_filters = read_table(spark, data_dir, "stored_filters")
    left = stored_filters.where("copy_no = 1")
    right = stored_filters.where("copy_no = 2")
    return packed.compare_filters(left, right, ["site_id", "bucket_no", "shard_no"])


def merge_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the shards and replicas for each site and bucket, where their shapes match."""
    stored_filters = read_table(spark, data_dir, "stored_filters")
    path = scratch_path(spark, "merged")
    return exchange.merge_shard_filters(stored_filters, ["site_id", "bucket_no"], path)


def export_filter_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every valid stored filter in the portable binary format and return it hex-encoded."""
    stored_filters = read_table(spark, data_dir, "stored_filters")
    blobs = exchange.export_filters(stored_filters, scratch_path(spark, "blobs"))
    return blobs.selectExpr("filter_id", "used_words", "lower(hex(blob)) AS blob_hex")


def import_filter_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every filter file, flagging corrupt or unrecognized files."""
    files = read_table(spark, data_dir, "filter_files")
    return exchange.import_filters(
        files, scratch_path(spark, "imported"), per=["site_id"]
    )


def reconcile_site_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each site's filter files are complete and sized correctly for its counts."""
    count_lines = read_table(spark, data_dir, "count_lines")
    return exchange.reconcile_site_runs(
        count_lines, read_table(spark, data_dir, "filter_files")
    )


def shrink_saved_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each valid stored filter to the fewest bits that meet its scheme's default FP rate."""
    stored_filters = read_table(spark, data_dir, "stored_filters")
    target_fp_rate = when(col("scheme") == MURMUR2, DEFAULT_FILE_FP_RATE).otherwise(
        DEFAULT_FP_RATE
    )
    shrunk_filters = shrink_filters(
        stored_filters, ["filter_id"], target_fp_rate, scratch_path(spark, "shrunk")
    )
    report = compute_checksums(shrunk_filters).withColumnRenamed("m", "new_m")
    fp_rate = implied_rate("set_bits", "new_m", "k").alias("implied_rate")
    return report.join(stored_filters.select("filter_id", "m"), "filter_id").select(
        "filter_id", "m", "new_m", "set_bits", "position_sum", fp_rate
    )
