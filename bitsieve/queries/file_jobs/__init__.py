"""Run the file-based batch jobs on the text files of the latest dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bitsieve.functions.murmur import MURMUR2
from bitsieve.jobs import staged_audit
from bitsieve.jobs.loading import load_ratings
from bitsieve.jobs.rate_audit import run_rate_audit
from bitsieve.operators.blobs import validate_filter_blobs
from bitsieve.operators.build import filters_for
from bitsieve.operators.counting import all_buckets
from bitsieve.plans.materialize import scratch_path
from bitsieve.queries.inputs import write_dump_files, read_valid_ratings
from bitsieve.sources.counts_tsv import read_counts_tsv
from bitsieve.sources.filter_files import read_filter_files, write_filter_files


def audit_murmur3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured false-positive rate of each bucket's 1% filter, as in the report file."""
    return run_rate_audit(
        spark, write_dump_files(spark, data_dir), scratch_path(spark, "report")
    )


def audit_murmur2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each bucket's false positives at a 40% target with the three-stage file-based audit."""
    output_paths = (
        scratch_path(spark, name) for name in ("counts", "filters", "result")
    )
    report = staged_audit.run_staged_audit(
        spark, write_dump_files(spark, data_dir), *output_paths
    )
    return report.select("bucket", "n", "m", "k", "false_positives")


def count_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count stage and return the rows it writes to the counts directory."""
    counts_path = scratch_path(spark, "counts")
    staged_audit.count_ratings(spark, write_dump_files(spark, data_dir), counts_path)
    return read_counts_tsv(spark, counts_path).where("listed > 0").select("bucket", "n")


def fill_filter_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the count and fill stages and return the ten binary filter files, hex-encoded."""
    dump_path = write_dump_files(spark, data_dir)
    counts_path = scratch_path(spark, "counts")
    filters_path = scratch_path(spark, "filters")
    staged_audit.count_ratings(spark, dump_path, counts_path)
    staged_audit.fill_filter_files(spark, dump_path, counts_path, filters_path)
    files = validate_filter_blobs(read_filter_files(spark, filters_path))
    return files.selectExpr(
        "bucket", "file_name", "m", "k", "lower(hex(file_bytes)) AS file_hex"
    )


def probe_filter_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the probe stage on the latest dump, with filter files built from the loaded ratings."""
    filters_path = scratch_path(spark, "filters")
    result_path = scratch_path(spark, "result")
    valid_ratings = read_valid_ratings(spark, data_dir)
    baseline_filters = filters_for(
        valid_ratings,
        staged_audit.DEFAULT_FILE_FP_RATE,
        MURMUR2,
        domain=all_buckets(spark),
    )
    write_filter_files(baseline_filters, filters_path)
    report = staged_audit.probe_filter_files(
        spark, write_dump_files(spark, data_dir), filters_path, result_path
    )
    return report.select("bucket", "m", "k", "negatives", "false_positives")


def read_ratings_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dump's text files into a typed table."""
    return load_ratings(
        spark, write_dump_files(spark, data_dir), scratch_path(spark, "ratings")
    )
