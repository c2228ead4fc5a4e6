"""A three-stage audit. Stages exchange data through files and can also be run independently.

1. *count* writes a directory of ``bucket<TAB>count`` lines.
2. *fill* sizes one filter per bucket from those counts and writes ten binary filter files.
3. *probe* loads the files, tests ratings on them and writes ``bucket<TAB>false_positives`` lines.

Each stage is idempotent: it overwrites its whole output and reuses none of it from earlier runs,
so an interrupted run can be restarted with the same arguments. Until then, incomplete outputs are
marked as unfinished and readers reject them.

The filter files may share a directory with other data, including the ratings and other outputs.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bitsieve.functions.formulas import validate_fp_rate
from bitsieve.functions.murmur import MURMUR2, validate_scheme
from bitsieve.model import GROUP_COL
from bitsieve.operators.audit import false_positive_rates
from bitsieve.operators.blobs import FILE_PREFIX, file_names
from bitsieve.operators.build import build_filters
from bitsieve.operators.counting import order_by_group, materialize_bucket_stats
from bitsieve.operators.sizing import size_filters
from bitsieve.sources.counts_tsv import read_counts_tsv, write_counts_tsv
from bitsieve.sources.files import StoragePath
from bitsieve.sources.filter_files import load_filter_files, write_filter_files
from bitsieve.sources.outputs import check_paths_disjoint, set_finished
from bitsieve.sources.quarantine import Quarantine
from bitsieve.sources.ratings_tsv import read_and_count_ratings, read_ratings_tsv

# Target false-positive rate for filter files: a coarse filter of about two bits and one hash per id.
DEFAULT_FILE_FP_RATE = 0.4

_log = logging.getLogger(__name__)


def _log_written(name: str) -> None:
    _log.info("wrote %s", name)


def count_ratings(
    spark: SparkSession,
    input_path: str,
    counts_path: str,
    header: bool = False,
    quarantine: Quarantine = Quarantine(),
) -> DataFrame:
    """Count valid rows per bucket and write the counts used to size the filters.

    Returns ``(bucket, n)`` for non-empty buckets.
    """
    check_paths_disjoint(spark, input_path, counts_path, quarantine.path)
    _, counts = read_and_count_ratings(spark, input_path, header, quarantine)
    return _write_counts(counts, counts_path)


def fill_filter_files(
    spark: SparkSession,
    input_path: str,
    counts_path: str,
    filters_path: str,
    p: float = DEFAULT_FILE_FP_RATE,
    scheme: str = MURMUR2,
    prefix: str = FILE_PREFIX,
    header: bool = False,
    quarantine: Quarantine = Quarantine(),
) -> DataFrame:
    """Size each bucket's filter from the saved counts, build it, and write it as a binary file.

    Returns ``(bucket, n, scheme, m, k)`` for buckets 1 to 10.
    """
    check_paths_disjoint(
        spark,
        input_path,
        counts_path,
        quarantine.path,
        *_filter_file_paths(filters_path, prefix),
    )
    ratings = read_ratings_tsv(spark, input_path, header, quarantine)
    return _build_filter_files(
        ratings, counts_path, filters_path, p, scheme, prefix, _log_written
    )


def probe_filter_files(
    spark: SparkSession,
    input_path: str,
    filters_path: str,
    result_path: str,
    scheme: str = MURMUR2,
    prefix: str = FILE_PREFIX,
    header: bool = False,
    quarantine: Quarantine = Quarantine(),
) -> DataFrame:
    """Probe saved filter files with the same or newer ratings and write false-positive counts.

    Returns ``(bucket, m, k, negatives, false_positives, fp_rate)`` for buckets 1 to 10.
    """
    check_paths_disjoint(
        spark,
        input_path,
        result_path,
        quarantine.path,
        *_filter_file_paths(filters_path, prefix),
    )
    ratings = read_ratings_tsv(spark, input_path, header, quarantine)
    return _probe_filter_files(ratings, filters_path, result_path, scheme, prefix)


def run_staged_audit(
    spark: SparkSession,
    input_path: str,
    counts_path: str,
    filters_path: str,
    result_path: str,
    p: float = DEFAULT_FILE_FP_RATE,
    scheme: str = MURMUR2,
    prefix: str = FILE_PREFIX,
    header: bool = False,
    quarantine: Quarantine = Quarantine(),
    on_file_written: Callable[[str], None] = _log_written,
) -> DataFrame:
    """Run the count, fill and probe stages in sequence, passing results through files.

    Returns the probe stage's report with each bucket's ``n``.
    """
    validate_fp_rate(p)
    validate_scheme(scheme)
    output_paths = (
        counts_path,
        result_path,
        quarantine.path,
        *_filter_file_paths(filters_path, prefix),
    )
    check_paths_disjoint(spark, input_path, *output_paths)
    ratings, counts = read_and_count_ratings(spark, input_path, header, quarantine)
    set_finished(StoragePath(spark, result_path), False)
    set_finished(StoragePath(spark, filters_path), False, prefix)
    _write_counts(counts, counts_path)
    shapes = _build_filter_files(
        ratings, counts_path, filters_path, p, scheme, prefix, on_file_written
    )
    fp_stats = _probe_filter_files(ratings, filters_path, result_path, scheme, prefix)
    return order_by_group(shapes.select(GROUP_COL, "n").join(fp_stats, GROUP_COL))


def _filter_file_paths(filters_path: str, prefix: str) -> list[str]:
    return [f"{filters_path}/{name}" for name in file_names(prefix)]


def _write_counts(counts: DataFrame, counts_path: str) -> DataFrame:
    nonzero_counts = order_by_group(materialize_bucket_stats(counts).where("n > 0"))
    write_counts_tsv(nonzero_counts, counts_path)
    return nonzero_counts


def _build_filter_files(
    ratings: DataFrame,
    counts_path: str,
    filters_path: str,
    p: float,
    scheme: str,
    prefix: str,
    on_file_written: Callable[[str], None],
) -> DataFrame:
    # Read in strict mode: a dropped count would silently produce a filter with false negatives.
    counts = read_counts_tsv(
        ratings.sparkSession, counts_path, quarantine=Quarantine(strict=True)
    )
    shapes = materialize_bucket_stats(
        size_filters(counts.select(GROUP_COL, "n"), p, scheme)
    )
    write_filter_files(
        build_filters(ratings, shapes), filters_path, prefix, on_file_written
    )
    return order_by_group(shapes)


def _probe_filter_files(
    ratings: DataFrame, filters_path: str, result_path: str, scheme: str, prefix: str
) -> DataFrame:
    filters = load_filter_files(ratings.sparkSession, filters_path, scheme, prefix)
    result = order_by_group(
        materialize_bucket_stats(false_positive_rates(ratings, filters))
    )
    write_counts_tsv(result, result_path, "false_positives")
    return result
