"""Read and write ``bucket<TAB>count`` directories and the ``bucket<TAB>rate`` report file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, nullif, regexp_extract

from bitsieve.functions.buckets import BUCKETS, all_buckets_array
from bitsieve.model import GROUP_COL
from bitsieve.operators.counting import all_buckets, union_by_name
from bitsieve.sources.files import StoragePath
from bitsieve.sources.lines import read_short_files
from bitsieve.sources.outputs import check_finished, overwrite_output
from bitsieve.sources.quarantine import Quarantine

# Two tab-separated fields of ASCII digits; any additional fields are ignored.
_COUNT_LINE_PATTERN = r"^([0-9]++)\t([0-9]++)(?:\t|\z)"
_VALID_COUNT_SQL = (
    f"(bucket BETWEEN {BUCKETS[0]} AND {BUCKETS[-1]} AND n IS NOT NULL) IS TRUE"
)


def write_counts_tsv(counts: DataFrame, path: str, count_col: str = "n") -> None:
    """Write one ``bucket<TAB>count`` line per row, overwriting any previous output."""
    overwrite_output(counts.select(GROUP_COL, count_col), path, "csv", sep="\t")


def read_counts_tsv(
    spark: SparkSession,
    path: str,
    partition_cols: Sequence[str] = (),
    quarantine: Quarantine = Quarantine(),
) -> DataFrame:
    """Read a counts directory; see ``counts_from_lines``.

    ``partition_cols`` names the columns of partition directories such as ``site=7``.
    """
    check_finished(StoragePath(spark, path))
    return counts_from_lines(read_short_files(spark, path), partition_cols, quarantine)


def counts_from_lines(
    lines: DataFrame,
    partition_cols: Sequence[str] = (),
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Parse lines into ten ``(partition_cols..., bucket, n, listed)`` rows per counts directory.

    Files whose name ends in ``_SUCCESS`` are skipped. ``listed`` is the bucket's number of valid
    lines. ``n`` comes from the last one by file name and line number, or is 0 if there are none.
    Malformed lines and counts of 2^31 or more go to ``quarantine`` if one is given.
    """
    fields = {
        name: nullif(
            regexp_extract("line_text", _COUNT_LINE_PATTERN, capture_group), lit("")
        ).try_cast("int")
        for capture_group, name in enumerate((GROUP_COL, "n"), 1)
    }
    is_data_line = "line_no IS NOT NULL AND NOT endswith(file_name, '_SUCCESS')"
    parsed = lines.where(is_data_line).withColumns(fields)
    if quarantine is not None:
        malformed = parsed.where(f"NOT ({_VALID_COUNT_SQL})").select(*lines.columns)
        quarantine.take(malformed, "malformed count lines")
    if partition_cols:
        expected_buckets = (
            lines.select(*partition_cols)
            .distinct()
            .withColumn(GROUP_COL, explode(all_buckets_array()))
        )
    else:
        expected_buckets = all_buckets(lines.sparkSession)
    return (
        union_by_name(parsed.where(_VALID_COUNT_SQL), expected_buckets)
        .groupBy(*partition_cols, GROUP_COL)
        .agg(
            expr("coalesce(max(struct(file_name, line_no, n)).n, 0L) AS n"),
            expr("count(line_no) AS listed"),
        )
    )


def write_rate_report(audit: DataFrame, path: str, group_col: str = GROUP_COL) -> None:
    """Write or overwrite a single file of ``group<TAB>fp_rate`` lines, sorted by group.

    Rates are written at full precision; a null rate becomes an empty field.
    """
    rates = (
        audit.select(group_col, "fp_rate")
        .coalesce(1)
        .orderBy(group_col)
        .toLocalIterator()
    )
    lines = (f"{group}\t{'' if rate is None else rate}\n" for group, rate in rates)
    StoragePath(audit.sparkSession, path).write_lines(lines)


def read_rate_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a false positive rate report as ``(bucket, fp_rate)``."""
    return spark.read.csv(path, schema=f"{GROUP_COL} int, fp_rate double", sep="\t")
