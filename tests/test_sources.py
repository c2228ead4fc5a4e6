import gzip
from datetime import timedelta
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, assert_true, col, expr, lit

from bitsieve.jobs.loading import validate_ratings
from bitsieve.model import InvalidInput
from bitsieve.operators.build import filters_for
from bitsieve.operators.counting import sum_by
from bitsieve.sources.counts_tsv import (
    counts_from_lines,
    read_counts_tsv,
    write_rate_report,
)
from bitsieve.sources.files import StoragePath
from bitsieve.sources.filter_files import read_filter_files
from bitsieve.sources.filter_table import FilterTable, load_filters, save_filters
from bitsieve.sources.lines import read_numbered_lines
from bitsieve.sources.quarantine import Quarantine
from bitsieve.sources.ratings_tsv import read_and_count_ratings, read_ratings_tsv
from bitsieve.sources.versioned import BatchId, VersionedTable
from tests.bruteforce import ReferenceFilter, shape
from tests.frames import checksum_by_group, make_df, read_output_lines, collect_tuples

COUNTS_SCHEMA = "bucket int, n bigint"


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 200)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_are_numbered_across_splits(spark, tmp_path, tiny_splits):
    lines = ["" if n % 7 == 0 else f"line {n}" for n in range(150)]
    text = "\n".join(lines) + "\n"
    (tmp_path / "a b+c%.txt").write_text(text)
    (tmp_path / "d.gz").write_bytes(gzip.compress(text.encode()))
    expected = [
        (name, *line) for name in ("a b+c%.txt", "d.gz") for line in enumerate(lines, 1)
    ]
    assert collect_tuples(read_numbered_lines(spark, str(tmp_path))) == expected


def test_header_option_skips_only_first_line_of_each_file(spark, tmp_path, tiny_splits):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.tsv").write_text(
        "id\trating\n" + "\t7.0\r\n" * 90 + "id\trating\n"
    )
    (tmp_path / "in/b.tsv").write_text('\n"b\t2.5\n\n')
    quarantine = Quarantine(str(tmp_path / "aside"))
    ratings = read_ratings_tsv(
        spark, str(tmp_path / "in"), header=True, quarantine=quarantine
    )
    assert collect_tuples(ratings, "title_id", "bucket") == [("", 7)] * 90 + [('"b', 3)]
    assert sorted(read_output_lines(tmp_path / "aside")) == ["", "id\trating"]


@pytest.mark.parametrize("strict", [False, True])
@pytest.mark.parametrize("lines", [0, 1, 300])
def test_ratings_are_counted_during_validation(
    spark, tmp_path, tiny_splits, lines, strict
):
    (tmp_path / "a.tsv").write_text("a\t7\n" * lines)
    _, counts = read_and_count_ratings(
        spark, str(tmp_path), True, Quarantine(strict=strict)
    )
    assert collect_tuples(counts) == [
        (b, max(lines - 1, 0) * (b == 7)) for b in range(1, 11)
    ]


def test_results_are_stable_when_split_size_changes_between_scans(
    spark, tmp_path, request
):
    for name in "ab":
        (tmp_path / name).write_text("id\trating\n" + "x\t7\n" * 500 + "bad\n")
    (tmp_path / "c").write_text("x\t7\n" * 400 + "bad\n")
    ratings = read_ratings_tsv(spark, str(tmp_path), header=True)
    bad_lines = read_numbered_lines(spark, str(tmp_path)).where("line_text = 'bad'")
    report = validate_ratings(spark, str(tmp_path))

    request.getfixturevalue("tiny_splits")
    assert ratings.count() == 1399
    assert collect_tuples(bad_lines, "line_no") == [(401,), (502,), (502,)]
    assert collect_tuples(report, "line_count", "first_bad_line") == [
        (401, 401),
        (502, 1),
        (502, 1),
    ]


def test_ml_fit_and_transform_work_after_reading_ratings(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("a\t2\nb\t9\n")
    ratings, _ = read_and_count_ratings(spark, str(tmp_path))
    features = array_to_vector(array("bucket")).alias("features")
    examples = ratings.select(features, expr("double(bucket > 5) AS label"))
    predictions = LogisticRegression(maxIter=3).fit(examples).transform(examples)
    assert collect_tuples(predictions, "label", "prediction") == [(0, 0), (1, 1)]


def test_directory_reads_match_table_input_for_hidden_and_empty_files(spark, tmp_path):
    files = [
        (1, "part-0", "1\t5"),
        (1, "_late", "2\t9"),
        (1, ".x", "3\t1"),
        (2, "_SUCCESS", ""),
    ]
    for site, name, text in files:
        StoragePath(spark, f"{tmp_path}/site={site}/{name}").write_text(text)
    lines = make_df(spark, files, "site long, file_name string, line_text string")
    expected = counts_from_lines(lines.withColumn("line_no", lit(1)), ["site"])
    assert collect_tuples(
        read_counts_tsv(spark, str(tmp_path), ["site"])
    ) == collect_tuples(expected)
    expected_files = sorted((site, name, text.encode()) for site, name, text in files)
    assert collect_tuples(read_filter_files(spark, str(tmp_path))) == expected_files


def test_read_counts_tsv_keeps_last_line_per_bucket(spark, tmp_path):
    partition_dir = tmp_path / "in/site=4"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0").write_text("1\t5\n2\t6\n2\t4\textra\nbroken\n")
    (partition_dir / "part-1").write_text("1\t3\n")
    (partition_dir / "run_SUCCESS").write_text("1\t99\n")
    path = str(tmp_path / "in")
    quarantine_path = str(tmp_path / "aside")

    counts = collect_tuples(
        read_counts_tsv(spark, path, ["site"], Quarantine(quarantine_path))
    )
    assert counts == [(4, 1, 3, 2), (4, 2, 4, 2)] + [
        (4, bucket, 0, 0) for bucket in range(3, 11)
    ]
    assert collect_tuples(
        spark.read.parquet(quarantine_path), "file_name", "line_text"
    ) == [("part-0", "broken")]
    with pytest.raises(InvalidInput, match="broken"):
        read_counts_tsv(spark, path, quarantine=Quarantine(strict=True))


def test_rate_report_is_single_file_in_numeric_order(spark, tmp_path):
    report = tmp_path / "report"
    report.write_text("an earlier and much longer report\n" * 9)
    rates = make_df(
        spark, [(10, 0.0001), (9, None), (1, 1 / 3)], "bucket int, fp_rate double"
    )
    write_rate_report(rates, str(report))
    assert report.read_text() == "1\t0.3333333333333333\n9\t\n10\t0.0001\n"


def test_move_overwrites_target_when_plain_rename_fails(spark, tmp_path):
    source = StoragePath(spark, str(tmp_path / "draft"))
    target = StoragePath(spark, str(tmp_path / "x"))
    target.write_text("old")
    source.write_text("new")
    source._storage = Mock(
        **{"isDirectory.return_value": False, "rename.return_value": False}
    )
    source.move_to(target)
    assert target.read_text() == "new"


def test_saved_filters_round_trip_and_prune_by_bucket(spark, tmp_path):
    path = str(tmp_path)
    save_filters(filters_for(make_df(spark, [("old", 1), ("old", 9)])), path)
    filters = filters_for(
        make_df(spark, [(f"mv{n}", n % 3 + 1) for n in range(12_000)])
    )
    save_filters(filters, path, partition_by=["bucket"])
    assert collect_tuples(load_filters(spark, path)) == collect_tuples(filters)

    for pruned_file in tmp_path.glob("*/bucket=1/*.parquet"):
        pruned_file.write_bytes(b"unreadable")
    loaded = load_filters(spark, path, {"bucket": [2, 3]})
    assert collect_tuples(loaded) == collect_tuples(filters.where("bucket > 1"))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.replace(spark.range(80).where(assert_true(col("id") < 79).isNull()))
    with pytest.raises(KeyboardInterrupt), table.replacing(spark.range(5)) as staged:
        assert staged.count() == 5
        raise KeyboardInterrupt
    assert collect_tuples(table.read()) == [(0,), (1,)]


def test_upserts_merge_compact_and_skip_duplicate_batches(spark, tmp_path):
    def open_table():
        return VersionedTable(
            spark, str(tmp_path), partial(sum_by, ["bucket"]), max_folders=2
        )

    open_table().replace(make_df(spark, [(9, 9)], COUNTS_SCHEMA))
    table = open_table()
    for batch_no in (0, 1, 1, 2, 3, 4, 4):
        table.upsert(make_df(spark, [(1, 1)], COUNTS_SCHEMA), BatchId("feed", batch_no))
    open_table().upsert(make_df(spark, [(1, 1)], COUNTS_SCHEMA), BatchId("feed", 4))
    assert collect_tuples(open_table().read()) == [(1, 5), (9, 9)]
    table.vacuum(timedelta(0))
    assert len(list(tmp_path.glob("rows-*"))) == 2


def test_small_upserts_preserve_large_base_directory_and_partitioning(spark, tmp_path):
    merge = partial(sum_by, ["bucket", "id"])
    df = spark.range(50_000).selectExpr("int(id % 2) AS bucket", "id", "1L AS n")
    VersionedTable(spark, str(tmp_path), merge, ["bucket"]).replace(df)
    (base_dir,) = tmp_path.glob("rows-*")
    table = VersionedTable(spark, str(tmp_path), merge, max_folders=2)
    for _ in range(3):
        table.upsert(df.where("id = 1"))
    table.vacuum(timedelta(0))
    assert base_dir.exists() and collect_tuples(table.read().where("id = 1")) == [
        (1, 1, 4)
    ]
    assert all(
        file.parent.name.startswith("bucket=") for file in tmp_path.rglob("*.parquet")
    )


def test_read_uses_single_scan_with_partition_pruning(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), partial(sum_by, ["bucket"]), ["bucket"]
    )
    for rows in ([(1, 1), (2, 2)], [], [(1, 10), (None, 3)]):
        table.upsert(make_df(spark, rows, COUNTS_SCHEMA))
    unmerged = table.read(merged=False)
    assert unmerged._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert dict(table.read().collect()) == {1: 11, 2: 2, None: 3}

    # Deliberately corrupt this partition so the scan fails unless it is pruned.
    for file in tmp_path.glob("rows-*/bucket=2/*.parquet"):
        file.write_text("unreadable")
    assert collect_tuples(unmerged.where("bucket = 1")) == [(1, 1), (1, 10)]


def test_concurrent_writers_do_not_lose_keys(spark, tmp_path, monkeypatch):
    save_filters(filters_for(make_df(spark, [("a", 1)] * 50)), str(tmp_path))
    slow_writer = FilterTable(spark, str(tmp_path))
    fast_writer = FilterTable(spark, str(tmp_path))
    original_write = slow_writer._write

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        fast_writer.add_keys(make_df(spark, [("quick", 1)]))
        return original_write(*args)

    monkeypatch.setattr(slow_writer, "_write", write_after_concurrent_commit)
    slow_writer.add_keys(make_df(spark, [("slow", 1)]))
    expected = ReferenceFilter(["a", "quick", "slow"], *shape(50, 0.01)).checksum()
    assert checksum_by_group(load_filters(spark, str(tmp_path))) == {1: expected}


def test_snapshots_stay_readable_and_vacuum_deletes_only_current_run_data(
    spark, tmp_path, monkeypatch
):
    def replace_table(row_count: int):
        VersionedTable(spark, str(tmp_path)).replace(spark.range(row_count))

    with monkeypatch.context() as previous_run:
        previous_run.setattr("bitsieve.sources.versioned._own_folders", {})
        replace_table(1)
    (previous_run_dir,) = tmp_path.glob("rows-*")
    replace_table(2)
    table = VersionedTable(spark, str(tmp_path))
    snapshot = table.read()
    for row_count in (3, 4, 5):
        replace_table(row_count)
    assert table.vacuum() == [] and snapshot.count() == 2

    assert table.vacuum(timedelta(0)) == [f"file:{previous_run_dir}"]
    assert previous_run_dir.exists() and len(list(tmp_path.glob("rows-*"))) == 2
    assert table.read().count() == 5
