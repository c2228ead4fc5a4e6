from decimal import ROUND_HALF_UP, Decimal

import pytest

from bitsieve.__main__ import main
from bitsieve.jobs.loading import load_ratings, validate_ratings
from bitsieve.jobs.rate_audit import run_rate_audit
from bitsieve.jobs.staged_audit import (
    count_ratings,
    fill_filter_files,
    probe_filter_files,
    run_staged_audit,
)
from bitsieve.model import InvalidInput
from bitsieve.sources.counts_tsv import read_counts_tsv
from bitsieve.sources.quarantine import Quarantine
from tests.awkward import blob
from tests.bruteforce import ReferenceFilter, build_sized_filter
from tests.frames import read_output_lines, collect_tuples

RATINGS = (
    "1.0 1.4 1.5 2.4 2.5 3.5 4.4 4.5 5.5 6.4 6.5 7.0 7.4 7.5 8.5 9.4 9.5 10.0".split()
)
TITLES = {f"tt{number:07d}": rating for number, rating in enumerate(RATINGS, 1)}
COUNTS = [2, 2, 1, 2, 1, 2, 3, 1, 2, 2]
STRICT = Quarantine(strict=True)


def ids_in_bucket(bucket: int) -> list[str]:
    rounded = {
        key: Decimal(text).quantize(1, ROUND_HALF_UP) for key, text in TITLES.items()
    }
    return [key for key in TITLES if rounded[key] == bucket]


def serialize_filter(reference: ReferenceFilter) -> bytes:
    return blob(reference.m, reference.k, sum(1 << pos for pos in reference.bits))


def to_tsv_lines(values: list[int]) -> list[str]:
    return [f"{bucket}\t{value}" for bucket, value in enumerate(values, 1)]


@pytest.fixture
def ratings(tmp_path) -> str:
    path = tmp_path / "ratings.tsv"
    path.write_text(
        "id\trating\n" + "".join(f"{key}\t{text}\t9\n" for key, text in TITLES.items())
    )
    return str(path)


def test_cli_audit_writes_report(spark, ratings, tmp_path, capsys):
    main(["audit", ratings, str(tmp_path / "report"), "--header", "--strict"])
    rates = [0.0] * 5 + [1 / 16] + [0.0] * 4
    assert (tmp_path / "report").read_text().splitlines() == to_tsv_lines(rates)
    assert "false_positives" in capsys.readouterr().out


def test_cli_query_saves_result(spark, awkward_dir, tmp_path):
    main(["query", "count_by_group", awkward_dir, "--save", str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 10


def test_audit_quarantines_invalid_lines(spark, ratings, tmp_path):
    quarantine = Quarantine(str(tmp_path / "aside"))
    result = run_rate_audit(
        spark, ratings, str(tmp_path / "report"), quarantine=quarantine
    )
    assert [(row.bucket, row.n) for row in result.collect()] == list(
        enumerate(COUNTS, 1)
    )
    assert read_output_lines(tmp_path / "aside") == ["id\trating"]


@pytest.mark.parametrize("scheme", ["murmur2", "murmur3"])
def test_sliced_filters_match_expected_fp_rate(spark, tmp_path, scheme):
    (tmp_path / "in.tsv").write_text(
        "".join(f"mv{n}\t{n % 2 + 1}\n" for n in range(40_000))
    )
    paths = str(tmp_path / "in.tsv"), str(tmp_path / "report")
    result = run_rate_audit(spark, *paths, p=0.4, scheme=scheme, slices=8).collect()
    assert [(row.n, row.negatives) for row in result] == [(20_000, 20_000)] * 2 + [
        (0, 40_000)
    ] * 8
    assert [row.fp_rate for row in result] == pytest.approx(
        [0.408] * 2 + [0] * 8, rel=0.04
    )


@pytest.mark.parametrize("job", [run_rate_audit, count_ratings, load_ratings])
def test_strict_jobs_fail_before_modifying_output(spark, ratings, tmp_path, job):
    (tmp_path / "out").write_text("earlier output")
    with pytest.raises(InvalidInput, match="rating"):
        job(spark, ratings, str(tmp_path / "out"), quarantine=STRICT)
    assert (tmp_path / "out").read_text() == "earlier output"


def test_rejects_output_directory_containing_input(spark, ratings, tmp_path):
    with pytest.raises(ValueError, match="within"):
        count_ratings(spark, ratings, str(tmp_path))


def test_does_not_overwrite_directory_with_unrelated_files(spark, ratings, tmp_path):
    (tmp_path / "home").mkdir()
    (tmp_path / "home/notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        count_ratings(spark, ratings, str(tmp_path / "home"))
    assert (tmp_path / "home/notes.txt").exists()


def test_rejects_partially_written_counts(spark, ratings, tmp_path):
    (tmp_path / "counts/_temporary").mkdir(parents=True)
    with pytest.raises(InvalidInput, match="half-written"):
        fill_filter_files(
            spark, ratings, str(tmp_path / "counts"), str(tmp_path / "filters")
        )


def test_interrupted_run_output_is_rejected_until_rerun(spark, ratings, tmp_path):
    directories = [tmp_path / name for name in ("counts", "my filters", "result")]
    counts_dir, filters_dir, result_dir = directories
    paths = [str(directory) for directory in directories]
    for directory in directories:
        directory.mkdir()
    (counts_dir / "part-older").write_text("1\t500\n")
    (result_dir / "part-older").write_text("1\t500\n")
    for bucket in range(1, 11):
        (filters_dir / f"filter{bucket}").write_bytes(blob(128, 1, -1, -1))

    def interrupt_run(name: str) -> None:
        if name == "filter3":
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        run_staged_audit(spark, ratings, *paths, on_file_written=interrupt_run)
    with pytest.raises(InvalidInput, match="half-written"):
        probe_filter_files(spark, ratings, *paths[1:])
    with pytest.raises(InvalidInput, match="stale"):
        read_counts_tsv(spark, str(result_dir))

    run_staged_audit(spark, ratings, *paths)
    assert read_output_lines(counts_dir) == to_tsv_lines(COUNTS)
    assert read_output_lines(result_dir) == to_tsv_lines(
        [10, 8, 5, 8, 11, 8, 6, 11, 6, 8]
    )
    for bucket in range(1, 11):
        expected = serialize_filter(
            build_sized_filter(ids_in_bucket(bucket), 0.4, "murmur2")
        )
        assert (filters_dir / f"filter{bucket}").read_bytes() == expected


def test_filter_files_can_share_input_directory(spark, ratings, tmp_path):
    unrelated_files = {"bf0": "old", "bf1.bak": "old", "_STATUS": "someone else's"}
    for name, text in (unrelated_files | {"bf1": "old"}).items():
        (tmp_path / name).write_text(text)
    base_dir = str(tmp_path)
    counts_dir = f"{tmp_path}/counts"
    result_dir = f"{tmp_path}/result"
    audit_df = run_staged_audit(
        spark, f"{base_dir}/*.tsv", counts_dir, base_dir, result_dir, prefix="bf"
    )
    fill_filter_files(spark, ratings, counts_dir, base_dir, prefix="bf")
    probed_df = probe_filter_files(spark, ratings, base_dir, result_dir, prefix="bf")

    assert collect_tuples(probed_df) == collect_tuples(audit_df.drop("n"))
    assert (tmp_path / "bf1").read_bytes() == serialize_filter(
        build_sized_filter(ids_in_bucket(1), 0.4, "murmur2")
    )
    assert {
        name: (tmp_path / name).read_text() for name in unrelated_files
    } == unrelated_files
    with pytest.raises(ValueError, match="within"):
        probe_filter_files(spark, f"{base_dir}/b*", base_dir, result_dir, prefix="bf")


def test_fill_stage_sizes_filters_from_saved_counts(spark, ratings, tmp_path):
    (tmp_path / "counts").mkdir()
    (tmp_path / "counts/part-0").write_text("7\t20\n")
    fill_filter_files(
        spark, ratings, str(tmp_path / "counts"), str(tmp_path / "filters")
    )
    expected = serialize_filter(ReferenceFilter(ids_in_bucket(7), 38, 1, "murmur2"))
    assert (tmp_path / "filters/filter7").read_bytes() == expected
    assert (tmp_path / "filters/filter10").read_bytes() == bytes(12)


@pytest.mark.parametrize(
    ("content", "fault"),
    [(None, "missing"), (b"", "unsound"), (blob(3, 1, 8), "unsound")],
)
def test_probe_stage_requires_ten_valid_filter_files(
    spark, ratings, tmp_path, content, fault
):
    (tmp_path / "filters").mkdir()
    for bucket in range(1, 11):
        if (data := content if bucket == 4 else blob(3, 1, 7)) is not None:
            (tmp_path / f"filters/bloom{bucket}").write_bytes(data)
    paths = str(tmp_path / "filters"), str(tmp_path / "result")
    with pytest.raises(InvalidInput, match=rf"{fault}.*\['bloom4'\]"):
        probe_filter_files(spark, ratings, *paths, prefix="bloom")


def test_load_ratings_is_idempotent(spark, ratings, tmp_path):
    for _ in range(2):
        df = load_ratings(spark, ratings, str(tmp_path / "table"))
    assert collect_tuples(df, "title_id", "rating") == list(
        zip(TITLES, map(Decimal, RATINGS))
    )


def test_validation_reports_first_invalid_line(spark, ratings):
    report = validate_ratings(spark, ratings)
    assert collect_tuples(report) == [("ratings.tsv", 19, 18, 0, 1, 0, 1, False, True)]
