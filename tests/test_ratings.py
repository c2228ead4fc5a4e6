from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from bitsieve.operators.ratings import bucket_ratings, parse_ratings
from tests.frames import make_df, collect_tuples

# Synthetic lines, many deliberately malformed, mapped to the expected (title_id, bucket, verdict).
LINE_CASES = {
    "id\trating": ("id", None, "not_number"),
    "": (None, None, "short_line"),
    "c": (None, None, "short_line"),
    "a\t": ("a", None, "not_number"),
    "a\tNaN": ("a", None, "not_number"),
    "a\t7,5": ("a", None, "not_number"),
    "a\t7d": ("a", None, "not_number"),
    "a\t0.4": ("a", None, "out_of_range"),
    "a\t10.5": ("a", None, "out_of_range"),
    "a\t1e-999999999": ("a", None, "out_of_range"),
    "a\t1e99999999999999999999": ("a", None, "out_of_range"),
    "a\t0.4999999999999999994999999999999999999999999999": ("a", None, "out_of_range"),
    "a\t0.4999999999999999995": ("a", 1, "ok"),
    "a\t0.5": ("a", 1, "ok"),
    "a\t2.5": ("a", 3, "ok"),
    "a\t10.4": ("a", 10, "ok"),
    "a\t6.45": ("a", 6, "ok"),
    "a\t6.4999999": ("a", 6, "ok"),
    "a\t7.499999999999999999": ("a", 7, "ok"),
    "a\t 65e-1 ": ("a", 7, "ok"),
    f"a\t7{'0' * 60}e-60": ("a", 7, "ok"),
    '"a\t5.5\t3': ('"a', 6, "ok"),
    "\t7.0": ("", 7, "ok"),
}


@pytest.fixture
def lines(spark):
    return make_df(spark, [(line,) for line in LINE_CASES], "line_text string")


@pytest.fixture
def ratings(spark):
    rows = [("a", Decimal("0.5")), ("", Decimal(75)), ("b", None), (None, Decimal(5))]
    return make_df(spark, rows, "title_id string, rating decimal(38,18)")


def test_parse_ratings_assigns_id_bucket_and_validation_status(lines):
    parsed = collect_tuples(
        parse_ratings(lines, "keep"), "line_text", "title_id", "bucket", "verdict"
    )
    assert {row[0]: row[1:] for row in parsed} == LINE_CASES


def test_invalid_lines_can_be_dropped(lines):
    valid_lines = sorted(
        (line,) for line, (_, _, status) in LINE_CASES.items() if status == "ok"
    )
    assert collect_tuples(parse_ratings(lines, "drop"), "line_text") == valid_lines


def test_invalid_lines_raise_by_default_despite_downstream_filter(lines):
    with pytest.raises(SparkRuntimeException, match="invalid rating"):
        parse_ratings(lines).where("bucket = 7").count()


def test_bucket_ratings_keeps_drops_or_raises_on_invalid_rows(ratings):
    assert collect_tuples(bucket_ratings(ratings, "keep"), "verdict", "bucket") == [
        ("no_id", None),
        ("no_rating", None),
        ("ok", 1),
        ("out_of_range", None),
    ]
    assert collect_tuples(bucket_ratings(ratings, "drop"), "title_id", "bucket") == [
        ("a", 1)
    ]
    with pytest.raises(SparkRuntimeException, match="invalid rating"):
        bucket_ratings(ratings).collect()


def test_bucket_ratings_supports_custom_scale(ratings):
    assert collect_tuples(bucket_ratings(ratings, "drop", range(1, 101)), "bucket") == [
        (1,),
        (75,),
    ]


def test_parse_ratings_rejects_unknown_mode(lines):
    with pytest.raises(ValueError, match="on_invalid"):
        parse_ratings(lines, "ignore")
