import math

import pytest

from bitsieve.analyses.row_audits import audit_sample, audit_slices
from bitsieve.operators.audit import audit
from bitsieve.operators.counting import all_buckets, count_by_group
from bitsieve.operators.ratings import bucket_ratings
from tests.frames import make_df, collect_tuples


@pytest.fixture(scope="module")
def order_ratings(spark, data_root):
    """Derive ratings from sample orders, with unique IDs, a central peak and many rounding ties."""
    return bucket_ratings(
        spark.read.parquet(str(data_root / "sf0.01/orders.parquet")).selectExpr(
            "'tt' || lpad(string(o_orderkey), 7, '0') AS title_id",
            "(10 + o_orderkey % 46 + o_custkey % 46) * 0.1 AS rating",
        )
    )


@pytest.mark.parametrize(
    ("p", "scheme", "expected"),
    [
        (0.01, "murmur3", [139, 155, 166, 140, 97, 137, 124, 139, 133, 128]),
        (0.4, "murmur2", [5894, 5882, 5519, 5316, 4964, 4845, 5244, 5510, 5817, 6157]),
    ],
)
def test_false_positive_counts_match_known_values(
    order_ratings, either_way, p, scheme, expected
):
    result = audit(order_ratings, p, scheme)
    assert collect_tuples(result, "bucket", "false_positives") == list(
        enumerate(expected, 1)
    )


def test_id_in_two_buckets_counts_as_false_positive_in_both(spark):
    df = make_df(spark, [("a", 3), ("a", 8), ("a", 8), (None, 3), ("b", None)])
    assert collect_tuples(audit(df)) == [
        (3, 1, 10, 7, 2, 2, 1.0),
        (8, 2, 19, 7, 1, 1, 1.0),
    ]


def test_fp_rate_is_zero_for_empty_buckets_and_null_without_negatives(spark):
    df = make_df(spark, [("a", 1)])
    result = collect_tuples(
        audit(df, counts=count_by_group(df, domain=all_buckets(spark)))
    )
    assert result == [(1, 1, 10, 7, 0, 0, None)] + [
        (b, 0, 0, 0, 1, 0, 0.0) for b in range(2, 11)
    ]


def test_large_groups_match_theoretical_fp_rate(spark):
    df = spark.range(400_000).selectExpr("id AS customer", "string(id % 4) AS segment")
    for row in audit(df, key="customer", group="segment").collect():
        expected = (1 - math.exp(-row.k * row.n / row.m)) ** row.k
        assert row.fp_rate == pytest.approx(expected, rel=0.1)


def test_sliced_audit_matches_between_broadcast_and_shuffle(
    spark, order_ratings, request
):
    broadcast_result = collect_tuples(audit_slices(order_ratings, slices=3))
    request.getfixturevalue("small_banks")
    assert collect_tuples(audit_slices(order_ratings, slices=3)) == broadcast_result


def test_sampled_audit_approximates_full_audit(order_ratings):
    full_audit = {row.bucket: row for row in audit(order_ratings, p=0.2).collect()}
    estimates = audit_sample(order_ratings, 0.1, p=0.2).collect()
    assert len(estimates) == len(full_audit)
    for row in estimates:
        rate = full_audit[row.bucket].fp_rate
        assert row.negatives == full_audit[row.bucket].negatives
        assert abs(row.sampled - 0.1 * row.negatives) <= 5 * math.sqrt(
            0.09 * row.negatives
        )
        assert abs(row.rate_estimate - rate) <= 5 * math.sqrt(
            rate * (1 - rate) / row.sampled
        )


def test_sample_fraction_of_one_matches_full_audit(spark):
    df = make_df(spark, [("a", 3), ("a", 8), ("a", 8), ("", 8)])
    full_audit = collect_tuples(
        audit(df), "bucket", "negatives", "negatives", "false_positives", "fp_rate"
    )
    assert collect_tuples(audit_sample(df, 1.0)) == full_audit
