import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from bitsieve.functions.formulas import max_num_hashes
from bitsieve.operators.counting import (
    all_buckets,
    count_by_group,
    with_negative_counts,
    order_by_group,
)
from bitsieve.operators.sizing import (
    attach_params,
    size_filters,
    size_from_distinct_estimate,
)
from tests import bruteforce
from tests.frames import SHAPES_SCHEMA, make_df, collect_tuples


@pytest.mark.parametrize(
    ("p", "bits", "k"),
    [(0.01, [10, 19, 96, 9585, 9585058], 7), (0.4, [2, 4, 19, 1907, 1907139], 1)],
)
def test_filter_sizes_match_known_values(spark, p, bits, k):
    counts = make_df(spark, [(n,) for n in (0, 1, 2, 10, 1000, 10**6)], "n bigint")
    assert collect_tuples(size_filters(counts, p), "m", "k") == [
        (0, 0),
        *((m, k) for m in bits),
    ]


def test_high_fp_rate_yields_at_least_one_bit_and_one_hash(spark):
    assert collect_tuples(
        size_filters(make_df(spark, [(3,)], "n bigint"), 0.99), "m", "k"
    ) == [(1, 1)]


@pytest.mark.parametrize("p", [0.0, 1.0, -0.1, float("nan")])
def test_rejects_invalid_fp_rates(spark, p):
    with pytest.raises(ValueError, match="rate"):
        size_filters(make_df(spark, [(3,)], "n bigint"), p)


def test_rejects_filter_size_exceeding_hash_range(spark):
    with pytest.raises(SparkRuntimeException, match="too large"):
        size_filters(make_df(spark, [(225_000_000,)], "n bigint")).collect()


@settings(database=None)
@given(st.integers(1, 10**8), st.floats(1e-30, 0.999))
def test_max_num_hashes_is_upper_bound(n, p):
    assert bruteforce.shape(n, p)[1] <= max_num_hashes(p)


def test_counts_include_all_buckets_in_numeric_order(spark):
    df = make_df(spark, [("a", 10), ("a", 10), ("b", 9), ("c", None)])
    counts = with_negative_counts(count_by_group(df, domain=all_buckets(spark)))
    expected = [(bucket, 0, 3, 3) for bucket in range(1, 9)] + [
        (9, 1, 3, 2),
        (10, 2, 3, 1),
    ]
    assert [tuple(row) for row in order_by_group(counts).collect()] == expected


def test_attach_params_joins_filter_shape_by_group(spark, either_way):
    df = make_df(spark, [("a", 1), ("a", 1), ("b", 2), ("c", 3), ("d", None)])
    shapes = make_df(
        spark, [(1, "murmur3", 19, 7), (2, "murmur2", 2, 1)], SHAPES_SCHEMA
    )
    result = collect_tuples(attach_params(df, shapes), "title_id", "m", "k")
    assert result == [("a", 19, 7), ("a", 19, 7), ("b", 2, 1)]


def test_size_from_distinct_estimate(spark):
    duplicates_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS title_id", "1 AS bucket"
    )
    df = duplicates_df.union(
        make_df(spark, [("", 2), ("", 2), (None, 2), (None, 3), ("a", None)])
    )
    large, small = sorted(size_from_distinct_estimate(df).collect())
    assert (large.n, large.m_by_rows) == (600_000, bruteforce.shape(600_000, 0.01)[0])
    assert large.distinct_estimate == pytest.approx(200_000, rel=0.03)
    assert (large.m, large.k) == bruteforce.shape(large.distinct_estimate, 0.01)
    assert (small.n, small.distinct_estimate, small.m) == (2, 1, 10)
