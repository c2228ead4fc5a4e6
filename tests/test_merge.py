import pytest
from pyspark.errors import SparkRuntimeException

from bitsieve.operators.build import (
    build_filters,
    build_partial_filters,
    filters_from_positions,
)
from bitsieve.operators.contents import (
    compare_filters,
    explode_filter_words,
    explode_set_bit_positions,
)
from bitsieve.operators.merge import merge_filters, cumulative_union
from bitsieve.operators.packed import unite_by_shape
from bitsieve.operators.probe import Sieve
from bitsieve.plans.materialize import checkpoint
from tests.bruteforce import ReferenceFilter
from tests.frames import (
    KEYED_SCHEMA,
    PACKED_SCHEMA,
    SHAPES_SCHEMA,
    checksum_by_group,
    make_df,
    count_shuffled_records,
    collect_tuples,
)

ROWS = [(f"mv{n % 250}", n % 2 + 1, n % 3) for n in range(300)]
TWO_SHAPES = [(1, "murmur3", 40_000, 3), (2, "murmur2", 500, 2)]


@pytest.fixture(scope="module")
def shards(spark):
    df = make_df(spark, ROWS, f"{KEYED_SCHEMA}, shard int")
    return checkpoint(
        build_partial_filters(df, make_df(spark, TWO_SHAPES, SHAPES_SCHEMA), "shard")
    )


def test_merged_shards_match_full_build_in_any_grouping(spark, shards):
    expected = collect_tuples(
        build_filters(make_df(spark, ROWS), make_df(spark, TWO_SHAPES, SHAPES_SCHEMA))
    )
    a, b, c = (shards.where(f"shard = {shard}").drop("shard") for shard in range(3))
    assert collect_tuples(merge_filters(shards.drop("shard"))) == expected
    assert collect_tuples(merge_filters(c, merge_filters(b, a, a))) == expected


def test_compare_filters_detects_missing_keys_and_buckets(shards):
    full_df = merge_filters(shards.drop("shard"))
    partial_df = merge_filters(shards.where("bucket = 1 OR shard > 0").drop("shard"))
    assert collect_tuples(compare_filters(full_df, partial_df)) == [
        (1, True),
        (2, False),
    ]
    assert collect_tuples(compare_filters(full_df.where("bucket = 2"), full_df)) == [
        (1, False),
        (2, True),
    ]


def test_shard_bits_match_reference_filter(shards):
    reference = ReferenceFilter(
        (key for key, *bucket_shard in ROWS if bucket_shard == [1, 0]), 40_000, 3
    )
    positions = explode_set_bit_positions(
        explode_filter_words(shards.where("bucket = 1 AND shard = 0"))
    )
    assert collect_tuples(positions, "pos") == sorted(zip(reference.bits))


def test_filters_round_trip_through_bit_positions(spark, shards):
    filters = shards.where("shard = 0").drop("shard")
    positions = explode_set_bit_positions(explode_filter_words(filters))
    restored = filters_from_positions(
        positions, make_df(spark, TWO_SHAPES, SHAPES_SCHEMA)
    )
    assert collect_tuples(restored) == collect_tuples(filters)


def test_sieve_rejects_unmerged_shards(shards):
    with pytest.raises(ValueError, match="repeated"):
        Sieve(shards.drop("shard"))


@pytest.mark.parametrize(
    "other", [("murmur2", 100, 3), ("murmur3", 101, 3), ("murmur3", 100, 4)]
)
def test_merge_rejects_mismatched_shapes(spark, other):
    df = make_df(spark, [("a", 1)])
    shape_dfs = (
        make_df(spark, [(1, *shape)], SHAPES_SCHEMA)
        for shape in (("murmur3", 100, 3), other)
    )
    with pytest.raises(SparkRuntimeException, match="cannot merge"):
        merge_filters(
            *(build_filters(df, shape_df) for shape_df in shape_dfs)
        ).collect()


@pytest.mark.parametrize(
    ("options", "covered"),
    [
        ({}, [{0}, {0, 1}, {0, 1, 2}]),
        ({"inclusive": False}, [set(), {0}, {0, 1}]),
        ({"descending": True}, [{0, 1, 2}, {1, 2}, {2}]),
    ],
)
def test_cumulative_union(shards, options, covered):
    union_df = (
        cumulative_union(shards, "shard", **options).where("bucket = 1").drop("bucket")
    )
    key_lists = (
        [key for key, bucket, shard in ROWS if bucket == 1 and shard in shard_ids]
        for shard_ids in covered
    )
    expected = [ReferenceFilter(keys, 40_000, 3).checksum() for keys in key_lists]
    assert checksum_by_group(union_df) == dict(enumerate(expected))


def test_packed_filters_are_shuffled_by_page_not_by_word(spark):
    num_words = 10 * 512 + 3
    rows = [
        (1, "murmur3", 64 * num_words, 7, [n << shift for n in range(num_words)])
        for shift in (0, 20)
    ]
    union_df = unite_by_shape(
        make_df(spark, rows + [(2, "murmur2", 0, 0, [])] * 3, PACKED_SCHEMA), ["bucket"]
    )
    assert count_shuffled_records(union_df) < 50
    expected = [(2, [n | n << 20 for n in range(num_words)]), (3, [])]
    assert collect_tuples(union_df, "inputs", "words") == expected
