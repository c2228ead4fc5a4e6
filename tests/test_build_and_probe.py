from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import lit

from bitsieve.functions.hashing import hash_chain
from bitsieve.operators.build import build_filters, filters_for, build_nonzero_pages
from bitsieve.operators.packed import pack_filters
from bitsieve.operators.probe import Sieve, might_contain
from tests.awkward import EDGE_CASE_IDS
from tests.bruteforce import ReferenceFilter, build_sized_filter
from tests.frames import (
    SHAPES_SCHEMA,
    checksum_by_group,
    make_df,
    count_shuffled_records,
    collect_tuples,
)

# In order: multi-page, exactly one page, single-bit, high hash count, zero-bit and unused filters.
MIXED_SHAPES = [
    (1, "murmur3", 100_001, 7),
    (2, "murmur2", 32_768, 2),
    (3, "murmur2", 1, 1),
    (4, "murmur3", 3_000, 40),
    (5, "murmur3", 0, 0),
    (9, "murmur3", 70_000, 3),
]
ROWS = [(f"mv{n}", n % 6 + 1) for n in range(900)] + [(key, 2) for key in EDGE_CASE_IDS]
ROWS += [("hot", 1)] * 450
NULL_ROWS = [(None, 1), ("mv1", None)]
REFERENCE_FILTERS = {
    bucket: ReferenceFilter(
        (key for key, key_bucket in ROWS if key_bucket == bucket), m, k, scheme
    )
    for bucket, scheme, m, k in MIXED_SHAPES
}


def build_mixed_filters(spark, partitions=3):
    df = make_df(spark, ROWS + NULL_ROWS).repartition(partitions)
    return build_filters(df, make_df(spark, MIXED_SHAPES, SHAPES_SCHEMA))


@pytest.mark.parametrize(
    ("scheme", "words"),
    [
        ("murmur3", [4503599761605632, 201360128]),
        ("murmur2", [36046423565008896, 268701728]),
    ],
)
def test_packed_words_match_known_values(spark, scheme, words):
    df = make_df(spark, [(f"tt000000{n}", 1) for n in (1, 2, 3)])
    filters = build_filters(df, make_df(spark, [(1, scheme, 100, 3)], SHAPES_SCHEMA))
    assert collect_tuples(pack_filters(filters)) == [(1, scheme, 100, 3, words)]


@pytest.mark.parametrize("partitions", [1, 7])
def test_bits_do_not_depend_on_partitioning(spark, either_way, partitions):
    expected = {bucket: ref.checksum() for bucket, ref in REFERENCE_FILTERS.items()}
    assert checksum_by_group(build_mixed_filters(spark, partitions)) == expected


def test_probe_results_match_reference_filters(spark, either_way):
    sieve = Sieve(build_mixed_filters(spark))
    probes = ROWS + [(f"other{n}", n % 11) for n in range(900)]
    df = make_df(spark, probes + NULL_ROWS, "title_id string, bucket bigint")

    expected = [
        (key, bucket, key in REFERENCE_FILTERS.get(bucket, ()))
        for key, bucket in probes
    ]
    expected += [(*row, None) for row in NULL_ROWS]
    assert Counter(collect_tuples(sieve.might_contain(df))) == Counter(expected)

    keys = [key for key, _ in probes] + ["mv1"]
    hits = sorted(
        (key, bucket)
        for key in keys
        for bucket, ref in REFERENCE_FILTERS.items()
        if key in ref
    )
    assert collect_tuples(sieve.hits(df), "title_id", "hit.bucket") == hits


def test_distinguishes_missing_filter_from_empty_filter(spark, either_way):
    probe_df = make_df(spark, [("mv4", 5), ("mv5", 6)], "title_id string, asked int")
    result = Sieve(build_mixed_filters(spark)).might_contain(
        probe_df, asked={"bucket": "asked"}, without_filter=None
    )
    assert collect_tuples(result) == [("mv4", 5, False), ("mv5", 6, None)]


def test_supports_mixed_key_and_group_column_types(spark, either_way):
    noon = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
    rows = [
        (n, ["", "é", "Film"][n % 3], date(2025, 2, n % 2 + 1), noon) for n in range(60)
    ]
    visits = make_df(spark, rows, "user bigint, kind string, day date, hour timestamp")
    filters = filters_for(visits, key="user", groups=["kind", "day", "hour"])
    result = might_contain(visits, filters, "user")
    assert collect_tuples(result) == [(*row, True) for row in collect_tuples(visits)]


def test_builds_single_filter_without_group_columns(spark, either_way):
    keys = [f"mv{n}" for n in range(8000)]
    df = make_df(spark, [(key,) for key in keys], "title_id string")
    reference = build_sized_filter(keys[:4000])
    filters = filters_for(df.where("int(substring(title_id, 3)) < 4000"), groups=[])
    assert dict(collect_tuples(might_contain(df, filters))) == {
        key: key in reference for key in keys
    }


def test_supports_prehashed_keys(spark, either_way):
    df = make_df(spark, ROWS + NULL_ROWS).withColumn(
        "hashes", hash_chain("title_id", "murmur3", 7)
    )
    filters = build_filters(
        df, make_df(spark, MIXED_SHAPES[:1], SHAPES_SCHEMA), key="hashes"
    )
    assert checksum_by_group(filters) == {1: REFERENCE_FILTERS[1].checksum()}


def test_sieve_built_from_empty_input_matches_nothing(spark):
    df = make_df(spark, [("a", 1)])
    sieve = Sieve(filters_for(df.where(lit(False))))
    assert collect_tuples(sieve.might_contain(df)) == [("a", 1, False)]
    assert collect_tuples(sieve.hits(df, outer=True)) == [("a", 1, None)]


def test_outer_hits_emit_one_null_row_only_when_no_filter_matches(spark, either_way):
    members = [(f"mv{n}", n % 3) for n in range(12_000)]
    references = [
        build_sized_filter([key for key, _ in members[bucket::3]])
        for bucket in range(3)
    ]
    probes = [(f"mv{n}",) for n in range(11_900, 12_100)] * 2 + [(None,)]
    sieve = Sieve(filters_for(make_df(spark, members)))
    result = sieve.hits(make_df(spark, probes, "title_id string"), outer=True)
    assert Counter(collect_tuples(result, "title_id", "hit.bucket")) == Counter(
        (key, bucket)
        for (key,) in probes
        for bucket in [n for n in range(3) if key and key in references[n]] or [None]
    )


def test_hits_as_list_returns_one_row_per_input_row(spark, either_way):
    members = [(f"mv{n % 8000}", n % 3) for n in range(12_000)]
    references = [
        build_sized_filter([key for key, _ in members[bucket::3]])
        for bucket in range(3)
    ]
    probes = [(f"mv{n}",) for n in range(0, 10_000, 50)] * 2 + [(None,)]
    sieve = Sieve(filters_for(make_df(spark, members)))
    result = sieve.hits(make_df(spark, probes, "title_id string"), as_list=True)
    hit_rows = collect_tuples(result, "title_id", "hits.bucket")
    assert Counter((key, *sorted(buckets)) for key, buckets in hit_rows) == Counter(
        (key, *(n for n in range(3) if key and key in references[n]))
        for (key,) in probes
    )


def test_one_key_shuffles_at_most_k_pages_of_a_large_filter(spark):
    shapes = make_df(
        spark, [(bucket, "murmur3", 10**8, 7) for bucket in (1, 2)], SHAPES_SCHEMA
    )
    pages = build_nonzero_pages(make_df(spark, [("new", 1)]), shapes)
    assert 0 < count_shuffled_records(pages) == pages.count() <= 7
