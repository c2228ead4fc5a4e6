from bitsieve.analyses.lookups import find_candidate_buckets
from bitsieve.operators.build import filters_for
from tests.awkward import EDGE_CASE_IDS
from tests.bruteforce import build_sized_filter
from tests.frames import make_df, count_shuffled_records, collect_tuples

LOOKUPS_SCHEMA = "lookup_id bigint, title_id string"
BUCKETS = (1, 2, 10)
RATED = [(f"mv{n % 8000}", BUCKETS[n % 3]) for n in range(12_000)]
RATED += [(key, 2) for key in EDGE_CASE_IDS] * 2


def candidates(spark, lookups, ratings):
    ratings = make_df(spark, ratings)
    return find_candidate_buckets(
        make_df(spark, lookups, LOOKUPS_SCHEMA), ratings, filters_for(ratings)
    )


def test_candidates_with_nulls_duplicates_and_a_hot_key(spark, either_way):
    keys = [f"mv{n}" for n in range(0, 12_000, 20)] + [*EDGE_CASE_IDS] + ["hot"] * 200
    lookups = [
        *enumerate(keys),
        (None, "mv0"),
        (None, "other"),
        (1, "other"),
        (2, None),
    ] * 2
    references = {
        n: build_sized_filter(key for key, bucket in RATED if bucket == n)
        for n in BUCKETS
    }
    distinct_lookups = set(lookups)
    members = set(RATED)
    assert collect_tuples(candidates(spark, lookups, RATED)) == [
        (
            key,
            sum(lookup_key == key for _, lookup_key in distinct_lookups),
            [n for n in BUCKETS if key in references[n]],
            [n for n in BUCKETS if (key, n) in members],
        )
        for key in sorted({*keys, "other"})
    ]


def test_candidates_with_empty_ratings_or_lookups(spark):
    assert collect_tuples(candidates(spark, [(1, "mv1")], [])) == [("mv1", 1, [], [])]
    assert collect_tuples(candidates(spark, [], RATED)) == []


def test_aggregated_ids_are_not_reshuffled(spark):
    lookups = [(n, f"mv{n}") for n in range(1000)]
    ratings = RATED[:100]
    assert count_shuffled_records(candidates(spark, lookups, ratings)) <= 2 * len(
        lookups
    ) + len(ratings)
