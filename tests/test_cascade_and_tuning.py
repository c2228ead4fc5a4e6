import math

import pytest

from bitsieve.analyses.budget import share_bits
from bitsieve.analyses.cascade import build_cascade, get_cascade_members
from bitsieve.analyses.tuning import tune_filter_size
from bitsieve.sources.filter_table import load_filters
from tests.awkward import EDGE_CASE_IDS
from tests.bruteforce import ReferenceFilter, cascade_levels, shape
from tests.frames import make_df, collect_tuples

ROWS = [(f"mv{n}", (1, 2, 2, 7)[n % 4]) for n in range(1200)] + [
    (key, 9) for key in EDGE_CASE_IDS
] * 2
IDS = {key for key, _ in ROWS}
MEMBERS = {
    bucket: {key for key, key_bucket in ROWS if key_bucket == bucket}
    for bucket in (1, 2, 7, 9)
}


def test_saved_cascade_returns_exact_membership(spark, tmp_path):
    assert collect_tuples(
        build_cascade(make_df(spark, ROWS), str(tmp_path))
    ) == cascade_levels(MEMBERS)
    probe_df = make_df(
        spark, [(key, bucket) for key in IDS for bucket in (1, 2, 3, 7, 9)]
    )
    members = get_cascade_members(probe_df, load_filters(spark, str(tmp_path)))
    assert collect_tuples(members) == sorted(set(ROWS))


def test_cascade_stops_at_max_levels(spark, tmp_path, small_banks):
    levels = build_cascade(make_df(spark, ROWS), str(tmp_path), max_levels=2)
    assert collect_tuples(levels) == cascade_levels(MEMBERS, max_levels=2)


@pytest.mark.parametrize("max_tries", [2, 20])
def test_batched_tuning_matches_sequential_search(spark, max_tries):
    expected = []
    for bucket, members in MEMBERS.items():
        (m, k), negatives = shape(len(members), 0.7), IDS - members
        for attempt in range(1, max_tries + 1):
            reference = ReferenceFilter(members, m, k)
            fp_count = sum(key in reference for key in negatives)
            if (
                target_met := 10 * fp_count <= 7 * len(negatives)
            ) or attempt == max_tries:
                expected.append(
                    (bucket, attempt, m, k, len(negatives), fp_count, target_met)
                )
                break
            m += math.ceil(m / 50)
    assert (
        collect_tuples(tune_filter_size(make_df(spark, ROWS), 0.7, max_tries))
        == expected
    )


def test_bit_allocation_equalizes_marginal_gains(spark):
    demand = make_df(
        spark, [(100, 9000), (300, 9000), (500, 1), (100, 0)], "n bigint, misses bigint"
    )
    allocations = {
        (row.n, row.misses): row for row in share_bits(demand, [300]).collect()
    }
    gains = {
        key: row.misses * row.target_rate / row.n for key, row in allocations.items()
    }
    assert sum(row.bits for row in allocations.values()) == pytest.approx(3000)
    assert gains[100, 9000] == pytest.approx(gains[300, 9000])
    assert gains[500, 1] < gains[100, 9000]
    assert (allocations[500, 1].bits, allocations[100, 0].bits) == (500, 100)


def test_bits_per_entry_are_uniform_without_misses(spark):
    demand = make_df(spark, [(100, 0), (300, 0)], "n bigint, misses bigint")
    assert collect_tuples(share_bits(demand, [125]), "bits") == [(125.0,), (375.0,)]
    with pytest.raises(ValueError, match="budget"):
        share_bits(demand, [99])
