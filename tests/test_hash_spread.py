from collections import Counter
from functools import cache
from itertools import count

import pytest

from bitsieve.analyses import tuning
from bitsieve.functions.murmur import SCHEMES
from tests.awkward import EDGE_CASE_IDS
from tests.bruteforce import ReferenceFilter, reference_hash_chain
from tests.frames import make_df, count_shuffled_records, collect_tuples


def ids_of(spark, keys):
    return make_df(spark, [(key,) for key in keys], "title_id string")


@cache
def colliding_ids() -> list[str]:
    key_by_hash = {}
    for key in (f"mv{n}" for n in count()):
        first_key = key_by_hash.setdefault(
            reference_hash_chain(key, "murmur3", 1)[0], key
        )
        if first_key != key:
            return [first_key, key]


@pytest.mark.parametrize("cut_cells", [False, True])
def test_hash_uniformity_with_null_duplicate_and_colliding_ids(
    spark, monkeypatch, cut_cells
):
    if cut_cells:
        monkeypatch.setattr(tuning, "_HASHES_PER_SET", 9)
    keys = (
        [f"mv{n}" for n in range(400)]
        + ["hot"] * 100
        + [*EDGE_CASE_IDS] * 2
        + colliding_ids()
    )
    expected, mean = [], len(keys) / 10
    for scheme in SCHEMES:
        for i in (1, 2, 3):
            hashes = {reference_hash_chain(key, scheme, i)[-1] for key in keys}
            counts = Counter(
                ReferenceFilter([], 10, i, scheme).positions(key)[-1] for key in keys
            )
            chi_square = pytest.approx(
                sum((counts[n] - mean) ** 2 / mean for n in range(10))
            )
            expected.append(
                (scheme, i, len(keys), len(hashes), max(counts.values()), chi_square)
            )
    result = tuning.check_hash_uniformity(
        ids_of(spark, [*keys, None]), steps=3, cells=10
    )
    assert collect_tuples(result) == expected


@pytest.mark.parametrize("keys", [[], [None]])
def test_empty_or_null_input_returns_one_row_per_scheme_and_step(spark, keys):
    result = tuning.check_hash_uniformity(ids_of(spark, keys), steps=2)
    assert collect_tuples(result) == [
        (scheme, i, 0, 0, 0, None) for scheme in SCHEMES for i in (1, 2)
    ]


def test_hashes_are_aggregated_before_shuffle(spark):
    keys = [f"mv{n}" for n in range(5000)]
    assert count_shuffled_records(
        tuning.check_hash_uniformity(ids_of(spark, keys), cells=10)
    ) < len(keys)
