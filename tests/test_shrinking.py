import random

import pytest
from pyspark.sql.functions import lit

from bitsieve.jobs import shrinking
from bitsieve.operators.packed import filter_set_bits, pack_filters
from bitsieve.sources.quarantine import Quarantine
from tests.frames import PACKED_SCHEMA, make_df, collect_tuples


def packed_row(bucket, m, k, positions):
    words = [0] * -(-m // 64)
    for pos in positions:
        words[pos // 64] |= 1 << pos % 64
    return bucket, "murmur3", m, k, [word - (word >> 63 << 64) for word in words]


def reference_fold(bucket, m, k, positions, target_fp_rate):
    for divisor in (d for d in range(1, m + 1) if m % d == 0):
        folded = {pos % divisor for pos in positions}
        if divisor == m or (len(folded) / divisor) ** k <= target_fp_rate + 1e-12:
            return packed_row(bucket, divisor, k, folded)


@pytest.fixture
def shrink(spark, tmp_path):
    def run_shrink(rows, target_fp_rate=0.01):
        path = str(tmp_path / "filters")
        quarantine = Quarantine(str(tmp_path / "aside"))
        packed_df = make_df(spark, rows, PACKED_SCHEMA)
        shrunk_df = shrinking.shrink_filters(
            packed_df, ["bucket"], lit(target_fp_rate), path, quarantine
        )
        return collect_tuples(pack_filters(shrunk_df))

    return run_shrink


@pytest.mark.parametrize("target", [0.01, 0.4, 1.0])
def test_filters_fold_to_smallest_divisor_meeting_target_fp_rate(shrink, target):
    rng, cases = random.Random(1), []
    for m in (
        1,
        2,
        63,
        64,
        65,
        128,
        130,
        254,
        720,
        1009,
        4096,
        5040,
        2**15,
        3 * 2**15 + 6,
    ):
        patterns = [
            rng.sample(range(m), round(fill * m)) for fill in (0.01, 0.1, 0.3, 0.5, 1)
        ]
        # Add skewed bit patterns, where a prefix is not representative, and periodic patterns.
        patterns += [
            [m - 1],
            range(m // 4),
            range(m - m // 4, m),
            range(0, m, 2),
            range(1, m, 5),
        ]
        cases += [(m, k, positions) for positions in patterns for k in (1, 7, 30)]
    rows = [packed_row(bucket, *case) for bucket, case in enumerate(cases)]
    expected = [
        reference_fold(bucket, *case, target) for bucket, case in enumerate(cases)
    ]
    assert shrink(rows, target) == expected


def test_unshrinkable_filters_are_not_exploded_into_bit_positions(shrink, monkeypatch):
    position_dfs = []

    def spy_filter_set_bits(packed, key_cols):
        position_dfs.append(filter_set_bits(packed, key_cols))
        return position_dfs[-1]

    monkeypatch.setattr(shrinking, "filter_set_bits", spy_filter_set_bits)
    rows = [
        packed_row(n, 5005, 7, random.Random(n).sample(range(5005), n))
        for n in (2400, 4000)
    ]
    assert shrink(rows) == rows
    assert [df.count() for df in position_dfs] == [0, 0]


def test_rows_with_same_key_are_folded_together(shrink):
    # The first shard folds to 2 bits and the second to 4; their union exceeds the target rate at both sizes.
    shards = [
        packed_row(1, 128, 7, range(0, 128, 2)),
        packed_row(1, 128, 7, range(1, 128, 4)),
    ]
    duplicates = [
        packed_row(2, 128, 7, range(0, 128, 2)),
        packed_row(3, 67, 7, range(30)),
    ] * 2
    with_empty_filter = [packed_row(4, 128, 7, []), packed_row(4, 128, 7, range(100))]
    assert shrink(shards + duplicates + with_empty_filter) == [
        packed_row(1, 128, 7, [pos for pos in range(128) if pos % 4 < 3]),
        packed_row(2, 2, 7, [0]),
        packed_row(3, 67, 7, range(30)),
        packed_row(4, 1, 7, [0]),
    ]


def test_shrink_handles_null_key_empty_and_invalid_filters(spark, shrink, tmp_path):
    edge_cases = [
        packed_row(None, 128, 7, [5]),
        packed_row(1, 0, 0, []),
        packed_row(2, 128, 7, []),
    ]
    # Synthetic corrupt filters.
    invalid_rows = [
        (3, "murmur3", 4, 1, [16]),
        (4, "murmur3", 64, 1, [None]),
        (5, None, 64, 1, None),
    ]
    assert shrink(edge_cases + invalid_rows) == [
        packed_row(None, 128, 7, []),
        packed_row(1, 0, 0, []),
        packed_row(2, 1, 7, []),
    ]
    assert collect_tuples(spark.read.parquet(str(tmp_path / "aside"))) == invalid_rows
    assert shrink([]) == []
