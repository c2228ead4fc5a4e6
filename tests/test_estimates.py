import pytest

from bitsieve.analyses import estimates
from tests.frames import make_df, collect_tuples


@pytest.mark.parametrize("slice_bits", [2**26, 2**16])
def test_running_cardinality_is_within_tolerance_for_one_or_many_slices(
    spark, slice_bits
):
    df = spark.range(600_000).selectExpr(
        "int(id div 200000) AS day", "'mv' || (id - id div 200000 * 150000) AS title_id"
    )
    sketches = estimates.build_cardinality_sketches(df, ["day"], slice_bits=slice_bits)
    _, daily, running = zip(
        *collect_tuples(estimates.estimate_running_cardinality(sketches, "day"))
    )
    assert daily == pytest.approx([200_000] * 3, rel=0.015)
    assert running == pytest.approx([200_000, 250_000, 300_000], rel=0.015)
    assert running[0] == daily[0]


def test_estimates_overlap_of_intersecting_disjoint_and_empty_sets(spark):
    old = [(f"mv{n}", 1) for n in range(3000)] * 2 + [("a", 2), ("", 3)]
    new = [(f"mv{n}", 1) for n in range(2000, 6000)] + [("b", 2), ("c", 4), (None, 5)]
    expected = [
        (1, 3000, 4000, 6000, 1000),
        (2, 1, 1, 2, 0),
        (3, 1, 0, 1, 0),
        (4, 0, 1, 1, 0),
    ]
    result = collect_tuples(
        estimates.estimate_overlap(make_df(spark, old), make_df(spark, new))
    )
    assert result == [pytest.approx(row, abs=0.01 * row[3]) for row in expected]
