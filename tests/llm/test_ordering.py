import itertools

from pyspark.sql.functions import col

from bitsieve.llm.columns import running_sums
from bitsieve.llm.ordering import with_running_totals


def test_running_totals_reset_per_group_and_span_partitions(spark, many_partitions):
    rows = [(["hot", "hot", None, f"g{n % 28}"][n % 4], n, n % 5) for n in range(600)]
    df = spark.createDataFrame(rows, "name string, n long, amount long")
    result = with_running_totals(
        df, ["n"], {"before": col("amount")}, ["name"]
    ).collect()
    assert {row.n: row.before for row in result} == {
        n: sum(amount for other_name, _, amount in rows[:n] if other_name == name)
        for name, n, _ in rows
    }


def test_running_sums_handle_varying_array_lengths(spark):
    df = spark.createDataFrame(
        [(list(range(3, n)),) for n in range(3, 40)], "x array<int>"
    )
    for values, sums in df.select("x", running_sums(col("x"))).collect():
        assert sums == list(itertools.accumulate(values))
