"""Test behavior that affects cluster execution: scans, shuffles, broadcasts and checkpoints."""

from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from bitsieve.operators.audit import audit
from bitsieve.operators.probe import might_contain
from bitsieve.plans import skew
from bitsieve.plans.materialize import (
    BANK_BYTES_CONF,
    checkpoint_with_metric,
    collect_if_small,
    materialize_with_size,
    localize_or_checkpoint,
    get_shared_dir,
)
from bitsieve.plans.routing import cogroup_with_filters
from bitsieve.plans.skew import join_salted, repartition_if_small
from bitsieve.queries.inputs import (
    build_default_bucket_filters,
    read_valid_dump_rows,
    read_valid_ratings,
)
from tests.frames import SHAPES_SCHEMA, make_df, collect_tuples


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test."""
    overrides = {}

    def set_conf(values: dict) -> None:
        overrides.update(values)
        for key, value in values.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overrides:
        spark.conf.unset(key)


def test_audit_prunes_columns_pushes_predicates_and_avoids_cross_joins(
    spark, awkward_dir, plan_of
):
    plan = plan_of(audit(read_valid_ratings(spark, awkward_dir)))
    assert "ReadSchema: struct<title_id:string,rating:decimal(38,18)>" in plan
    assert "GreaterThanOrEqual(rating" in plan
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


def test_probing_small_filters_avoids_shuffle(spark, awkward_dir, plan_of):
    probed_df = might_contain(
        read_valid_dump_rows(spark, awkward_dir),
        build_default_bucket_filters(spark, awkward_dir),
    )
    plan = plan_of(probed_df.where("might_contain"))
    assert "Exchange" not in plan
    assert plan.count(") ArrowEvalPython") == plan.count("regexp_extract") == 1


def test_only_dataframes_within_byte_limit_are_collected(spark, settings, monkeypatch):
    settings({BANK_BYTES_CONF: 3 * 4096})
    assert collect_if_small(spark.range(50))[1].num_rows == 50
    monkeypatch.setattr(
        type(spark.range(1)), "toArrow", Mock(side_effect=AssertionError)
    )
    for large_expr in (
        "repeat('x', 20000)",
        "sequence(1, 9000)",
        "map(1, struct(repeat('x', 20000)))",
    ):
        assert (
            collect_if_small(spark.range(1).selectExpr(f"{large_expr} AS value"))[1]
            is None
        )
    assert localize_or_checkpoint(spark.range(1000)).count() == 1000


def test_materialize_with_size_runs_single_job(spark):
    sc = spark.sparkContext
    sc.setJobGroup("measuring", "")
    df, size_bytes = materialize_with_size(
        spark.range(1000, numPartitions=5).selectExpr("repeat('x', 500) AS x")
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert df.count() == 1000 and 500_000 < size_bytes < 700_000
    assert len(sc.statusTracker().getJobIdsForGroup("measuring")) == 1


@pytest.mark.parametrize(
    "query",
    [
        "SELECT * FROM range(0)",
        "SELECT * FROM range(100) WHERE false",
        "SELECT DISTINCT id FROM range(100) WHERE hash(id) = 0",
        "SELECT * FROM range(0, 1000, 1, 4) ORDER BY hash(id)",
        "SELECT * FROM range(0, 1000, 1, 4) ORDER BY hash(id) LIMIT 10",
        "SELECT id FROM range(1000) JOIN range(0, 1000, 3) USING (id) UNION ALL SELECT 7",
    ],
)
def test_metric_matches_aggregate_of_checkpointed_rows(spark, query):
    checkpointed_df, total = checkpoint_with_metric(spark.sql(query), F.sum("id"))
    assert total == checkpointed_df.agg(F.sum("id")).first()[0]


@pytest.mark.parametrize(("on", "visits"), [(["bucket"], 1), ([], 3)])
def test_cogroup_sizes_stay_bounded_under_key_skew(spark, settings, on, visits):
    budget_bytes = 2**18
    settings({BANK_BYTES_CONF: budget_bytes})
    skewed_df = spark.range(900_000, numPartitions=60).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "int(id % 3) AS bucket"
    )
    shapes = make_df(
        spark,
        [(bucket, "murmur3", 8 * budget_bytes, 1) for bucket in range(3)],
        SHAPES_SCHEMA,
    )

    def measure_group(batches, group_shapes):
        yield pa.record_batch(
            {"rows": [sum(map(len, batches))], "filters": [len(group_shapes)]}
        )

    schema = StructType.fromDDL("rows bigint, filters bigint")
    row_counts, filter_counts = zip(
        *collect_tuples(
            cogroup_with_filters(skewed_df, shapes, "key", on, measure_group, schema)
        )
    )
    assert sum(row_counts) == 900_000 * visits
    assert max(row_counts) < 100_000
    assert set(filter_counts) == {1}
    assert (
        sum(filter_counts) * budget_bytes < 900_000 * 32
    ), "the filters' copies outweigh the rows"


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    facts = spark.range(1_500_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 1000, 1)) AS key"
    )
    lookup = spark.range(500).selectExpr("int(id) AS key", "id + 1 AS value")

    joined = join_salted(facts, lookup, ["key"], "left").withColumn(
        "task", spark_partition_id()
    )
    partition_counts = localize_or_checkpoint(
        joined.groupBy("key", "value", "task").count()
    )
    expected_counts = facts.join(lookup, "key", "left").groupBy("key", "value").count()
    assert collect_tuples(
        partition_counts.groupBy("key", "value").sum("count")
    ) == collect_tuples(expected_counts)
    assert partition_counts.where("key = 0").count() >= 3


def test_all_keys_exceeding_average_partition_size_are_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(skew, "shuffle_partitions", lambda _: 2000)
    hot_keys = skew._find_hot_keys(
        spark.range(300_000).selectExpr("id % 1500 AS _digest")
    )
    assert collect_tuples(hot_keys) == [(key, 2) for key in range(1500)]


def test_only_small_inputs_are_repartitioned(spark, plan_of):
    assert "RoundRobin" in plan_of(
        repartition_if_small(spark.range(1000, numPartitions=1))
    )
    assert "Exchange" not in plan_of(repartition_if_small(spark.range(10**12)))


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_dir(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
