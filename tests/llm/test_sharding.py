import itertools
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct

from bitsieve.llm.queries import shard_documents
from bitsieve.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from tests.llm.samples import with_conflicting_columns


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    cells = list(itertools.product(range(2**bits), repeat=axes))
    df = spark.createDataFrame(cells, ", ".join(f"x{n} int" for n in range(axes)))
    curve = sorted(
        df.select(hilbert_index([*map(col, df.columns)], bits), "*").collect()
    )
    assert [row[0] for row in curve] == list(range(len(cells)))
    for previous, current in itertools.pairwise(curve):
        assert sum(abs(a - b) for a, b in zip(previous[1:], current[1:])) == 1


def test_document_shards_are_balanced_and_in_hilbert_order(
    spark, corpus_dir, documents
):
    rows = sorted(
        shard_documents(spark, corpus_dir).collect(), key=lambda x: (x.shard, x.slot)
    )
    counts = Counter(row.shard for row in rows)
    assert (
        sorted(counts) == list(range(16))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert_contiguous_slots(rows)
    assert rows == sorted(rows, key=lambda row: (row.curve_index, row.doc_id))
    texts = {doc_id: (row["text"] or "").encode() for doc_id, row in documents.items()}
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }


def test_shard_sizes_are_balanced_with_nulls_duplicates_and_skew(
    spark, many_partitions
):
    rows = [(n, "hot", 1.0, n % 9) for n in range(200)] + [
        (None, None, None, None)
    ] * 30
    rows += [(n, f"s{n % 7}", float("nan") if n % 5 else -n / 3, 5) for n in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, source string, x double, bytes long")
    result = assign_hilbert_shards(
        with_conflicting_columns(df), ["source", "x"], 7, col("bytes")
    )
    result = result.collect()
    assert len(result) == len(rows) and {row.row for row in result} == {"clash"}
    assert_contiguous_slots(result)
    sizes = [
        sum(row.bytes or 1 for row in result if row.shard == shard)
        for shard in range(7)
    ]
    assert all(abs(size - sum(sizes) / 7) <= 8 for size in sizes)


def test_written_shards_are_clustered_on_every_dimension(spark, tmp_path):
    grid = spark.range(64 * 64).selectExpr(
        "id AS doc_id", "id % 64 AS x", "exp(id div 64) AS y"
    )
    write_shards(with_conflicting_columns(grid), f"{tmp_path}/shards", ["x", "y"], 16)
    stats = spark.read.parquet(f"{tmp_path}/shards").groupBy("shard")
    stats = stats.agg(F.count("*"), countDistinct("x"), countDistinct("y")).collect()
    assert sorted(map(tuple, stats)) == [(shard, 256, 16, 16) for shard in range(16)]


def test_empty_input_returns_no_shards(spark, empty_dir):
    assert shard_documents(spark, empty_dir).collect() == []
