import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from bitsieve.llm.mixing import mix_sources, named_weights, prose_quality
from bitsieve.llm.queries import mix_document_sources, build_production_mix
from tests.llm.samples import random_text, make_text_df, with_conflicting_columns


def reference_targets(sizes):
    """Allocate the total size by weight, capping sources at 3x and redistributing the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(weights.values())
        over_cap = {
            x: 3 * sizes[x] for x in weights if scale * weights[x] > 3 * sizes[x]
        }
        if not over_cap:
            return capped | {name: scale * weight for name, weight in weights.items()}
        capped |= over_cap
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def assert_meets_targets(rows):
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (x.source_size, x.target) == (sizes[source], pytest.approx(target))
            for x in source_rows
        )
        assert (
            abs(sum(x.taken for x in source_rows) - target)
            <= max(x.size for x in source_rows) / 2 + 1e-6
        )
        epochs = target // max(sizes[source], 1)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}


def test_mix_meets_targets_regardless_of_partitioning(
    spark, corpus_dir, documents, many_partitions
):
    rows = mix_document_sources(spark, corpus_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
        for doc_id, row in documents.items()
    }
    assert_meets_targets(rows)
    repartitioned_mix = build_production_mix(
        spark.read.parquet(f"{corpus_dir}/documents.parquet").repartition(5)
    )
    assert dict(repartitioned_mix.select("doc_id", "taken").collect()) == {
        x.doc_id: x.taken for x in rows
    }


def test_caps_redistribute_across_skewed_empty_and_null_sources(spark):
    doc_counts = {
        "a": 1,
        "b": 300,
        "c": 12,
        "d": 40,
        "é": 2,
        "😀": 30,
        "￿": 9,
        "": 3,
        None: 20,
    }
    rows = [
        (n, random_text(n % 9, n), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [(None, None, "void"), (None, "x y", "b"), (None, "x y", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    result = build_production_mix(with_conflicting_columns(docs)).collect()
    assert len(result) == len(rows)
    assert_meets_targets(result)


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id < 100, 'unnamed', 'web') source"
    )
    quality = lit([1.0, 3.0, None, float("nan")])[col("doc_id") % 4]
    mix = mix_sources(docs, named_weights({"web": 1}), lit(1), quality, share=0.025)
    sampled_ids = [row.doc_id for row in mix.where("copies > 0").collect()]
    group_counts = Counter(doc_id % 4 for doc_id in sampled_ids)
    assert len(sampled_ids) == 1000 and min(sampled_ids) >= 100
    assert set(group_counts) == {0, 1} and 2.4 < group_counts[1] / group_counts[0] < 3.4


def test_repeated_lines_and_symbols_lower_quality_score(spark):
    # The last two texts are corrupted on purpose.
    texts = [
        None,
        "A fine line.\nAnother.",
        "same\nsame\nsame\nother",
        "BUY!! NOW$$$ OK###",
    ]
    df = make_text_df(spark, list(enumerate(texts)))
    blank, clean, repeated, spam = (
        x[0] for x in df.select(prose_quality("text")).collect()
    )
    assert 1 == blank == clean > repeated > spam > 0


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert mix_document_sources(spark, empty_dir).collect() == []
