from collections import Counter

import pytest
from pyspark.sql.functions import col, length

from bitsieve.llm import exact_dedup
from bitsieve.llm.exact_dedup import content_defined_chunks, find_exact_duplicates
from bitsieve.llm.queries import group_exact_duplicates
from bitsieve.llm.statements import EXACT_DUPLICATES_SQL
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import EDGE_CASE_TEXTS, edge_case_rows, random_text, make_text_df


def test_exact_duplicates_match_reference_sql(spark, corpus_dir):
    expected = run_sql(EXACT_DUPLICATES_SQL, corpus_dir)
    assert_same_rows(group_exact_duplicates(spark, corpus_dir), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**24])
def test_fingerprint_collisions_do_not_affect_results(
    spark, corpus_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(exact_dedup, "_BROADCAST_BYTES", broadcast_bytes)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result = find_exact_duplicates(docs, fingerprint=lambda chunk: length(chunk) % 3)
    assert_same_rows(result, run_sql(EXACT_DUPLICATES_SQL, corpus_dir))


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    texts = [random_text(2000), "inserted " + random_text(2000), *EDGE_CASE_TEXTS[1:]]
    df = make_text_df(spark, list(enumerate(texts)))
    chunks = [
        row[0] for row in df.select(content_defined_chunks(col("text"), 8)).collect()
    ]
    assert [" ".join(doc_chunks) for doc_chunks in chunks] == texts
    assert (
        150 < len(chunks[0]) < 350 and chunks[0][1:] == chunks[1][1 - len(chunks[0]) :]
    )


def test_duplicates_require_same_chunk_order_and_count(spark):
    rows = list(enumerate(["a b", "b a", "a b b", "a\tb"]))
    result = find_exact_duplicates(make_text_df(spark, rows), chunk_words=1).select(
        "doc_id", "keep_id"
    )
    assert dict(result.collect()) == {0: 0, 1: 1, 2: 2, 3: 0}


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    result = find_exact_duplicates(make_text_df(spark, edge_case_rows())).collect()
    assert len(result) == len(edge_case_rows())
    assert Counter(row[:4] for row in result if row.doc_id in (4, None)) == Counter(
        [(4, 4, 3, True), (4, 4, 3, False), (None, 4, 3, False)]
        + [(4, 4, 1, True), (None, None, 1, True)]
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert group_exact_duplicates(spark, empty_dir).collect() == []
