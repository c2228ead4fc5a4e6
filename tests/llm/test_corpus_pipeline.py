from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from bitsieve.llm import queries
from bitsieve.llm.exact_dedup import find_exact_duplicates
from bitsieve.llm.simhash import cluster_by_simhash
from tests.llm.samples import with_conflicting_columns


def ids_of(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, documents, tmp_path
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    reversed_text = " ".join(reversed(documents[0]["text"].split()))
    extra_rows = [documents[0], documents[0] | {"doc_id": None, "text": reversed_text}]
    stage_dfs = [
        with_conflicting_columns(
            docs.union(spark.createDataFrame(extra_rows, docs.schema))
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], corpus_dir).write.parquet(f"{tmp_path}/{name}")
        stage_dfs.append(spark.read.parquet(f"{tmp_path}/{name}"))
    raw, lang_filtered, exact_deduped, near_deduped, mixed, encoded = stage_dfs
    assert all(df.columns == raw.columns for df in stage_dfs[:-1])

    assert lang_filtered.where("text IS NULL OR NOT text RLIKE '[a-zA-Z]'").isEmpty()
    assert (
        lang_filtered.dropna(subset="lang").count()
        > 0.99 * raw.dropna(subset="lang").count()
    )
    assert ids_of(exact_deduped) == ids_of(
        find_exact_duplicates(lang_filtered).where("kept")
    )
    assert ids_of(near_deduped) == ids_of(
        cluster_by_simhash(exact_deduped).where("doc_id <=> component_id")
    )
    assert lang_filtered.count() > exact_deduped.count() > near_deduped.count()
    assert ids_of(near_deduped)[0] == ids_of(near_deduped)[None] == 1
    assert (
        set(ids_of(mixed)) < set(ids_of(near_deduped))
        and 1 < max(ids_of(mixed).values()) <= 3
    )

    tokenizer = SentencePieceProcessor(model_file=queries.get_tokenizer_path())
    assert Counter(
        (row.doc_id, tuple(row.ids)) for row in encoded.collect()
    ) == Counter(
        (row.doc_id, tuple(tokenizer.encode(row.text))) for row in mixed.collect()
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
