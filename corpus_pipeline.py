"""Corpus pipeline: language filtering, exact and near deduplication, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. All but the last return
rows of ``docs`` with the same schema. Rows are keyed by id and content, so ids may be null or
duplicated. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnull, lit, sequence, struct, xxhash64

from bitsieve.llm import pieces, queries
from bitsieve.llm.exact_dedup import find_exact_duplicates
from bitsieve.llm.language import fit_languages, identify_languages
from bitsieve.llm.simhash import cluster_by_simhash
from bitsieve.plans.materialize import scratch_path
from bitsieve.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages labeled in the corpus."""
    wrapped_docs = docs.select(struct("*").alias("row"), "text")
    return (
        identify_languages(wrapped_docs, fit_languages(docs))
        .where("NOT rejected")
        .select("row.*")
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the smallest id."""

    def select_keys(keyed_docs: DataFrame) -> DataFrame:
        return (
            find_exact_duplicates(keyed_docs, "key")
            .where("kept")
            .selectExpr("key", "1 AS copies")
        )

    return _select_documents(docs, select_keys)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of SimHash matches."""

    def select_keys(keyed_docs: DataFrame) -> DataFrame:
        clusters = cluster_by_simhash(
            keyed_docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE, "key"
        )
        return (
            clusters.selectExpr("component_id AS key")
            .distinct()
            .withColumn("copies", lit(1))
        )

    return _select_documents(docs, select_keys)


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to match the source weights, emitting zero or more copies of each."""

    def select_keys(keyed_docs: DataFrame) -> DataFrame:
        sampled = queries.build_production_mix(keyed_docs, "key").where("copies > 0")
        return sampled.groupBy("key").agg(F.sum("copies").alias("copies"))

    return _select_documents(docs, select_keys)


def encode_to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece ids, token count, and digests of the ids and decoded text."""
    model = pieces.broadcast_model(spark, queries.get_tokenizer_path())
    encoded = pieces.encode(docs, model, with_decoded=True)
    return encoded.select("doc_id", *queries.token_digests(), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_source_weights),
    ("sentencepiece", encode_to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _select_documents(
    docs: DataFrame, select_keys: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the documents chosen by ``select_keys``, each repeated ``copies`` times.

    ``select_keys`` maps ``(key, text, source)`` to ``(key, copies)``. Keys sort by id, nulls last.
    Rows with the same id, text and source are treated as one document.
    """
    key = struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64("text", isnull("text"), "source").alias("content"),
    ).alias("key")
    selected_keys = select_keys(docs.select(key, "text", "source"))
    unique_docs = docs.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    copy_index = explode(sequence(lit(1), "copies"))
    return (
        unique_docs.join(selected_keys, "key").select("row", copy_index).select("row.*")
    )
