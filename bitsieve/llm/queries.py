"""Queries that run each operator with production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding). Long outputs are reported as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    transform,
)

from bitsieve.llm import html_text, pieces, warc
from bitsieve.llm.columns import null_to_empty, word_count
from bitsieve.llm.exact_dedup import find_exact_duplicates
from bitsieve.llm.language import fit_languages, identify_languages
from bitsieve.llm.mixing import cycling_weights, mix_sources, prose_quality
from bitsieve.llm.secret_scan import ENTROPY_KIND, DEFAULT_RULES, scan_secrets
from bitsieve.llm.sharding import assign_hilbert_shards
from bitsieve.llm.simhash import cluster_by_simhash
from bitsieve.llm.top_k import quantise_vector, top_k_inner_products
from bitsieve.plans.materialize import scratch_path
from bitsieve.sources.tables import read_table

NUM_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
TOKENIZER_MODEL = "piece_bpe_32k.model"
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, by language, source and length."""
    text = null_to_empty("text")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_hilbert_shards(metadata, SHARD_DIMENSIONS, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as deduplicated WARC archives, and list the records that are read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    records = warc.resolve_revisits(warc.read_archives(spark, path))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with SentencePiece, and return digests of both results."""
    model = pieces.broadcast_model(spark, get_tokenizer_path())
    encoded = pieces.encode(
        read_table(spark, data_dir, "documents"), model, with_decoded=True
    )
    return encoded.select("doc_id", *token_digests())


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production model's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL)


def token_digests() -> list[Column]:
    """Derive ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` from ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract main text with a tree model trained on a subset of pages and synthetic layouts."""
    pages = read_table(spark, data_dir, "pages")
    examples = html_text.labelled_by_landmarks(pages).union(
        html_text.labelled_layouts(spark)
    )
    extracted = html_text.extract_main_text(pages, html_text.fit_extractor(examples))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", coalesce(held_out, lit(False)).alias("held_out")
    )
    predictions = identify_languages(docs, fit_languages(docs.where("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def scan_documents_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of those matches, and all spans."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    rule_spans = F.filter("secrets", lambda span: span["kind"] != ENTROPY_KIND)
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_secrets(rule.kind).alias(f"n_{rule.kind}") for rule in DEFAULT_RULES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its cluster."""
    clusters = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same whitespace-normalised text."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix the size of the corpus."""
    mix = build_production_mix(read_table(spark, data_dir, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def build_production_mix(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Mix sources by word count, cycling through weights 5, 2 and 1, for at most three epochs."""
    weight_fn = cycling_weights(SOURCE_WEIGHTS)
    size = word_count("text")
    quality = prose_quality("text")
    return mix_sources(
        docs, weight_fn, size, quality, max_epochs=MAX_EPOCHS, id_col=id_col
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by quantised inner product."""
    vector = quantise_vector("embedding", VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return top_k_inner_products(queries, vectors, NUM_NEIGHBOURS)
