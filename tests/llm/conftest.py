"""Shared corpus fixtures, including sample tables extended with edge-case rows."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS

TABLES = ("documents", "pages", "embeddings")


@pytest.fixture(scope="session")
def corpus_dir(data_root, tmp_path_factory) -> str:
    """Copy the sample corpus tables, adding edge-case and duplicate values under new IDs."""
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    vectors = [
        None,
        [None] * 64,
        [float("nan")] * 64,
        [float("inf")] * 64,
        *[[0.0] * 64] * 7,
    ]
    extra_rows = {
        "documents": [
            {"doc_id": 10**6 + n, "text": text} for n, text in enumerate(texts)
        ],
        "pages": [{"page_id": 10**6 - n, "html": text} for n, text in enumerate(texts)],
        "embeddings": [
            {"vec_id": 10**6 + 50 * n, "embedding": x} for n, x in enumerate(vectors)
        ],
    }
    for name in TABLES:
        table = pq.read_table(data_root / "sf0.01" / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(extra_rows[name], table.schema)
        pq.write_table(
            pa.concat_tables([table, extra_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("no_corpus")
    for name in TABLES:
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def documents(corpus_dir) -> dict[int, dict]:
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing of small shuffles, which would hide bugs at partition boundaries."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    yield
    spark.conf.unset(conf_key)
