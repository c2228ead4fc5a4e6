import hashlib
import itertools
from collections import Counter
from unittest.mock import Mock

import pytest
import zstandard
from sentencepiece import SentencePieceProcessor

from bitsieve.llm import pieces
from bitsieve.llm.queries import tokenize_documents, get_tokenizer_path
from tests.llm.samples import edge_case_rows, get_physical_plan, make_text_df


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_match_sentencepiece(spark, corpus_dir, documents, library):
    result = tokenize_documents(spark, corpus_dir)
    encoded = {
        doc_id: library.encode(row["text"] or "") for doc_id, row in documents.items()
    }
    assert sorted(result.collect()) == sorted(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded.items()
    )
    assert get_physical_plan(result).count("FileScan") == 1


def test_whitespace_and_edge_cases_match_sentencepiece_across_blocks(
    spark, library, many_partitions
):
    whitespace_cases = (
        "".join(x) for n in range(6) for x in itertools.product("a ▁\n😀", repeat=n)
    )
    rows = (
        edge_case_rows()
        + [*enumerate(whitespace_cases)]
        + [(n, f"<s>{' ' * n}x<0x41>") for n in range(40)]
    )
    model = pieces.broadcast_model(spark, get_tokenizer_path())
    encoded = pieces.encode(make_text_df(spark, rows), model, block_bytes=8000)
    result = pieces.decode(encoded, model).collect()
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert Counter(
        (row.doc_id, tuple(row.ids), row.decoded) for row in result
    ) == Counter((doc_id, tuple(ids), library.decode(ids)) for doc_id, ids in expected)


def test_word_is_retokenized_only_after_cache_shard_overflows(library):
    requests = [zstandard.compress(b"the\xffword%d" % i) for i in range(20)]

    def run_requests(max_bytes):
        tokenizer_spy = Mock(wraps=library)
        responses = list(
            map(pieces._WordCacheShard(tokenizer_spy, max_bytes).ids_of, requests)
        )
        return responses, sum(
            call.args[0].count("the") for call in tokenizer_spy.encode.call_args_list
        )

    (large_cache_ids, large_cache_misses), (small_cache_ids, small_cache_misses) = (
        run_requests(2**20),
        run_requests(1000),
    )
    assert large_cache_ids == small_cache_ids
    assert large_cache_misses == 1 < small_cache_misses < len(requests)


def test_null_ids_decode_to_empty_string(spark):
    df = spark.createDataFrame(
        [(None, "x"), ([None], "x")], "ids array<int>, decoded string"
    )
    decoded = pieces.decode(df, pieces.broadcast_model(spark, get_tokenizer_path()))
    assert [row.decoded for row in decoded.collect()] == ["", ""]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert tokenize_documents(spark, empty_dir).collect() == []
