"""SentencePiece encoding through a distributed cache of the corpus's distinct words, and decoding.

No piece crosses a word boundary marker, so a text's token ids are the concatenation of its words'
token ids, and each distinct word in the corpus needs to be tokenized only once:

1. Each task splits its documents into *blocks* and dictionary-encodes each block into its distinct
   words and a dictionary index for every word position.
2. The distinct words are hash-partitioned across the *shards* of the word cache. A shard tokenizes
   each word on a cache miss, and responds to every block with the requested words' token ids.
3. Each block is joined with its responses, and looks up the token ids for every position.

One row per word occurrence would shuffle many times the corpus size, and frequent words would cause
skew. Instead, a block requests each word once, and its requests and indices are compressed.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, split
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from sentencepiece import SentencePieceProcessor

from bitsieve.llm.batches import rebatch_by_size
from bitsieve.llm.columns import null_to_empty
from bitsieve.plans.skew import shuffle_partitions

WORD_BOUNDARY_MARKER = "▁"
# Matches the first space after a word, unless it ends the text. The encoder prepends a boundary
# marker to its input, which replaces that space.
_WORD_BREAK_PATTERN = rf" (?<![ {WORD_BOUNDARY_MARKER}] )(?<!\A )(?!\z)"
# A byte that UTF-8 never uses.
_SEPARATOR = b"\xff"
_BLOCK_BYTES = 14 * 2**20
_CACHE_SHARD_BYTES = 384 * 2**20
# Memory overhead per cache entry, excluding the bytes of the word and its token ids.
_CACHE_ENTRY_BYTES = 130
# Partition offset between a task's consecutive blocks. A prime, so blocks are distributed evenly.
_BLOCK_STRIDE = 7919
_WORDS_PER_BATCH = 2**15
# A message holds a block's dictionary indices, a request or a response. Only requests and responses
# set "shelf", the cache shard id.
_DESTINATION_FIELDS = {"partition": pa.int32(), "address": pa.string()}
_MESSAGE_SCHEMA = pa.schema(
    _DESTINATION_FIELDS
    | {
        "shelf": pa.int32(),
        "reply_to": pa.struct(_DESTINATION_FIELDS),
        "content": pa.binary(),
        "word_counts": pa.list_(pa.int32()),
    }
)


def broadcast_model(spark: SparkSession, model_file: str) -> Broadcast:
    """Validate that a local model supports word-by-word tokenization, then broadcast it."""
    with open(model_file, "rb") as file:
        proto = file.read()
    model = SentencePieceProcessor(model_proto=proto)
    pieces = model.id_to_piece(list(range(model.piece_size())))
    if any(
        re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
        for piece in pieces
    ):
        raise ValueError(
            f"{os.path.basename(model_file)} has pieces that span several words"
        )
    if not model.normalize("a").startswith(WORD_BOUNDARY_MARKER):
        raise ValueError(
            f"{os.path.basename(model_file)} does not mark the start of a text"
        )
    return spark.sparkContext.broadcast(proto)


def encode(
    docs: DataFrame,
    model: Broadcast,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_decoded: bool = False,
    block_bytes: int = _BLOCK_BYTES,
    cache_shard_bytes: int = _CACHE_SHARD_BYTES,
) -> DataFrame:
    """Return each input row's id and token ``ids``, matching SentencePiece on the full text.

    No BOS or EOS tokens are added. Null and empty texts produce no tokens. Document ids are passed
    through unchanged, so they may be null or duplicated. Empty input produces no rows.

    ``with_decoded`` adds the output of ``decode`` without a second Python worker per task.

    There is one cache shard per shuffle partition. A shard that exceeds ``cache_shard_bytes``
    (about two million words by default) is cleared, which costs time but does not affect results.
    """
    num_shards = shuffle_partitions(docs.sparkSession)
    # Sort so that a retried task builds the same blocks regardless of input row order.
    texts = docs.select(col(id_col).alias("id"), null_to_empty(text_col).alias("text"))
    words = texts.sortWithinPartitions("id", "text").select(
        "id", split("text", _WORD_BREAK_PATTERN).alias("words")
    )
    id_type = to_arrow_type(texts.schema.toNullable()["id"].dataType)
    message_schema = _MESSAGE_SCHEMA.append(pa.field("members", pa.list_(id_type)))
    output_schema = pa.schema({id_col: id_type, "ids": pa.list_(pa.int32())})
    if with_decoded:
        output_schema = output_schema.append(pa.field("decoded", pa.string()))

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(rebatch_by_size(batches, block_bytes)):
            messages = _build_block_messages(
                block, TaskContext.get().partitionId(), block_index, num_shards
            )
            yield pa.RecordBatch.from_pylist(list(messages), message_schema)

    def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _WordCacheShard(
            SentencePieceProcessor(model_proto=model.value), cache_shard_bytes
        )
        for batch in batches:
            responses = [
                request["reply_to"]
                | {
                    "shelf": request["shelf"],
                    "content": cache.ids_of(request["content"]),
                }
                for request in batch.filter(batch["shelf"].is_valid()).to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(responses, message_schema)

    def assemble_block(messages: pa.Table, responses: pa.Table) -> pa.Table:
        if messages["shelf"].null_count < messages.num_rows:
            return output_schema.empty_table()
        if messages.num_rows != 1 or not responses.num_rows:
            raise RuntimeError("the documents changed while they were being encoded")
        ids = _assemble_token_ids(
            messages, responses.sort_by("shelf")["content"].to_pylist()
        )
        columns = [messages["members"][0].values, ids]
        if with_decoded:
            columns.append(
                _decode_token_ids(ids, SentencePieceProcessor(model_proto=model.value))
            )
        return pa.table(columns, schema=output_schema)

    def group_by_destination(messages: DataFrame) -> GroupedData:
        return messages.repartitionById(num_shards, "partition").groupBy(
            "partition", "address"
        )

    # Blocks and requests share one shuffle, which both steps read, so the texts are scanned once.
    grouped_messages = group_by_destination(
        words.mapInArrow(build_messages, from_arrow_schema(message_schema))
    )
    grouped_responses = group_by_destination(
        grouped_messages.applyInArrow(
            handle_requests, from_arrow_schema(message_schema)
        )
    )
    return grouped_messages.cogroup(grouped_responses).applyInArrow(
        assemble_block, from_arrow_schema(output_schema)
    )


def decode(encoded: DataFrame, model: Broadcast, ids_col: str = "ids") -> DataFrame:
    """Decode each row's token ids into ``decoded``. Null or empty arrays give an empty string."""

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            yield _decode_token_ids(batch, decoder)

    return encoded.withColumn("decoded", decode_batches(coalesce(ids_col, F.array())))


def _decode_token_ids(
    encoded: pa.ListArray, decoder: SentencePieceProcessor
) -> pa.Array:
    id_lists = (ids.values.drop_null().to_numpy().tolist() for ids in encoded)
    return pa.array(
        (decoder.decode(ids) if ids else "" for ids in id_lists), pa.string()
    )


def _build_block_messages(
    block: pa.Table, partition_id: int, block_index: int, num_shards: int
) -> Iterator[dict]:
    """Yield the block's dictionary indices, addressed to itself, and a request per needed shard."""
    dict_encoded = pc.list_flatten(block["words"]).combine_chunks().dictionary_encode()
    distinct_words = dict_encoded.dictionary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(zlib.crc32, distinct_words), np.int64)
    # Reindex the words by shard to match the order in which the responses are concatenated.
    order = np.argsort(hashes % num_shards, kind="stable")
    block_destination = {
        "partition": (partition_id + block_index * _BLOCK_STRIDE) % num_shards,
        "address": f"block {partition_id}.{block_index} with words {zlib.crc32(hashes)}",
    }
    yield block_destination | {
        "content": _compress_int32(
            np.argsort(order).astype(np.int32)[dict_encoded.indices.to_numpy()]
        ),
        "word_counts": pc.list_value_length(block["words"]).to_pylist(),
        "members": block["id"].to_pylist(),
    }
    shard_ids, starts = np.unique(hashes[order] % num_shards, return_index=True)
    for shard_id, shard_words in zip(
        shard_ids.tolist(), np.split(distinct_words[order], starts[1:])
    ):
        request = {
            "partition": shard_id,
            "address": "word table",
            "shelf": shard_id,
            "reply_to": block_destination,
        }
        yield request | {"content": zstandard.compress(_SEPARATOR.join(shard_words))}


class _WordCacheShard:
    """One task's shard of the word cache. It is cleared once it exceeds ``max_bytes``."""

    def __init__(self, tokenizer: SentencePieceProcessor, max_bytes: int) -> None:
        self._segmenter = tokenizer
        self._most_bytes = max_bytes
        self._table, self._bytes = {}, 0

    def ids_of(self, request: bytes) -> bytes:
        """Return the compressed token ids of the requested words, each list terminated by -1."""
        if self._bytes > self._most_bytes:
            self._table, self._bytes = {}, 0
        words = zstandard.decompress(request).split(_SEPARATOR)
        cache_misses = [word for word in words if word not in self._table]
        for start in range(0, len(cache_misses), _WORDS_PER_BATCH):
            self._add(cache_misses[start : start + _WORDS_PER_BATCH])
        return _compress_int32(
            np.frombuffer(b"".join(map(self._table.get, words)), np.int32)
        )

    def _add(self, words: list[bytes]) -> None:
        id_lists = self._segmenter.encode(
            [word.decode() for word in words], num_threads=1
        )
        packed_ids = [array("i", [*ids, -1]).tobytes() for ids in id_lists]
        self._table.update(zip(words, packed_ids))
        self._bytes += sum(map(len, words + packed_ids)) + _CACHE_ENTRY_BYTES * len(
            words
        )


def _assemble_token_ids(block: pa.Table, responses: list[bytes]) -> pa.ListArray:
    """Build each document's token ids from the block's dictionary indices and shard responses."""
    flat_ids = np.concatenate([_decompress_int32(response) for response in responses])
    ends = np.flatnonzero(flat_ids < 0)
    ids_by_word = pa.ListArray.from_arrays(
        np.r_[0, ends - np.arange(len(ends))], flat_ids[flat_ids >= 0]
    )
    ids_by_position = ids_by_word.take(_decompress_int32(block["content"][0].as_py()))
    document_starts = np.r_[0, np.cumsum(block["word_counts"][0].values)]
    return pa.ListArray.from_arrays(
        ids_by_position.offsets.take(document_starts), ids_by_position.values
    )


def _compress_int32(values: np.ndarray) -> bytes:
    """Compress int32 values >= -1, byte-shuffling first to group the mostly zero high bytes."""
    return zstandard.compress((values + 1).view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _decompress_int32(content: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(byte_planes.T).view(np.int32).ravel() - 1
