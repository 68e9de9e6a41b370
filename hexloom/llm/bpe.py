"""BPE encoding via a lookup table of distinct words, and decoding via a join with the vocabulary."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from tokenizers.decoders import ByteLevel

from hexloom.functions.sql import ident, named_columns
from hexloom.llm.batches import (
    SLICE_BYTES,
    batch_slices,
    concat_segments,
    lengths,
    sizes_to_offsets,
    segment_ids,
    raw_bytes,
)
from hexloom.llm.documents import KEY_TYPE, keyed_texts
from hexloom.llm.staging import freeing_shuffles, share
from hexloom.llm.tokenizing import WordTokenizer
from hexloom.llm.word_table import (
    FREQUENT_BYTES,
    Splitter,
    WordTable,
    count_word_occurrences,
    lookup_ranks,
)
from hexloom.runtime import pin, store

# Per-row overhead far exceeds the cost of an id lookup, so the decoding join packs several ids into each row.
_IDS_PER_ROW = 12


def encode(
    docs: DataFrame, tokenizer: WordTokenizer, frequent_bytes: int = FREQUENT_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, identical to the result of tokenizing the full text.

    Each distinct word in the corpus is encoded once, and its ids are joined back to its positions. The texts are never
    shuffled. Null and empty texts produce no ids, and duplicate rows are preserved.
    """
    spark = docs.sparkSession
    texts = keyed_texts(docs)
    shared_tokenizer = share(spark, tokenizer)

    def split_words(texts: pa.Array):
        return shared_tokenizer.value.split(texts)

    @F.arrow_udf("array<int>")
    def encode_words(words: pa.Array) -> pa.Array:
        return shared_tokenizer.value.encode_words(words)

    table = WordTable(
        count_word_occurrences(texts, split_words).withColumn(
            "ids", encode_words("word")
        ),
        frequent_bytes,
    )
    rare_words = (
        table.rare_occurrences(texts, split_words)
        .groupBy("key")
        .agg(*named_columns(rare="collect_set(struct(position, ids))"))
    )
    with freeing_shuffles(spark):
        rare_words = store(rare_words)
    word_ranks = texts.mapInArrow(
        partial(_encode_word_ranks, split_words, table.frequent),
        f"key {KEY_TYPE}, outline binary",
    )
    joined = word_ranks.join(rare_words, "key", "left").selectExpr(
        "key.id AS doc_id", "outline", "rare"
    )
    return joined.mapInArrow(
        partial(_expand_ranks_to_ids, table.frequent), "doc_id bigint, ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Replace the ``ids`` column with the decoded ``text``, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. An existing ``text`` column is overwritten.
    """
    passthrough_cols = [
        ident(name) for name in encoded.columns if name.lower() not in ("ids", "text")
    ]
    starts_expr = f"sequence(1, greatest(size(ids), 1), {_IDS_PER_ROW})"
    chunks_expr = (
        f"transform({starts_expr}, start -> slice(ids, start, {_IDS_PER_ROW}))"
    )
    # Only a document's first row carries the passthrough columns. Broadcasting the vocabulary preserves row order.
    chunks = encoded.select(
        *named_columns(
            run=chunks_expr, opens=f"array(struct({', '.join(passthrough_cols)}))"
        )
    )
    chunks = chunks.selectExpr("inline(arrays_zip(run, opens))")
    vocabulary = pin(load_vocabulary(encoded.sparkSession, tokenizer).coalesce(1))
    for n in range(_IDS_PER_ROW):
        chunks = chunks.join(
            F.broadcast(vocabulary.alias(f"at{n}")),
            F.expr(f"get(run, {n}) = at{n}.id"),
            "left",
        )
    concat_args = ", ".join(f"coalesce(at{n}.piece, X'')" for n in range(_IDS_PER_ROW))
    chunks = chunks.selectExpr("opens", f"concat({concat_args}) AS piece")
    schema = StructType([chunks.schema["opens"]]).add("text", StringType())
    return chunks.mapInArrow(_concatenate_pieces, schema).select("opens.*", "text")


def load_vocabulary(spark: SparkSession, tokenizer: WordTokenizer) -> DataFrame:
    """Return a byte-level tokenizer's vocabulary as rows of token ``id`` and raw bytes (``piece``)."""
    if not isinstance(tokenizer.library.decoder, ByteLevel):
        raise ValueError(
            "only byte-level tokenizers keep enough of a text to decode it"
        )
    # Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to consecutive code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
    vocabulary = tokenizer.library.get_vocab()
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if set(token) <= char_to_byte.keys()
            else token.encode()
        )
        for token in vocabulary
    ]
    return spark.createDataFrame(
        pa.table({"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces})
    )


def _encode_word_ranks(
    split: Splitter, frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as compressed word ranks. Most ranks are small, so they compress well as byte planes."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batch_slices(batches):
        words = split(batch["text"])
        rank_bytes = (
            lookup_ranks(words, frequent.value)[words.codes]
            .view(np.uint8)
            .reshape(-1, 4)
        )
        compressed_ranks = [
            compressor.compress(rank_bytes[start:end].T.tobytes())
            for start, end in pairwise(words.offsets)
        ]
        yield pa.record_batch({"key": batch["key"], "outline": compressed_ranks})


def _expand_ranks_to_ids(
    frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand compressed word ranks to token ids, looking up frequent words by rank and rare words by position."""
    decompressor = zstandard.ZstdDecompressor()
    frequent_ids = frequent.value["ids"]
    for batch in batch_slices(batches, "outline", SLICE_BYTES // 4):
        rank_buffers = map(decompressor.decompress, batch["outline"].to_pylist())
        byte_planes = [
            np.frombuffer(buffer, np.uint8).reshape(4, -1) for buffer in rank_buffers
        ]
        offsets = sizes_to_offsets([planes.shape[1] for planes in byte_planes])
        lookup_indices = np.hstack(byte_planes).T.flatten().view(np.int32)
        rare_words = batch["rare"].flatten()
        rare_positions = (
            offsets[segment_ids(sizes_to_offsets(lengths(batch["rare"])))]
            + rare_words.field("position").to_numpy()
        )
        lookup_indices[rare_positions] = len(frequent_ids) + np.arange(len(rare_words))
        ids = pa.concat_arrays(
            [frequent_ids, rare_words.field("ids").cast(frequent_ids.type)]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": concat_segments(ids.take(lookup_indices), offsets),
            }
        )


def _concatenate_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's pieces. A batch's last document is buffered, as it may continue in the next batch."""
    documents, buffers = None, []
    for batch in batches:
        starts = np.flatnonzero(batch["opens"].is_valid())
        continuation, *segments = np.split(
            raw_bytes(batch["piece"]), sizes_to_offsets(lengths(batch["piece"]))[starts]
        )
        if buffers:
            buffers[-1].extend(continuation)
        buffers += map(bytearray, segments)
        new_documents = batch["opens"].take(starts)
        documents = (
            new_documents
            if documents is None
            else pa.concat_arrays([documents, new_documents])
        )
        if len(buffers) > 1:
            yield _build_decoded_batch(documents[:-1], buffers[:-1])
            documents, buffers = documents[-1:], buffers[-1:]
    if buffers:
        yield _build_decoded_batch(documents, buffers)


def _build_decoded_batch(
    documents: pa.Array, buffers: list[bytearray]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "opens": documents,
            "text": [data.decode(errors="replace") for data in buffers],
        }
    )
