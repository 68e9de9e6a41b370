"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

A folder holds shards in ascending order of document id. Each shard is three headerless little-endian files:

- ``<name>.tokens``: all its token ids, as unsigned 16-bit integers, or 32-bit if the vocabulary requires it;
- ``<name>.offsets``: unsigned 64-bit token offsets into that file, one per document start plus an end offset;
- ``<name>.ids``: the signed 64-bit document ids. Documents with a null id come last and have no entry.

The Parquet table ``manifest`` lists the shards, each with the ``base`` that makes its offsets global. It is written
last, and every task attempt uses a unique file name, so output from failed or duplicate attempts is never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.errors import InputError
from hexloom.llm.batches import (
    SLICE_BYTES,
    batch_slices,
    lengths,
    to_list_array,
    sizes_to_offsets,
    split_by_budget,
)
from hexloom.llm.documents import keyed_texts
from hexloom.llm.staging import share
from hexloom.llm.tokenizing import WordTokenizer
from hexloom.runtime import get_shuffle_partitions, store
from hexloom.sources import files

_SHARDS = "shard int, name string, dtype string, n_documents bigint, n_tokens bigint"
_SHARD_TOKEN_OFFSET = "coalesce(sum(n_tokens) OVER (ORDER BY shard ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: WordTokenizer,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Encode every text, append ``end_id`` and write up to ``shards`` shards, by default one per shuffle partition.

    ``folder`` must be accessible to all executors, as a mounted path or a URI that PyArrow supports. Raises
    ``InputError`` if it already holds a corpus. A null or empty text is written as just ``end_id``. Every row is
    written, including duplicates; different texts with the same id are ordered by their hash.
    """
    spark = docs.sparkSession
    folder = _absolute_path(folder)
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id")
    if files.exists(spark, f"{folder}/manifest"):
        raise InputError(f"won't replace the token files in {folder}")
    dtype = (
        "<u2" if max(end_id, *tokenizer.library.get_vocab().values()) < 2**16 else "<u4"
    )
    sorted_docs = keyed_texts(docs).repartitionByRange(
        shards or get_shuffle_partitions(spark), "key"
    )
    sorted_docs = sorted_docs.sortWithinPartitions("key").selectExpr(
        "key.id AS doc_id", "text"
    )
    write_partition = partial(
        _write_shard, folder, share(spark, tokenizer), end_id, dtype
    )
    manifest = store(sorted_docs.mapInArrow(write_partition, _SHARDS))
    # The only global step: a prefix sum over one row per shard.
    manifest.withColumn("base", F.expr(_SHARD_TOKEN_OFFSET)).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document with ``doc_id``, ``start`` (its global token offset) and ``ids``.

    With ``packed``, the ids are one binary value of little-endian unsigned 32-bit integers instead of an array.
    """
    folder = _absolute_path(folder)
    manifest = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark)
    )
    schema = f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
    return manifest.mapInArrow(partial(_read_shards, folder, packed), schema)


def _write_shard(
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    dtype: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = batch_slices(batches)
    if (first_batch := next(batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    name = f"shard-{shard:06}-{uuid.uuid4().hex}"
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    n_documents = n_tokens = 0
    with (
        fs.open_output_stream(f"{path}/{name}.tokens") as token_file,
        fs.open_output_stream(f"{path}/{name}.offsets") as offset_file,
        fs.open_output_stream(f"{path}/{name}.ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            ids = tokenizer.value.encode(batch["text"])
            tokens = np.insert(
                ids.flatten().to_numpy().astype(dtype),
                sizes_to_offsets(lengths(ids))[1:],
                end_id,
            )
            token_file.write(tokens)
            offset_file.write(
                (n_tokens + sizes_to_offsets(lengths(ids) + 1)[1:]).astype("<u8")
            )
            id_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(batch), n_tokens + len(tokens)
    yield pa.record_batch(
        [pa.array([shard], pa.int32()), [name], [dtype], [n_documents], [n_tokens]],
        ["shard", "name", "dtype", "n_documents", "n_tokens"],
    )


def _read_shards(
    folder: str, packed: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the listed shards, using memory mapping on a mounted file system and range reads on remote storage."""
    fs, path = FileSystem.from_uri(folder)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        stem = f"{path}/{shard['name']}"
        dtype = np.dtype(shard["dtype"])
        with (
            open_file(f"{stem}.tokens") as token_file,
            open_file(f"{stem}.offsets") as offset_file,
            open_file(f"{stem}.ids") as id_file,
        ):
            offsets = np.frombuffer(offset_file.read_buffer(), "<u8").astype(np.int64)
            if (len(offsets) - 1, token_file.size()) != (
                shard["n_documents"],
                shard["n_tokens"] * dtype.itemsize,
            ):
                raise OSError(
                    f"the files of {stem} don't have the sizes that the manifest records"
                )
            non_null_ids = pa.array(np.frombuffer(id_file.read(), "<i8"))
            doc_ids = pa.concat_arrays(
                [
                    non_null_ids,
                    pa.nulls(shard["n_documents"] - len(non_null_ids), pa.int64()),
                ]
            )
            for span in split_by_budget(np.diff(offsets), SLICE_BYTES // 4):
                span_offsets = offsets[span.start : span.stop + 1] - offsets[span.start]
                tokens = np.frombuffer(
                    token_file.read_buffer(span_offsets[-1] * dtype.itemsize), dtype
                ).astype("<i4")
                ids = (
                    _to_binary_array(tokens, span_offsets)
                    if packed
                    else to_list_array(tokens, span_offsets)
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[span],
                        "start": shard["base"] + offsets[span],
                        "ids": ids,
                    }
                )


def _to_binary_array(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * tokens.itemsize), pa.py_buffer(tokens)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _absolute_path(folder: str) -> str:
    return folder.rstrip("/") if ":/" in folder else os.path.abspath(folder)
