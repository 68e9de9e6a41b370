"""Pack documents into training sequences using best-fit bin packing with conflict constraints."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.sql import named_columns
from hexloom.llm.documents import TEXT
from hexloom.llm.jaccard_join import select_with_cluster
from hexloom.llm.tokenizing import WordTokenizer, token_length
from hexloom.runtime import repartition_for_fanout, materialise_with_metrics

CAPACITY = 2048
SHARD_CHUNKS = 2048

_CHUNKS = "doc_id bigint, chunk int, token_start bigint, n_tokens int, source string, cluster string"
_TIE_BREAKERS = ("doc_id", "chunk", "source", "cluster")
_LONGEST_FIRST = [
    ("n_tokens", "descending"),
    *((name, "ascending") for name in _TIE_BREAKERS),
]


def pack_documents(
    docs: DataFrame,
    tokenizer: WordTokenizer,
    capacity: int = CAPACITY,
    per_source: int | None = 1,
    deduplicated: bool = False,
) -> DataFrame:
    """Count tokens, cluster exact and near-duplicates, and ``pack`` the documents. Null text is treated as empty.

    Set ``deduplicated`` if ``docs`` comes from ``drop_near_duplicates``. Each text is then its own cluster, so its hash
    serves as the cluster id and the similarity join is skipped.
    """
    columns = (
        "doc_id",
        "source",
        token_length(docs.sparkSession, F.col("text"), tokenizer).alias("n_tokens"),
    )
    if deduplicated:
        return pack(
            docs.select(*columns, *named_columns(cluster=f"md5({TEXT})")),
            capacity,
            per_source,
        )
    return pack(select_with_cluster(docs, *columns), capacity, per_source)


def pack(
    df: DataFrame,
    capacity: int = CAPACITY,
    per_source: int | None = 1,
    shard_chunks: int = SHARD_CHUNKS,
) -> DataFrame:
    """Pack documents (``doc_id``, ``n_tokens``, ``source``, ``cluster``) into bins of ``capacity`` tokens.

    Only documents longer than a bin are split, into full chunks and a remainder. Returns one row per ``chunk``, with
    its ``token_start`` in the document, ``n_tokens``, ``bin_id`` and ``bin_offset``. A bin holds at most one chunk per
    duplicate cluster and at most ``per_source`` chunks per source; None disables the source limit.

    Chunks are hash-partitioned into shards of about ``shard_chunks``, so large sources or clusters cause no skew. Each
    shard is packed longest first, with ties broken by id. The result doesn't depend on the input's partitioning.

    A null source or cluster never conflicts. Null and negative lengths are treated as 0, and those documents are still
    assigned a bin. Duplicate rows are packed separately.
    """
    if capacity < 1 or shard_chunks < 1 or (per_source is not None and per_source < 1):
        raise ValueError("capacity, per_source and shard_chunks must be positive")
    documents = df.select(
        *named_columns(
            doc_id="bigint(doc_id)",
            length="greatest(bigint(n_tokens), 0)",
            source="string(source)",
            cluster="string(cluster)",
        )
    )
    chunks, metrics = materialise_with_metrics(
        documents.groupBy(documents.columns)
        .agg(*named_columns(copies="count(*)"))
        .select(
            "*",
            *named_columns(
                chunk=f"explode(sequence(0, int(greatest(length - 1, 0) DIV {capacity})))"
            ),
        ),
        chunks="coalesce(sum(copies), 0)",
    )
    n_shards = max(math.ceil(metrics["chunks"] / shard_chunks), 1)
    # Duplicate rows would all hash to the same shard, so distribute them round-robin.
    sharded = chunks.select(
        "*", *named_columns(turn=f"explode(sequence(0, least(copies, {n_shards}) - 1))")
    ).select(
        "doc_id",
        "chunk",
        *named_columns(
            token_start=f"chunk * {capacity}L",
            n_tokens=f"int(least(length - chunk * {capacity}L, {capacity}))",
        ),
        "source",
        "cluster",
        *named_columns(
            shard=f"(pmod(xxhash64(doc_id, chunk, length, source, cluster), {n_shards}) + turn) % {n_shards}",
            copy=f"explode(sequence(turn, copies - 1, {n_shards}))",
        ),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(_LONGEST_FIRST)
        sources, clusters = (
            shard[name].combine_chunks().dictionary_encode().indices
            for name in ("source", "cluster")
        )
        chunks = zip(
            shard["n_tokens"].to_pylist(), sources.to_pylist(), clusters.to_pylist()
        )
        bin_indices, offsets = np.array(list(best_fit(chunks, capacity, per_source))).T
        bin_ids = shard["shard"].to_numpy() << 32 | bin_indices
        packed = shard.drop("shard").append_column("bin_id", [bin_ids])
        return packed.append_column("bin_offset", [offsets.astype(np.int32)])

    by_shard = repartition_for_fanout(sharded.drop("copy"), "shard").groupBy("shard")
    return by_shard.applyInArrow(
        pack_shard, f"{_CHUNKS}, bin_id bigint, bin_offset int"
    )


@dataclass
class _Bin:
    """Bitmaps of the sources and clusters that have reached their limit in a bin."""

    sources: int = 0
    clusters: int = 0


def best_fit(
    chunks: Iterable[tuple[int, int | None, int | None]],
    capacity: int,
    per_source: int | None,
) -> Iterator[tuple[int, int]]:
    """Assign each (size, source id, cluster id) to the tightest compatible bin and yield (bin index, offset)."""
    bins: list[_Bin] = []
    bins_by_free_space: list[tuple[int, int]] = []
    source_counts: Counter[tuple[int, int | None]] = Counter()
    for size, source, cluster in chunks:
        source_bit, cluster_bit = (
            0 if code is None else 1 << code for code in (source, cluster)
        )
        for position in range(
            bisect_left(bins_by_free_space, (size, 0)), len(bins_by_free_space)
        ):
            free_space, bin_index = bins_by_free_space[position]
            if not (
                bins[bin_index].sources & source_bit
                or bins[bin_index].clusters & cluster_bit
            ):
                del bins_by_free_space[position]
                break
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append(_Bin())
        bins[bin_index].clusters |= cluster_bit
        source_counts[bin_index, source] += 1
        if source_counts[bin_index, source] == per_source:
            bins[bin_index].sources |= source_bit
        insort(bins_by_free_space, (free_space - size, bin_index))
        yield bin_index, capacity - free_space
