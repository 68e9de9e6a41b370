"""Near-duplicate detection using a Jaccard similarity join on word n-grams."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.functions.sql import named_columns
from hexloom.llm.batches import (
    batch_slices,
    hash_words,
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    splitmix64,
    split_on_space,
)
from hexloom.llm.chosen_path import TOKENS, ChosenPaths, min_hash_tokens
from hexloom.llm.components import connected_components
from hexloom.llm.documents import DOCUMENT_KEY, KEY_TYPE, keyed_texts
from hexloom.llm.linking import (
    LINKS,
    assign_components,
    deduplicate_nodes,
    summarize_links,
)
from hexloom.llm.salting import with_group_totals
from hexloom.llm.staging import freeing_shuffles
from hexloom.llm.tiles import Tile, map_tiles, replicate_to_tiles
from hexloom.runtime import store

SHINGLE_WORDS = 5

BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 500_000

_WORD_WEIGHT = np.uint64(0x9E3779B97F4A7C15)
_MATRIX_CELLS = 4 << 20


def similarity_classes(
    docs: DataFrame,
    search: ChosenPaths = ChosenPaths(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each row.

    Two documents are linked if the Jaccard similarity of their lowercased ``shingle_words``-word shingles meets the
    threshold of ``search``. ``n_links`` counts the other directly linked rows, including exact duplicates.
    ``class_id`` is the smallest id in the connected component, and ``kept`` flags that document. Every link is
    verified against the full sets of 64-bit shingle hashes.

    A text with fewer than ``shingle_words`` words forms a single shingle, so texts without words are all duplicates.
    Duplicate rows link to each other and get identical results.
    """
    return _cluster_documents(docs, search, shingle_words).select(
        *named_columns(
            doc_id="key.id",
            class_id="leader.id",
            n_links="n_links",
            kept="key = leader",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPaths = ChosenPaths(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id in each ``similarity_classes`` cluster, preserving all columns.

    Ties on id and text are broken by keeping the row whose other columns sort first as JSON.
    """
    duplicate_keys = (
        _cluster_documents(docs, search, shingle_words)
        .filter("key != leader")
        .select("key")
        .distinct()
    )
    rows = docs.select(
        *named_columns(
            key=DOCUMENT_KEY, row="struct(*)", rest="to_json(struct(* EXCEPT (text)))"
        )
    )
    distinct_rows = rows.groupBy("key").agg(*named_columns(row="min_by(row, rest)"))
    return distinct_rows.join(duplicate_keys, "key", "left_anti").select("row.*")


def select_with_cluster(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and add each row's ``class_id`` from ``similarity_classes`` as the string column ``cluster``.

    A cluster with only null ids is identified by the hash of one of its texts. The join key covers both id and text,
    so rows with null or duplicate ids get the correct cluster without join fan-out.
    """
    duplicates = (
        _cluster_documents(docs, ChosenPaths(), SHINGLE_WORDS)
        .filter("key != leader")
        .select("key", "leader")
        .distinct()
    )
    rows = docs.select(
        *named_columns(key=DOCUMENT_KEY), F.struct(*columns).alias("row")
    ).join(duplicates, "key", "left")
    clustered = rows.select("row", *named_columns(leader="coalesce(leader, key)"))
    return clustered.select(
        "row.*",
        *named_columns(
            cluster="coalesce(string(leader.id), concat('#', hex(leader.digest)))"
        ),
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = split_on_space(pc.utf8_lower(texts))
    hashes = hash_words(words.distinct)[words.codes]
    for start, end in pairwise(words.offsets.tolist()):
        width = min(shingle_words, end - start)
        shingles = np.zeros(end - start - width + 1, np.uint64)
        for offset in range(start, start + width):
            shingles = shingles * _WORD_WEIGHT + hashes[offset : offset + len(shingles)]
        shingles = np.sort(splitmix64(shingles))
        yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _cluster_documents(
    docs: DataFrame, search: ChosenPaths, shingle_words: int
) -> DataFrame:
    """Cluster similar documents. Text is shuffled only to verify each connected component of candidates, in tiles."""
    texts = keyed_texts(docs)
    schema = f"key {KEY_TYPE}, fingerprint binary, shingles int, tokens array<smallint>"
    n_blocks_expr = f"ceil(least(count(*), greatest(count(*) / {BLOCK_DOCUMENTS}, sum(shingles) / {BLOCK_SHINGLES})))"
    with freeing_shuffles(docs.sparkSession):
        sketches = store(
            texts.mapInArrow(partial(_compute_sketches, shingle_words), schema)
        )
        nodes = store(deduplicate_nodes(sketches, "shingles", "tokens"))
        components = connected_components(
            search.candidate_edges(nodes)
        ).withColumnRenamed("root", "bucket")
        candidates = with_group_totals(
            components.join(nodes.drop("salts"), "node"),
            "bucket",
            "node",
            blocks=n_blocks_expr,
        )
        members = candidates.select("key", "node", "copies", "bucket", "blocks").join(
            texts, "key"
        )
        members = members.dropDuplicates(["key"]).drop("key")
        links = store(
            map_tiles(
                replicate_to_tiles(members),
                partial(_verify_candidates, search.threshold, shingle_words),
                LINKS,
            )
        )
    return assign_components(sketches, nodes, links)


def _compute_sketches(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batch_slices(batches):
        doc_shingles = list(shingle_sets(batch["text"], shingle_words))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "fingerprint": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in doc_shingles
                ],
                "shingles": pa.array(map(len, doc_shingles), pa.int32()),
                "tokens": to_list_array(
                    np.concatenate(list(map(min_hash_tokens, doc_shingles))),
                    TOKENS * np.arange(len(doc_shingles) + 1),
                ),
            }
        )


def _verify_candidates(
    threshold: float, shingle_words: int, tile: Tile
) -> dict[str, np.ndarray]:
    """Link the pairs in a tile whose exact Jaccard similarity meets ``threshold``.

    Intersection sizes come from products of a document-shingle incidence matrix, restricted to shared shingles.
    """
    doc_shingles = list(shingle_sets(tile.rows["text"], shingle_words))
    sizes = np.array([len(shingles) for shingles in doc_shingles])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(doc_shingles), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    rows = segment_ids(sizes_to_offsets(sizes))[is_shared[shingle_ids]]
    columns = sizes_to_offsets(is_shared)[shingle_ids[is_shared[shingle_ids]]]
    size_sums = sizes[tile.left, None] + sizes[tile.right]
    intersections = np.zeros(size_sums.shape)
    step = _MATRIX_CELLS // len(doc_shingles)
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, step):
        incidence = np.zeros(
            (len(doc_shingles), min(step, n_columns - start)), np.float32
        )
        in_slice = (columns >= start) & (columns < start + step)
        incidence[rows[in_slice], columns[in_slice] - start] = 1
        intersections += incidence[tile.left] @ incidence[tile.right].T
    return summarize_links(
        tile, *tile.pairs(intersections / (size_sums - intersections) >= threshold)
    )
