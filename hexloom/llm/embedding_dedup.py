"""Near-duplicate detection for embeddings by cosine similarity, using binary codes to select candidate pairs.

Vectors are bucketed by sampled bits of their codes, once per LSH band. Only the codes are shuffled in that step.
A pair whose upper confidence bound reaches the threshold is a candidate, and only then are its vectors fetched.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexloom.functions.sql import named_columns
from hexloom.llm.batches import (
    batch_slices,
    lengths,
    to_list_array,
    to_matrix,
    raw_bytes,
    splitmix64,
)
from hexloom.llm.binary_codes import MIN_BITS, BinaryCoder
from hexloom.llm.documents import KEY_TYPE, key_expr
from hexloom.llm.linking import (
    LINKS,
    assign_components,
    deduplicate_nodes,
    summarize_links,
)
from hexloom.llm.salting import with_group_totals
from hexloom.llm.tiles import TILE, Tile, map_tiles, replicate_to_tiles
from hexloom.runtime import store, materialise_with_metrics

BUCKET_VECTORS = 512
BLOCK_VECTORS = 1024

_ENCODED_SCHEMA = pa.schema(
    dict(
        fingerprint=pa.binary(),
        vector=pa.list_(pa.float64()),
        code=pa.binary(),
        factors=pa.list_(pa.float32()),
    )
)
_BAND_BYTES = 2 * MIN_BITS // 8
_COMPONENTS_AT_ONCE = 256 << 10


def link_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.9999,
    seed: int = 0,
    bucket_vectors: int = BUCKET_VECTORS,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Every link has a cosine similarity of at least ``threshold`` in double precision. A pair at the threshold is found
    with probability ``recall`` at any table size, and more similar pairs with higher probability. ``component_id`` is
    the minimum id in the connected component, and ``kept`` marks that vector.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked. Neither are vectors of
    different dimensions. Duplicate rows link to each other and get identical results.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vector_expr = "CAST(embedding AS ARRAY<DOUBLE>)"
    vectors = embeddings.select(
        *named_columns(key=key_expr("bigint(vec_id)", vector_expr), vector=vector_expr)
    )
    schema = f"key {KEY_TYPE}, fingerprint binary, vector array<double>, code binary, factors array<float>"
    encoded = store(vectors.mapInArrow(partial(_encode, seed), schema))
    valid_rows = encoded.filter("fingerprint IS NOT NULL")
    nodes = deduplicate_nodes(valid_rows, "vector", "code", "factors").select(
        "*", *named_columns(dimension="size(vector)")
    )
    nodes, metrics = materialise_with_metrics(nodes, nodes="count(*)")
    codes = nodes.select("node", "dimension", "code", "factors")

    # Use more bits per band as the table grows, to keep bucket sizes roughly constant.
    search = _BandedSearch(
        threshold,
        recall,
        seed,
        math.ceil(math.log2(max(metrics["nodes"] / bucket_vectors, 2))),
    )
    members = codes.drop("factors").mapInArrow(
        search.buckets, "node bigint, band int, bucket bigint"
    )
    members = with_group_totals(members, "bucket", "node", "size > 1", size="count(*)")
    members = members.selectExpr(
        "node", "band", "bucket", f"ceil(size / {block_vectors}) AS blocks"
    )
    candidate_schema = (
        "node bigint, band int, block int, bucket bigint, low int, high int"
    )
    candidates = map_tiles(
        replicate_to_tiles(members.join(codes, "node")),
        search.suspects,
        candidate_schema,
    )
    candidates = candidates.join(
        nodes.select(*codes.columns, "vector", "copies"), "node"
    )
    links = store(map_tiles(candidates, search.verify, LINKS))

    invalid_rows = encoded.filter("fingerprint IS NULL").select(
        "key", *named_columns(n_links="0L", leader="key")
    )
    return (
        assign_components(valid_rows, nodes, links)
        .union(invalid_rows)
        .select(
            *named_columns(
                vec_id="key.id",
                n_links="n_links",
                component_id="leader.id",
                kept="key = leader",
            )
        )
    )


class _CoderCache(dict):
    """Cache that lazily creates one ``BinaryCoder`` per dimension."""

    def __init__(self, seed: int):
        super().__init__()
        self.seed = seed

    def __missing__(self, dimension: int) -> BinaryCoder:
        return self.setdefault(dimension, BinaryCoder(dimension, self.seed))


class _BandedSearch:
    """LSH banding on code bits followed by a confidence-bound filter. Each gets half of the false-negative budget."""

    def __init__(self, threshold: float, recall: float, seed: int, band_bits: int):
        self.threshold = threshold
        self.coders = _CoderCache(seed)
        max_miss_prob = (1 - recall) / 2
        bits = 8 * _BAND_BYTES
        self.deviations = math.sqrt(-2 * math.log(max_miss_prob))
        # A bit differs with probability angle / pi. A band misses a pair if it samples a differing bit.
        flip_prob = math.acos(threshold) / math.pi
        hamming_pmf = np.array(
            [
                math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
                for n in range(bits + 1)
            ]
        )
        miss_probs = np.array(
            [
                1 - math.comb(bits - n, band_bits) / math.comb(bits, band_bits)
                for n in range(bits + 1)
            ]
        )
        rng, self.bands = np.random.default_rng(seed), []
        while hamming_pmf @ miss_probs ** len(self.bands) > max_miss_prob:
            self.bands.append(rng.choice(bits, band_bits, replace=False))

    def buckets(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension, indices in _group_by_size(batch["dimension"].to_numpy()):
                group = batch.take(indices)
                for band, keys in enumerate(
                    self._band_keys(_code_matrix(group), len(self.bands))
                ):
                    buckets = splitmix64(
                        keys + np.uint64(band * 2**32 + dimension)
                    ).view(np.int64)
                    bands = np.full(len(group), band, np.int32)
                    yield pa.record_batch(
                        {"node": group["node"], "band": bands, "bucket": buckets}
                    )

    def suspects(self, tile: Tile) -> dict[str, np.ndarray]:
        """Return the rows of a tile that belong to at least one candidate pair."""
        indices = np.flatnonzero(np.bincount(np.concatenate(self._candidates(tile))))
        return {
            name: tile.rows[name].to_numpy()[indices]
            for name in ("node", "band", "block", *TILE)
        }

    def verify(self, tile: Tile) -> dict[str, np.ndarray]:
        """Verify candidates by exact cosine similarity. The filtered tile yields the same candidates as the full tile."""
        first, second = self._candidates(tile)
        vectors = to_matrix(tile.rows["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        dot_products = (vectors[tile.left] @ vectors[tile.right].T)[
            first, second - tile.right.start
        ]
        is_match = dot_products / (norms[first] * norms[second]) >= self.threshold
        return summarize_links(tile, first[is_match], second[is_match])

    def _candidates(self, tile: Tile) -> tuple[np.ndarray, np.ndarray]:
        """Return pairs that pass the confidence bound. A pair that collides in several bands is kept only in the first."""
        coder = self.coders[tile.rows["dimension"][0].as_py()]
        codes = _code_matrix(tile.rows)
        factors = to_matrix(tile.rows["factors"])
        variances = coder.variances(factors, self.threshold)
        margins = self.deviations * np.sqrt(
            variances[tile.left, None] + variances[tile.right]
        )
        first, second = tile.pairs(
            coder.estimates(codes, factors, tile.left, tile.right) + margins
            >= self.threshold
        )
        for keys in self._band_keys(codes, tile.rows["band"][0].as_py()):
            if not len(first):
                break
            keys_differ = keys[first] != keys[second]
            first = first[keys_differ]
            second = second[keys_differ]
        return first, second

    def _band_keys(self, codes: np.ndarray, num_bands: int) -> Iterator[np.ndarray]:
        """For each of the first ``num_bands`` bands, yield every code's sampled bits packed into an integer key."""
        bits = np.unpackbits(codes[:, :_BAND_BYTES], axis=1)
        for positions in self.bands[:num_bands]:
            yield bits[:, positions] @ (
                np.uint64(1) << np.arange(len(positions), dtype=np.uint64)
            )


def _encode(seed: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute binary codes and correction factors for each row, emitting nulls for invalid vectors."""
    coders = _CoderCache(seed)
    for batch in batch_slices(batches, "vector", _COMPONENTS_AT_ONCE):
        is_invalid = np.ones(len(batch), bool)
        for dimension, indices in _group_by_size(lengths(batch["vector"])):
            vectors = (
                batch["vector"]
                .take(indices)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(indices), dimension)
            )
            max_abs = np.abs(vectors).max(axis=1, initial=0)
            if not (is_valid := np.isfinite(max_abs) & (max_abs > 0)).any():
                continue
            is_invalid[indices[is_valid]] = False
            # Scaling by a power of two is exact, and keeps squares from overflowing. Adding 0 removes negative zeros.
            vectors = (
                np.ldexp(vectors[is_valid], -np.frexp(max_abs[is_valid])[1][:, None])
                + 0.0
            )
            codes, factors = coders[dimension].encode(
                vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            )
            row_offsets = np.arange(len(vectors) + 1)
            columns = [
                [
                    hashlib.blake2b(vector, digest_size=16).digest()
                    for vector in vectors
                ],
                to_list_array(vectors.ravel(), dimension * row_offsets),
                [code.tobytes() for code in codes],
                to_list_array(factors.ravel(), 2 * row_offsets),
            ]
            yield pa.record_batch(columns, _ENCODED_SCHEMA).add_column(
                0, "key", batch["key"].take(indices[is_valid])
            )
        if is_invalid.any():
            nulls = [
                pa.nulls(is_invalid.sum(), field.type) for field in _ENCODED_SCHEMA
            ]
            yield pa.record_batch(nulls, _ENCODED_SCHEMA).add_column(
                0, "key", batch["key"].filter(is_invalid)
            )


def _group_by_size(sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    return ((size, np.flatnonzero(sizes == size)) for size in np.unique(sizes).tolist())


def _code_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return raw_bytes(batch["code"]).reshape(len(batch), -1)
