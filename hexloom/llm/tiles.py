"""Pairwise comparison within buckets, without collecting a whole bucket or materializing its pairs.

Each bucket is hash-partitioned into blocks of bounded size, and a tile holds one or two blocks. Every pair of members
belongs to exactly one tile, tiles are distributed across all tasks, and a tile returns at most one row per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexloom.functions.sql import named_columns
from hexloom.llm.batches import release_memory
from hexloom.runtime import repartition_for_fanout

TILE = ("bucket", "low", "high")
_TILES_PER_BATCH = 256


class Tile(NamedTuple):
    """A unit of comparison that pairs each row in ``rows[left]`` with every later row in ``rows[right]``."""

    rows: pa.RecordBatch
    left: slice
    right: slice

    def pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the pairs selected by a left-by-right mask."""
        first, second = np.nonzero(mask)
        second = second + self.right.start
        return first[first < second], second[first < second]


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to its tiles. Requires ``node``, ``bucket`` and ``blocks`` (the bucket's block count)."""
    return (
        members.select(
            "*", *named_columns(block="int(pmod(xxhash64(node, bucket), blocks))")
        )
        .select("*", *named_columns(other="explode(sequence(0, int(blocks) - 1))"))
        .select(
            "*",
            *named_columns(low="least(block, other)", high="greatest(block, other)"),
        )
        .drop("blocks", "other")
    )


def map_tiles(
    df: DataFrame, compare: Callable[[Tile], Mapping[str, np.ndarray]], schema: str
) -> DataFrame:
    """Apply ``compare``, which returns columns keyed by name, to every tile produced by ``replicate_to_tiles``."""

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = map(compare, _iter_tiles(batches))
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.record_batch(
                {
                    name: np.concatenate([columns[name] for columns in chunk])
                    for name in chunk[0]
                }
            )
        release_memory()

    return (
        repartition_for_fanout(df, *TILE)
        .sortWithinPartitions(*TILE, "block", "node")
        .mapInArrow(compare_tiles, schema)
    )


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    for (_, low, high), parts in groupby(
        _split_by_tile_key(batches), key=itemgetter(0)
    ):
        parts = [part for _, part in parts]
        rows = parts[0] if len(parts) == 1 else pa.concat_batches(parts)
        if low == high:
            yield Tile(rows, slice(0, len(rows)), slice(0, len(rows)))
        else:
            split_index = int(np.searchsorted(rows["block"].to_numpy(), high))
            yield Tile(rows, slice(0, split_index), slice(split_index, len(rows)))


def _split_by_tile_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in TILE])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield keys[start].tolist(), batch[start:end]
