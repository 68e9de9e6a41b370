"""Partition sparse feature rows into blocks so that all rows of each rare indicator are co-located in one block.

That block can evaluate splits on the indicator locally, so growing a tree needs no shuffle. A row is replicated to every
block that owns one of its rare indicators. Co-occurring indicators, like a district and its neighbourhoods, share a
block to limit replication. The driver holds only a few statistics per column and a sample for the bin borders.
"""

from __future__ import annotations

import math
import pickle
import threading
from collections.abc import Iterator
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.functions.sql import named_columns
from hexloom.ml import histograms
from hexloom.ml.histograms import BINS, Block
from hexloom.runtime import pin, register_modules_by_value

# Approximate sample size for the bin border quantiles, as in Spark's own trees. Binning and training use all rows.
BORDER_SAMPLE_ROWS = 10_000

_ROWS_PER_BLOCK = 160_000
_MAX_RARE_ROWS = 8_192

_BLOCK_CACHE: WeakKeyDictionary[DataFrame, tuple[threading.Lock, dict]] = (
    WeakKeyDictionary()
)

register_modules_by_value(__name__, histograms.__name__)


class Layout(NamedTuple):
    """The ``numeric`` slots, their bin ``borders`` and the ``common`` indicators. Other slots are rare indicators."""

    numeric: np.ndarray
    borders: list[list[float]]
    common: np.ndarray


def vector_width(dataset: DataFrame) -> int:
    """Return the length of the ``features`` vector, or 0 if the dataset is empty."""
    first = (
        dataset.select(F.unwrap_udt("features").alias("v"))
        .selectExpr("coalesce(v.size, size(v.values))")
        .first()
    )
    return first[0] if first else 0


def enable_block_cache(pinned_df: DataFrame) -> DataFrame:
    """Cache the blocks built by the first booster for reuse by the others. The DataFrame's rows must not change."""
    _BLOCK_CACHE[pinned_df] = threading.Lock(), {}
    return pinned_df


def partition_into_blocks(dataset: DataFrame, width: int) -> tuple[RDD, Layout]:
    """Build one ``Block`` field tuple per task from deterministically ordered ``features`` and ``label`` rows."""
    lock, cache = _BLOCK_CACHE.get(dataset) or (threading.Lock(), {})
    with lock:
        if (cache_key := (width, _ROWS_PER_BLOCK)) not in cache:
            cache[cache_key] = _build_blocks(dataset, *cache_key)
        return cache[cache_key]


def _build_blocks(
    dataset: DataFrame, width: int, rows_per_block: int
) -> tuple[RDD, Layout]:
    rows = dataset.select("label", F.unwrap_udt("features").alias("v")).selectExpr(
        "monotonically_increasing_id() AS id",
        "IF(abs(label) < double('inf'), double(label), raise_error('labels must be finite numbers')) AS label",
        "coalesce(v.indices, sequence(0, size(v.values) - 1)) AS slots",
        "v.values",
    )
    row_count = rows.count()
    tasks = max(math.ceil(row_count / rows_per_block), 2)
    rows = rows.coalesce(4 * tasks)
    entries = rows.selectExpr(
        "inline(arrays_zip(slots, values)) AS (slot, value)"
    ).filter("value != 0")
    slot_stats = entries.groupBy("slot").agg(
        *named_columns(rows="count(*)", is_indicator="bool_and(value = 1)")
    )
    slots, sizes, is_indicator = (
        column.to_numpy() for column in slot_stats.toArrow().sort_by("slot").columns
    )
    is_rare = is_indicator & (sizes <= min(_MAX_RARE_ROWS, row_count // (8 * tasks)))
    numeric_slots = slots[~is_indicator]
    sample = rows.filter(
        f"pmod(xxhash64(id), {row_count}) < {BORDER_SAMPLE_ROWS}"
    ).toArrow()
    layout = Layout(
        numeric_slots,
        list(map(_borders, _to_dense(sample, numeric_slots))),
        slots[is_indicator & ~is_rare],
    )
    block_by_slot = _owners(
        rows, np.bincount(slots[is_rare], sizes[is_rare], width), tasks
    )

    def build_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            block = _block(
                pa.Table.from_batches(partition_batches), layout, block_by_slot
            )
            yield pa.record_batch({"fields": [pickle.dumps(tuple(block))]})

    with_owners = rows.withColumn(
        "owners",
        F.array_distinct(F.array_remove(_lookup_by_slot(block_by_slot, -1), -1)),
    )
    replicate_sql = f"posexplode(IF(size(owners) > 0, owners, array(pmod(hash(id), {tasks})))) AS (copy, block)"
    partitioned = with_owners.selectExpr(*rows.columns, replicate_sql).repartitionById(
        tasks, "block"
    )
    return (
        pin(partitioned.mapInArrow(build_block, "fields binary")).rdd.map(
            lambda row: pickle.loads(row.fields)
        ),
        layout,
    )


def _owners(rows: DataFrame, rare_sizes: np.ndarray, tasks: int) -> np.ndarray:
    """Assign each rare slot a block by hashing the rare indicator most often largest in its rows. Others get -1."""
    with_sizes = rows.select("slots", _lookup_by_slot(rare_sizes, 0).alias("sizes"))
    with_leader = with_sizes.selectExpr(
        "*", "slots[int(array_position(sizes, array_max(sizes))) - 1] AS leader"
    )
    slot_leaders = with_leader.selectExpr(
        "leader", "inline(arrays_zip(slots, sizes)) AS (slot, size)"
    ).filter("size > 0")
    owner_agg = named_columns(
        owner=f"pmod(hash(max_by(leader, shiftleft(count, 32) + leader)), {tasks})"
    )
    assignments = (
        slot_leaders.groupBy("slot", "leader")
        .count()
        .groupBy("slot")
        .agg(*owner_agg)
        .toArrow()
    )
    block_by_slot = np.full(len(rare_sizes), -1, np.int32)
    block_by_slot[assignments["slot"].to_numpy()] = assignments["owner"].to_numpy()
    return block_by_slot


def _lookup_by_slot(numbers: np.ndarray, default: int) -> Column:
    """Look up each of a row's ``slots`` in ``numbers``, using ``default`` where the slot's value is zero."""
    numbers = numbers.astype(np.int32)

    @F.arrow_udf("array<int>")
    def look_up(slots: pa.Array, values: pa.Array) -> pa.Array:
        mapped = np.where(
            values.flatten().to_numpy() != 0,
            numbers[slots.flatten().to_numpy()],
            default,
        )
        offsets = slots.offsets.to_numpy()
        return pa.ListArray.from_arrays(offsets - offsets[0], mapped)

    return look_up("slots", "values")


def _nonzero_entries(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, slots and values of all nonzero entries."""
    slots, values = (rows[name].combine_chunks() for name in ("slots", "values"))
    values = values.flatten().to_numpy()
    nonzero = values != 0
    return (
        slots.value_parent_indices().to_numpy()[nonzero],
        slots.flatten().to_numpy()[nonzero],
        values[nonzero],
    )


def _to_dense(rows: pa.Table, numeric_slots: np.ndarray) -> np.ndarray:
    row, slot, value = _nonzero_entries(rows)
    matrix = np.zeros((len(numeric_slots), len(rows)))
    is_numeric = np.isin(slot, numeric_slots)
    matrix[np.searchsorted(numeric_slots, slot[is_numeric]), row[is_numeric]] = value[
        is_numeric
    ]
    if not np.isfinite(matrix).all():
        raise ValueError("features must be finite numbers")
    return matrix


def _borders(values: np.ndarray) -> list[float]:
    """Return midpoints between distinct values that form approximately equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints.tolist()
    next_midranks = np.cumsum(counts)[:-1] + counts[1:] / 2
    border_indices = [-1]
    for n in range(1, BINS):
        border_indices.append(
            max(
                np.searchsorted(next_midranks, n * len(values) / BINS, "right"),
                border_indices[-1] + 1,
            )
        )
    return [float(midpoints[n]) for n in border_indices[1:] if n < len(midpoints)]


def _block(rows: pa.Table, layout: Layout, block_by_slot: np.ndarray) -> Block:
    rows = rows.sort_by([("copy", "ascending"), ("id", "ascending")])
    num_primary = int(np.count_nonzero(rows["copy"].to_numpy() == 0))
    bins = np.zeros((len(layout.numeric), len(rows)), np.uint8)
    for column, values in enumerate(_to_dense(rows, layout.numeric)):
        bins[column] = np.searchsorted(layout.borders[column], values)
    row, slot, _ = _nonzero_entries(rows)
    is_indicator = ~np.isin(slot, layout.numeric)
    row = row[is_indicator].astype(np.int32)
    slot = slot[is_indicator].astype(np.int64)
    is_counted = np.where(
        block_by_slot[slot] < 0,
        row < num_primary,
        block_by_slot[slot] == rows["block"][0].as_py(),
    )
    key = np.where(is_counted, slot, ~slot)
    order = np.argsort(key, kind="stable")
    keys, starts = np.unique(key[order], return_index=True)
    ids = rows["id"].to_numpy()
    labels = rows["label"].to_numpy()
    return Block(
        ids,
        labels,
        num_primary,
        layout.numeric,
        bins,
        layout.common,
        keys,
        np.append(starts, len(row)),
        row[order],
    )
