"""Arrow and NumPy helpers for processing record batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time, limited because intermediate arrays are several times larger.
SLICE_BYTES = 4 << 20


class WordBatch(NamedTuple):
    """Dictionary-encoded words of a text batch. Text ``n`` consists of ``distinct[codes[offsets[n]:offsets[n + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> WordBatch:
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per distinct word."""
        return segment_sums(values[self.codes], self.offsets)


def split_on_space(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = lengths(tokens.flatten()) > 0
    return WordBatch.of(
        tokens.flatten().filter(is_word),
        sizes_to_offsets(is_word)[sizes_to_offsets(lengths(tokens))],
    )


def lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_segments(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists in each segment into a single list."""
    return to_list_array(lists.flatten(), sizes_to_offsets(lengths(lists))[offsets])


def raw_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a string or binary array."""
    is_large_type = values.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets,
        np.int64 if is_large_type else np.int32,
        values.offset + len(values) + 1,
    )
    return np.frombuffer(data or b"", np.uint8)[offsets[values.offset] : offsets[-1]]


def to_matrix(rows: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def split_by_budget(sizes: np.ndarray, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds ``budget`` by at most one item."""
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // budget, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def batch_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of each record batch, limiting the total size of ``column`` per slice."""
    yield from (
        batch[span]
        for batch in batches
        for span in split_by_budget(lengths(batch[column]), budget)
    )
    release_memory()


def text_slices(texts: pa.Array, budget: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield size-bounded slices of ``texts``, replacing nulls with empty strings."""
    yield from (
        texts[span].fill_null("") for span in split_by_budget(lengths(texts), budget)
    )
    release_memory()


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Spark's idle workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word, deterministic across processes."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective bit mixer for unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
