"""A cache of token counts for short words, with constant-time lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from hexloom.llm.batches import lengths, sizes_to_offsets, raw_bytes

_KEY_BYTES = 16
# This byte never occurs in valid UTF-8.
_PAD_BYTE = 0xFF
# Key padding masks, indexed by word length. A word of _KEY_BYTES or more gets a key that is all padding.
_PAD_MASKS = np.where(
    np.arange(_KEY_BYTES) >= np.arange(_KEY_BYTES + 1)[:, None] % _KEY_BYTES,
    _PAD_BYTE,
    0,
)
_PAD_MASKS = _PAD_MASKS.astype(np.uint8).view("<u8")
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


class WordCache:
    """A direct-mapped cache of ``2 ** bits`` slots, in which a new word evicts the entry in its slot.

    Each slot stores the whole word (up to 15 bytes) with its count in the last byte, so a hash collision never causes
    a false hit.
    """

    def __init__(self, bits: int = 20):
        self._shift = np.uint64(64 - bits)
        self._table = np.tile(_PAD_MASKS[0], (1 << bits, 1))

    def get(self, words: pa.Array) -> np.ndarray:
        """Return each word's cached token count, or 0 on a cache miss."""
        keys = _cache_keys(words)
        keys ^= self._table.take(self._places(keys), axis=0)
        return keys.view(np.uint8)[:, -1] * (
            keys[:, 0] | keys[:, 1] << np.uint64(8) == 0
        )

    def put(self, words: pa.Array, counts: np.ndarray) -> None:
        is_cacheable = (lengths(words) < _KEY_BYTES) & (counts <= _PAD_BYTE)
        keys = _cache_keys(words)[is_cacheable]
        slots = self._places(keys)
        keys.view(np.uint8)[:, -1] ^= counts[is_cacheable].astype(np.uint8)
        self._table.view(f"V{_KEY_BYTES}")[slots] = keys.view(f"V{_KEY_BYTES}")

    def _places(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys[:, 0] * _HASH_MULTIPLIERS[0] + keys[:, 1] * _HASH_MULTIPLIERS[1])
            >> self._shift
        ).view(np.int64)


def _cache_keys(words: pa.Array) -> np.ndarray:
    sizes = lengths(words)
    data = np.pad(raw_bytes(words), (0, _KEY_BYTES))
    windows = np.ndarray(
        len(data) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", data, strides=(1,)
    )
    keys = windows[sizes_to_offsets(sizes)[:-1]].view("<u8").reshape(-1, 2)
    keys |= _PAD_MASKS.take(sizes, axis=0, mode="clip")
    return keys
