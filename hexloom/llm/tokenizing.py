"""Pre-tokenize texts into words that a BPE tokenizer encodes independently, so that their encodings can be cached."""

from __future__ import annotations

import os
import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hexloom.llm.batches import (
    WordBatch,
    concat_segments,
    lengths,
    to_list_array,
    sizes_to_offsets,
    raw_bytes,
    segment_sums,
    split_by_budget,
    text_slices,
)
from hexloom.llm.letter_words import encode_letter_words, is_letter_word, separator_id
from hexloom.llm.staging import share
from hexloom.llm.word_memo import WordCache

# Size limit for each worker process's cache of encoded words.
MEMO_BYTES = 48 << 20

_ENCODE_BYTES = 64 << 10
_COUNT_BYTES = 256 << 10
_PROBE_TEXT = (
    "It's 12 o'clock,  isn't it?\n\n  Él dijo: «así». a.b-c_d\t(x)  y \r\nEND. "
)

# Lookup table: whether a character ending in these two bytes may be whitespace.
_ENDS_SPACE = np.zeros((256, 256), bool)
_ENDS_SPACE[:, : ord(" ") + 1] = True
for _space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _ENDS_SPACE[tuple(_space.encode()[-2:])] = True


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. The folder defaults to the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Applies a ``tokenizers`` file word by word, without adding special tokens, truncating or padding.

    The file is read on construction and serialized with the object. A special token that appears literally in a text
    is encoded as its id.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._separator = separator_id(self._definition)
        added_token_chars = {
            c
            for token in self.library.get_added_tokens_decoder().values()
            for c in token.content
        }
        self._is_mark = _byte_set(set(string.punctuation) - added_token_chars)
        self._is_space = _byte_set(" \t\r\n")
        self._is_letter = _byte_set(string.ascii_letters)
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].as_py()
            != self.library.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"the tokenizer in {path} doesn't encode words independently of one another"
            )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("library", "_counts")
        }

    @cached_property
    def _counts(self) -> WordCache:
        return WordCache()

    @cached_property
    def library(self) -> Tokenizer:
        # Default to single-threaded encoding because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def split(self, texts: pa.Array) -> WordBatch:
        """Split texts where whitespace starts, and between an ASCII letter and a following punctuation mark.

        No token spans these boundaries in any Unicode version. Finer splits are left to the tokenizer, and every byte
        is preserved.
        """
        return WordBatch.of(*self._cut(texts))

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data = raw_bytes(texts)
        text_offsets = sizes_to_offsets(lengths(texts))
        candidates = np.flatnonzero((self._is_space | self._is_mark).take(data))
        prev = data[candidates - 1]
        prev2 = data[np.maximum(candidates - 2, 0)]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[candidates] = np.where(
            self._is_space[data[candidates]],
            ~_ENDS_SPACE[prev2, prev],
            self._is_letter[prev],
        )
        is_split[text_offsets] = True
        word_offsets = np.flatnonzero(is_split)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(word_offsets, text_offsets)

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids from the underlying tokenizer, bypassing the cache."""
        can_join = (
            np.zeros(len(words), bool)
            if self._separator is None
            else is_letter_word(words)
        )
        joinable = words.filter(can_join)
        standalone = words.filter(~can_join)
        parts = [self._known_ids[:0]]
        for span in split_by_budget(lengths(joinable), _ENCODE_BYTES):
            parts.append(
                encode_letter_words(joinable[span], self.library, self._separator)
            )
        for span in split_by_budget(lengths(standalone), _ENCODE_BYTES):
            strings = standalone[span].to_numpy(zero_copy_only=False).tolist()
            ids = [
                encoding.ids
                for encoding in self.library.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            parts.append(
                to_list_array(
                    np.fromiter(chain.from_iterable(ids), np.int32),
                    sizes_to_offsets(list(map(len, ids))),
                )
            )
        standalone_ranks = np.cumsum(~can_join)
        return pa.concat_arrays(parts).take(
            np.where(can_join, can_join.cumsum(), len(joinable) + standalone_ranks) - 1
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Only words missing from this process's cache are sent to the tokenizer."""
        words = self.split(texts)
        hit_indices = pc.index_in(self._known_words, words.distinct)
        is_new = np.ones(len(words.distinct), bool)
        is_new[hit_indices.drop_null().to_numpy()] = False
        new_words = words.distinct.filter(is_new)
        new_ids = self.encode_words(new_words)
        ids = pa.concat_arrays(
            [self._known_ids.filter(hit_indices.is_valid()), new_ids]
        )
        order = np.argsort(
            np.concatenate([hit_indices.drop_null().to_numpy(), np.flatnonzero(is_new)])
        )
        if self._known_words.nbytes + self._known_ids.nbytes < MEMO_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        else:
            self._known_words, self._known_ids = words.distinct, ids.take(order)
        return concat_segments(ids.take(order[words.codes]), words.offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens ``encode`` would produce per text, without storing or concatenating the ids."""
        words, offsets = self._cut(texts)
        counts = self._counts.get(words).astype(np.int32)
        miss_indices = np.flatnonzero(counts == 0)
        new_words = WordBatch.of(
            words.take(miss_indices), np.searchsorted(miss_indices, offsets)
        )
        new_counts = lengths(self.encode_words(new_words.distinct))
        self._counts.put(new_words.distinct, new_counts)
        counts[miss_indices] = new_counts[new_words.codes]
        return segment_sums(counts, offsets)


def token_length(spark: SparkSession, text: Column, tokenizer: WordTokenizer) -> Column:
    """Return the number of tokens in ``text``, or 0 if it is null."""
    broadcast_tokenizer = share(spark, tokenizer)

    @F.arrow_udf("int")
    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = [
            broadcast_tokenizer.value.count(part)
            for part in text_slices(texts, _COUNT_BYTES)
        ]
        return pa.array(np.concatenate(counts), pa.int32())

    return count_tokens(text.cast("string"))


def _byte_set(characters: str | set[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))
