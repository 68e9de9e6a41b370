"""Batch-encode letter-only words in a single call to a byte-level BPE model.

For short words, the tokenizers library spends most of its time on input setup and pre-tokenization. A run of letters is
never split, so these words go directly to the BPE model, joined by a separator byte that appears in no merge.
"""

from __future__ import annotations

import codecs
import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hexloom.llm.batches import lengths, to_list_array, sizes_to_offsets, raw_bytes

# These are letters in every Unicode version. Words with other characters go through the full tokenizer pipeline.
_LETTER_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ſΑ-ΡΣ-Ωά-ώЁА-яёא-תء-غف-يぁ-んァ-ヶ一-龥]*$"

# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF
# Longer inputs merge more slowly, while inputs under 256 bytes would be added to the library's cache.
_WORDS_PER_CALL = 96

# A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def separator_id(tokenizer_json: str) -> int | None:
    """Return the separator's token id, or None if words can't safely be joined for this tokenizer."""
    config = json.loads(tokenizer_json)
    separator = _BYTE_TO_UNICODE[_SEPARATOR]
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space", True)
    ):
        return None
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if model.get("type") != "BPE" or any(map(model.get, unsupported_options)):
        return None
    if any(
        re.match(_LETTER_WORD, token["content"])
        for token in config.get("added_tokens", ())
    ):
        return None
    return (
        None
        if any(separator in "".join(merge) for merge in model["merges"])
        else model["vocab"].get(separator)
    )


def is_letter_word(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, _LETTER_WORD).to_numpy(zero_copy_only=False)


def encode_letter_words(
    words: pa.Array, tokenizer: Tokenizer, separator: int
) -> pa.ListArray:
    """Return the token ids of each word. ``separator`` must be the tokenizer's ``separator_id``."""
    sizes = lengths(words)
    joined_bytes = np.insert(raw_bytes(words), sizes_to_offsets(sizes)[1:], _SEPARATOR)
    byte_level_text, _ = codecs.charmap_decode(joined_bytes, "strict", _BYTE_TO_UNICODE)
    starts = sizes_to_offsets(sizes + 1)[:-1:_WORDS_PER_CALL].tolist()
    chunks = [
        byte_level_text[start:end] for start, end in zip(starts, [*starts[1:], None])
    ]
    encodings = Tokenizer(tokenizer.model).encode_batch_fast(
        chunks, add_special_tokens=False
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    ends = np.flatnonzero(ids == separator)
    return to_list_array(
        ids[ids != separator], np.append(0, ends - np.arange(len(ends)))
    )
