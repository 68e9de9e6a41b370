"""Exact word, character and line counts that measure how closely a text resembles prose."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from hexloom.llm.batches import (
    WordBatch,
    lengths,
    sizes_to_offsets,
    segment_ids,
    raw_bytes,
    segment_sums,
    split_on_space,
    text_slices,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_digits",
    "n_upper_words",
    "n_letterless_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
)


def text_statistics(text: Column) -> Column:
    """Return a struct of the ``COUNTS`` fields, which are all 0 for a null or blank text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_repeat_words`` counts the
    words covered by any trigram that occurs more than once in the text, including its first occurrence. Blank lines
    are ignored, and ``n_dup_lines`` counts the lines that duplicate an earlier one.
    """

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>")
    def compute_counts(texts: pa.Array) -> pa.Array:
        parts = [_compute_statistics(part) for part in text_slices(texts, 1 << 20)]
        return pa.StructArray.from_arrays(
            [np.concatenate([part[name] for part in parts]) for name in COUNTS], COUNTS
        )

    return compute_counts(text.cast("string"))


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_on_space(texts)
    word_bytes = raw_bytes(words.distinct)
    byte_offsets = sizes_to_offsets(lengths(words.distinct))
    per_word = {
        "word_chars": pc.utf8_length(words.distinct),
        "n_symbols": segment_sums(np.isin(word_bytes, list(SYMBOLS)), byte_offsets),
        "n_digits": segment_sums(
            (word_bytes >= ord("0")) & (word_bytes <= ord("9")), byte_offsets
        ),
        "n_upper_words": pc.utf8_is_upper(words.distinct),
        "n_letterless_words": pc.invert(
            pc.match_substring_regex(words.distinct, r"\pL")
        ),
    }
    counts = {
        name: words.total(np.asarray(values)) for name, values in per_word.items()
    }
    return {
        "n_words": np.diff(words.offsets),
        **counts,
        **_repetition_counts(words),
        **_line_counts(texts),
    }


def _repetition_counts(words: WordBatch) -> dict[str, np.ndarray]:
    """Count distinct words and words in repeated n-grams, factorizing word by word to avoid hash collisions."""
    text_indices = segment_ids(words.offsets)
    ngram_codes, distinct_pairs = _factorize_pairs(text_indices, words.codes)
    n_distinct = np.bincount(distinct_pairs >> 32, minlength=len(words.offsets) - 1)
    for shift in range(1, REPEAT_WINDOW):
        ngram_codes, _ = _factorize_pairs(ngram_codes[:-1], words.codes[shift:])
    within_text = text_indices[: len(ngram_codes)] == text_indices[REPEAT_WINDOW - 1 :]
    is_repeated = within_text & (np.bincount(ngram_codes, within_text)[ngram_codes] > 1)
    is_covered = np.zeros(len(text_indices), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[shift : shift + len(is_repeated)] |= is_repeated
    return {
        "n_distinct_words": n_distinct,
        "n_repeat_words": segment_sums(is_covered, words.offsets),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = WordBatch.of(line_lists.flatten(), sizes_to_offsets(lengths(line_lists)))
    has_word = lengths(pc.ascii_trim_whitespace(lines.distinct)) > 0
    _, distinct_pairs = _factorize_pairs(segment_ids(lines.offsets), lines.codes)
    n_distinct = np.bincount(
        distinct_pairs[has_word[distinct_pairs & 0xFFFFFFFF]] >> 32,
        minlength=len(texts),
    )
    return {
        "n_lines": lines.total(has_word),
        "n_dup_lines": lines.total(has_word) - n_distinct,
    }


def _factorize_pairs(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode pairs of 32-bit values, returning the codes and the distinct pairs packed into 64 bits."""
    encoded = pa.array(high.astype(np.int64) << 32 | low).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy()
