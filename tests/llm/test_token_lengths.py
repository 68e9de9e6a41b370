"""Tests for the per-word fast paths in token counting. All texts are synthetic."""

import json
import sys
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hexloom.llm.letter_words import is_letter_word
from hexloom.llm.queries import BYTE_TOKENIZER
from hexloom.llm.tokenizing import WordTokenizer, tokenizer_file
from hexloom.llm.word_memo import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

FRAGMENTS = [*filter(None, EDGE_CASE_TEXTS), *" \n\x00aÿßж漢'.", "seventy", "\x00" * 15]


def encode_unchunked(tokenizer: WordTokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.library.encode_batch_fast(
            texts, add_special_tokens=False
        )
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_reference_tokenizer(byte_tokenizer, word_tokenizer, texts):
    for tokenizer in (byte_tokenizer, word_tokenizer):
        assert tokenizer.count(pa.array(texts)).tolist() == list(
            map(len, encode_unchunked(tokenizer, texts))
        )


def test_alphabetic_words_avoid_per_word_tokenizer_calls(byte_tokenizer, monkeypatch):
    characters = pa.array(filter(str.isprintable, map(chr, range(sys.maxunicode))))
    letters = characters.filter(is_letter_word(characters)).to_pylist()
    words = [
        *prose(1, 500).split(),
        *(f" a{letter}{letter}s" for letter in letters if letter != " "),
        " ",
        "",
    ]
    expected = encode_unchunked(byte_tokenizer, words)
    monkeypatch.setattr(
        byte_tokenizer, "library", Mock(["model"], model=byte_tokenizer.library.model)
    )
    assert byte_tokenizer.encode_words(pa.array(words)).to_pylist() == expected


def test_alphabetic_added_token_is_matched_inside_word(tmp_path):
    config = json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_text())
    config["added_tokens"].append(
        config["added_tokens"][0] | {"id": 50257, "content": "kemo"}
    )
    (tmp_path / "added.json").write_text(json.dumps(config))
    assert (
        50257
        in WordTokenizer(str(tmp_path / "added.json"))
        .encode(pa.array(["a bakemonu"]))[0]
        .as_py()
    )


def test_cache_collisions_never_return_wrong_counts():
    words = pa.array(
        sorted(
            {
                stem + "\x00" * n
                for stem in ("a", "b", "abcdefghi", "abcdefghj")
                for n in range(20)
            }
        )
    )
    cache = WordCache(bits=2)
    counts = np.arange(1, len(words) + 1)
    assert not cache.get(words).any()
    cache.put(words, counts)
    cached_counts = cache.get(words)
    assert (
        0 < np.count_nonzero(cached_counts) <= 4
        and ((cached_counts == 0) | (cached_counts == counts)).all()
    )
