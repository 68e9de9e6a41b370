import json
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hexloom.llm import bpe, queries, tokenizing
from hexloom.llm.tokenizing import WordTokenizer, tokenizer_file
from tests.helpers import (
    assert_same_rows,
    data_dir,
    explain_plan,
    collect_tuples,
    table,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_edge_case_rows, prose

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　aSé漢1.'!|<́",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def encode_unchunked(tokenizer: WordTokenizer, text: str | None) -> list[int]:
    return tokenizer.library.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    byte_tokenizer, word_tokenizer, texts
):
    for tokenizer in (byte_tokenizer, word_tokenizer):
        assert tokenizer.encode(pa.array(texts)).to_pylist() == [
            encode_unchunked(tokenizer, text) for text in texts
        ]


def test_encoding_is_unchanged_when_cache_is_full(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 2000)
    for text in (prose(seed, 40) for seed in range(20)):
        assert byte_tokenizer.encode(pa.array([text])).to_pylist() == [
            encode_unchunked(byte_tokenizer, text)
        ]


def test_rejects_position_dependent_tokenizer(tmp_path):
    config = json.loads(Path(tokenizer_file(queries.BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        WordTokenizer(str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize("frequent_bytes", [0, 3000])
def test_edge_case_rows_round_trip_through_both_join_paths(
    spark, byte_tokenizer, no_broadcasts, frequent_bytes
):
    rows = make_edge_case_rows(30_000)
    encoded = bpe.encode(
        make_documents(spark, rows), byte_tokenizer, frequent_bytes
    ).selectExpr("*", "ids AS id")
    expected = [
        (doc_id, encode_unchunked(byte_tokenizer, text), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(bpe.decode(encoded, byte_tokenizer), expected)


def test_decoding_arbitrary_ids_matches_library_without_shuffle(spark, byte_tokenizer):
    vocab_ids = list(range(byte_tokenizer.library.get_vocab_size()))
    sequences = [
        vocab_ids,
        vocab_ids[::-1],
        encode_unchunked(byte_tokenizer, EDGE_CASE_TEXTS[8])[::2],
        [7, 99_999, 8],
        [],
    ]
    encoded = table(
        spark,
        [*enumerate(sequences), (8, None), (9, [None, 7])],
        "piece int, ids array<int>",
    )
    decoded = bpe.decode(encoded, byte_tokenizer)
    expected = [
        (n, byte_tokenizer.library.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(sequences)
    ]
    assert_same_rows(decoded, [*expected, (8, ""), (9, "(")])
    assert "BroadcastHashJoin" in explain_plan(
        decoded
    ) and "hashpartitioning" not in explain_plan(decoded)


def test_empty_input_returns_no_rows(spark, byte_tokenizer):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), byte_tokenizer), byte_tokenizer
        ).collect()
        == []
    )


def test_round_trip_query_digests_match_library(spark, byte_tokenizer):
    expected = []
    for doc_id, text in collect_tuples(
        queries.read(spark, data_dir("sf0.001"), "documents").select("doc_id", "text")
    ):
        ids = encode_unchunked(byte_tokenizer, text)
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, data_dir("sf0.001")), expected)
