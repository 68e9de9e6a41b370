import re

import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import Unigram

from hexloom.llm import queries
from hexloom.llm.token_counts import WORD_START, ScoredTrie, UnigramModel, count_tokens
from hexloom.llm.tokenizing import tokenizer_file
from tests.helpers import assert_same_rows, data_dir, collect_tuples
from tests.llm.corpus import make_documents, make_edge_case_rows

PIECES = {
    "a": -1.1,
    "b": -2.03,
    "c": -2.507,
    "ab": -2.9001,
    "bc": -3.30002,
    "abc": -6.000003,
    "cab": -4.1000004,
}


@pytest.fixture(scope="module")
def model() -> UnigramModel:
    return UnigramModel.from_sentencepiece(tokenizer_file(queries.PIECE_VOCABULARY))


def reference_token_counts(model: UnigramModel, rows) -> list[tuple]:
    min_log_prob = min(model.log_probabilities.values())
    fallback_pieces = [
        ("<unk>", min_log_prob),
        *((f"<0x{byte:02X}>", min_log_prob) for byte in range(256)),
    ]
    tokenizer = Unigram(
        [*fallback_pieces, *model.log_probabilities.items()], 0, byte_fallback=True
    )
    doc_words = [
        (doc_id, re.findall(r"[^ \t-\r]+", text or "")) for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(words),
            sum(len(tokenizer.tokenize(WORD_START + word)) for word in words),
        )
        for doc_id, words in doc_words
    ]


def iter_segmentations(word: str):
    if not word:
        yield []
    for piece in filter(word.startswith, PIECES):
        yield from ([piece, *rest] for rest in iter_segmentations(word[len(piece) :]))


@given(st.lists(st.text("abc", max_size=9)))
def test_trie_finds_optimal_segmentation_with_one_node_per_prefix(words):
    trie = ScoredTrie(UnigramModel(PIECES))
    for word in words:
        score, count = max(
            (sum(map(PIECES.get, pieces)), len(pieces))
            for pieces in iter_segmentations(word)
        )
        assert trie.insert(word) == (pytest.approx(score), count)
    assert len(trie) == len(
        {"", *(word[: end + 1] for word in words for end in range(len(word)))}
    )


def test_trie_prefers_longer_piece_on_ties_and_uses_byte_fallback():
    trie = ScoredTrie(UnigramModel({"a": -1.0, "aa": -2.0}))
    assert [trie.insert(word)[1] for word in ("aa", "a漢a")] == [1, 5]


@pytest.mark.parametrize("frequent_bytes", [0, 3000])
def test_edge_case_counts_match_reference_unigram_tokenizer(
    spark, model, no_broadcasts, frequent_bytes
):
    rows = [*make_edge_case_rows(30_000), (99, "unbroken" * 20_000)]
    counts_df = count_tokens(make_documents(spark, rows), model, frequent_bytes)
    assert_same_rows(
        counts_df.drop("log_probability"), reference_token_counts(model, rows)
    )


def test_empty_input_returns_no_rows(spark, model):
    assert count_tokens(make_documents(spark, []), model).collect() == []


def test_query_matches_reference_and_approximates_sentencepiece_bpe_count(spark, model):
    rows = collect_tuples(
        queries.read(spark, data_dir("sf0.001"), "documents").select("doc_id", "text")
    )
    actual = collect_tuples(queries.unigram_token_counts(spark, data_dir("sf0.001")))
    assert_same_rows([row[:3] for row in actual], reference_token_counts(model, rows))
    trie = ScoredTrie(model)
    expected_scores = [
        (doc_id, sum(trie.insert(WORD_START + word)[0] for word in text.split()))
        for doc_id, text in rows
    ]
    assert_same_rows([(row[0], row[3]) for row in actual], expected_scores)
    bpe_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file(queries.PIECE_VOCABULARY)
    )
    bpe_token_count = sum(
        len(bpe_tokenizer.encode(" ".join(text.split()))) for _, text in rows
    )
    assert sum(row[2] for row in actual) == pytest.approx(bpe_token_count, rel=0.05)
