"""Token counting under a unigram language model, using a trie to share Viterbi scores between common prefixes.

The forward score of a prefix doesn't depend on what follows it. The corpus's distinct pre-tokens are therefore
range-partitioned, sorted and inserted into a trie. Each node is scored once on creation, and a word's token count is
read from its last node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from hexloom.functions.sql import named_columns
from hexloom.llm.batches import batch_slices, split_on_space
from hexloom.llm.documents import KEY_TYPE, keyed_texts
from hexloom.llm.staging import share
from hexloom.llm.word_table import (
    FREQUENT_BYTES,
    WordTable,
    count_word_occurrences,
    lookup_ranks,
)
from hexloom.runtime import get_shuffle_partitions

WORD_START = "▁"

# Log-probability penalty for an out-of-vocabulary character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0
_TRIE_BYTES = 128 << 10


@dataclass(frozen=True)
class UnigramModel:
    """Log probabilities of vocabulary pieces. An out-of-vocabulary character falls back to one token per UTF-8 byte."""

    log_probabilities: Mapping[str, float]

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramModel:
        """Load the non-special pieces from a SentencePiece model file.

        A BPE file stores merge ranks instead of log probabilities. These are converted to probabilities using Zipf's
        law, so the resulting token counts only approximate those of the BPE model.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(weights / weights.sum())
        return cls(dict(zip(model.id_to_piece(ids), scores.tolist())))


class ScoredTrie:
    """A trie of words whose nodes hold the forward score and token count of their prefix's most likely segmentation.

    Each node also tracks its partial matches: pieces that may start within the prefix and continue past it.
    Ties between segmentations are broken in favour of the longer final piece.
    """

    def __init__(self, model: UnigramModel):
        self._unknown = (
            min(model.log_probabilities.values(), default=0.0) - _UNKNOWN_PENALTY
        )
        # Nested dicts keyed by character. The None key holds the score of the piece that ends there.
        self._pieces: dict = {}
        for piece, score in model.log_probabilities.items():
            branch = self._pieces
            for character in piece:
                branch = branch.setdefault(character, {})
            branch[None] = score
        self.clear()

    def __len__(self) -> int:
        return len(self._nodes)

    def clear(self) -> None:
        self._nodes: list[tuple[float, int, list]] = [
            (0.0, 0, [(self._pieces, 0.0, 0)])
        ]
        self._children: dict[tuple[int, str], int] = {}

    def insert(self, word: str) -> tuple[float, int]:
        """Add a word, and return the log probability and the token count stored at its last node."""
        node, children = 0, self._children
        for character in word:
            node = children.get((node, character)) or self._grow(node, character)
        return self._nodes[node][:2]

    def _grow(self, parent: int, character: str) -> int:
        parent_score, parent_count, parent_matches = self._nodes[parent]
        score, count, partial_matches = -math.inf, 0, []
        for branch, prefix_score, prefix_count in parent_matches:
            if branch := branch.get(character):
                partial_matches.append((branch, prefix_score, prefix_count))
                if None in branch and prefix_score + branch[None] > score:
                    score = prefix_score + branch[None]
                    count = prefix_count + 1
        if parent_score + self._unknown > score:
            score = parent_score + self._unknown
            count = parent_count + len(character.encode())
        partial_matches.append((self._pieces, score, count))
        node = self._children[parent, character] = len(self._nodes)
        self._nodes.append((score, count, partial_matches))
        return node


def word_token_counts(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``occurrences``, ``n_tokens`` and ``log_probability``."""
    spark = docs.sparkSession
    words = count_word_occurrences(keyed_texts(docs), split_on_space)
    sorted_words = words.repartitionByRange(
        get_shuffle_partitions(spark), "word"
    ).sortWithinPartitions("word")
    schema = "word string, occurrences bigint, n_tokens bigint, log_probability double"
    return sorted_words.mapInArrow(partial(_score_words, share(spark, model)), schema)


def count_tokens(
    docs: DataFrame, model: UnigramModel, frequent_bytes: int = FREQUENT_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, and the ``n_tokens`` and ``log_probability`` of its best segmentation.

    Pre-tokens are words delimited by ASCII whitespace, each prefixed with ``WORD_START``. Null and blank texts have
    counts of 0, and duplicate input rows each produce an output row.
    """
    texts = keyed_texts(docs)
    word_table = WordTable(word_token_counts(docs, model), frequent_bytes)
    rare_totals = (
        word_table.rare_occurrences(texts, split_on_space)
        .repartition("key")
        .dropDuplicates(["key", "position"])
        .groupBy("key")
        .agg(
            *named_columns(
                rare_tokens="sum(n_tokens)", rare_log_probability="sum(log_probability)"
            )
        )
    )
    schema = f"key {KEY_TYPE}, n_words bigint, n_tokens bigint, log_probability double"
    frequent_totals = texts.mapInArrow(
        partial(_sum_frequent_words, word_table.frequent), schema
    )
    return frequent_totals.join(rare_totals, "key", "left").select(
        *named_columns(
            doc_id="key.id",
            n_words="n_words",
            n_tokens="n_tokens + coalesce(rare_tokens, 0)",
            log_probability="log_probability + coalesce(rare_log_probability, 0)",
        )
    )


def _score_words(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score words, clearing the trie per batch to bound its size. Input is sorted, so only one path is recomputed."""
    trie = ScoredTrie(model.value)
    for batch in batch_slices(batches, "word", _TRIE_BYTES):
        trie.clear()
        scores, counts = zip(
            *(
                trie.insert(WORD_START + word)
                for word in batch["word"].to_numpy(zero_copy_only=False)
            )
        )
        yield batch.append_column("n_tokens", pa.array(counts)).append_column(
            "log_probability", pa.array(scores)
        )


def _sum_frequent_words(
    frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Rare words have rank -1, which indexes the appended 0.
    values = {
        name: np.append(frequent.value[name].to_numpy(), 0)
        for name in ("n_tokens", "log_probability")
    }
    for batch in batch_slices(batches):
        words = split_on_space(batch["text"])
        ranks = lookup_ranks(words, frequent.value)
        totals = {name: words.total(column[ranks]) for name, column in values.items()}
        yield pa.record_batch(
            {"key": batch["key"], "n_words": np.diff(words.offsets), **totals}
        )
