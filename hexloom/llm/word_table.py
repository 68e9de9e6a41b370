"""Process each distinct word of a corpus once and join the results back to the word's occurrences.

Word frequencies are extremely skewed, so the join is split in two. The most frequent words, up to a size limit,
are broadcast and looked up inside the tasks. All other occurrences go through a shuffle join, which has no hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.sql import named_columns
from hexloom.llm.batches import WordBatch, batch_slices, segment_ids
from hexloom.llm.documents import KEY_TYPE
from hexloom.llm.staging import freeing_shuffles
from hexloom.runtime import store

Splitter = Callable[[pa.Array], WordBatch]

RARE_RANK = -1
FREQUENT_BYTES = 12 << 20

# Eight frequency buckets per doubling of the count, so there are at most 512 buckets.
_FREQUENCY_CLASS = "int(8 * log2(occurrences))"
_ROW_BYTES = 16


def count_word_occurrences(texts: DataFrame, splitter: Splitter) -> DataFrame:
    """Count the ``occurrences`` of each ``word`` in the corpus, pre-aggregating in each task before the shuffle."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            words = splitter(batch["text"])
            yield pa.record_batch(
                {"word": words.distinct, "occurrences": np.bincount(words.codes)}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word string, occurrences bigint"
    )
    return partial_counts.groupBy("word").agg(
        *named_columns(occurrences="sum(occurrences)")
    )


class WordTable:
    """Materializes ``count_word_occurrences`` output with per-word results, split into ``frequent`` and ``rare``.

    ``frequent`` is a broadcast Arrow batch of words that occur more than once, with their results. The words take up
    at most ``frequent_bytes``; the results don't count towards that limit.
    """

    def __init__(self, words: DataFrame, frequent_bytes: int = FREQUENT_BYTES):
        spark = words.sparkSession
        with freeing_shuffles(spark):
            words = store(words)
        by_bucket = words.filter("occurrences > 1").groupBy(
            *named_columns(level=_FREQUENCY_CLASS)
        )
        broadcast_buckets = []
        for bucket, size in sorted(
            by_bucket.agg(F.sum(F.octet_length("word") + _ROW_BYTES)).collect(),
            reverse=True,
        ):
            if size <= frequent_bytes:
                broadcast_buckets.append(bucket)
                frequent_bytes -= size
        is_frequent = F.expr(_FREQUENCY_CLASS).isin(broadcast_buckets)
        frequent = (
            words.filter(is_frequent)
            .toArrow()
            .sort_by([("occurrences", "descending")])
            .drop("occurrences")
        )
        columns = {
            name: frequent[name].combine_chunks() for name in frequent.column_names
        }
        self.frequent: Broadcast[pa.RecordBatch] = spark.sparkContext.broadcast(
            pa.record_batch(columns)
        )
        self.rare = words.filter(~is_frequent).drop("occurrences")

    def rare_occurrences(self, texts: DataFrame, splitter: Splitter) -> DataFrame:
        """Return the document ``key``, the ``position`` and the table's results for each occurrence of a rare word."""
        frequent = self.frequent

        def find_rare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batch_slices(batches):
                words = splitter(batch["text"])
                rare_indices = np.flatnonzero(
                    (lookup_ranks(words, frequent.value) == RARE_RANK)[words.codes]
                )
                row_indices = segment_ids(words.offsets)[rare_indices]
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(row_indices),
                        "position": (rare_indices - words.offsets[row_indices]).astype(
                            np.int32
                        ),
                        "word": words.distinct.take(words.codes[rare_indices]),
                    }
                )

        return (
            texts.mapInArrow(find_rare, f"key {KEY_TYPE}, position int, word string")
            .join(self.rare, "word")
            .drop("word")
        )


def lookup_ranks(words: WordBatch, frequent: pa.RecordBatch) -> np.ndarray:
    """Return each distinct word's row index in the batch of frequent words, or ``RARE_RANK`` if it is absent."""
    word_indices = (
        pc.index_in(frequent["word"].cast(pa.string()), words.distinct)
        .fill_null(RARE_RANK)
        .to_numpy()
    )
    matched_ranks = np.flatnonzero(word_indices != RARE_RANK)
    ranks = np.full(len(words.distinct), RARE_RANK, np.int32)
    ranks[word_indices[matched_ranks]] = matched_ranks
    return ranks
