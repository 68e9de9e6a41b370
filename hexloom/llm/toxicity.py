"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its lower-cased words and their stems (prefixes of three to nine letters). Spark counts them over
the labelled sample. The most discriminative and the most frequent terms each get a dedicated feature column. All others
share hash buckets, so a term with no signal on its own can still contribute to pairwise interactions. Each word is
represented by itself and its most discriminative stem, which covers unseen forms of a root of any length.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.functions.sql import literal, named_columns
from hexloom.llm.batches import (
    batch_slices,
    hash_words,
    lengths,
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    release_memory,
    split_on_space,
    text_slices,
)
from hexloom.llm.documents import sample_labelled_docs
from hexloom.llm.factorization import FactorizationMachine, SparseRows, Training
from hexloom.runtime import store, materialise_with_metrics

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 30_000
DISCRIMINATIVE_TERMS = 1024
COMMON_TERMS = 128
HASH_BUCKETS = 1 << 16

_STEM_LETTERS = range(9, 2, -1)
_NO_TERM = -1
# Counting keeps every stem of every word in memory at once, so it uses smaller batches than scoring.
_COUNTING_BYTES = 1 << 20
_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
# Critical value of the likelihood-ratio (G) test at p = 0.001.
_MIN_G_STATISTIC = 10.83
_PRIOR_ROWS = 4
_PRIOR_TRUST = 0.3
_COMMON_TERM_SCALE = 0.25


@dataclass(frozen=True)
class TermFeatures:
    """The hashed ``terms`` with dedicated columns, their G statistics (``evidence``), and each column's ``scale``.

    The dedicated columns are followed by ``HASH_BUCKETS`` columns shared by all other terms.
    """

    terms: np.ndarray
    evidence: np.ndarray
    scale: np.ndarray

    def rows(self, texts: pa.Array) -> SparseRows:
        """Vectorize texts as log-scaled term counts, slightly damped in long texts, where words can occur by chance."""
        words = split_on_space(texts)
        word_cols = self._columns(words.distinct)[words.codes]
        pairs, counts = np.unique(
            (segment_ids(words.offsets)[:, None] << 32 | word_cols)[word_cols >= 0],
            return_counts=True,
        )
        text_indices = pairs >> 32
        columns = pairs & 0xFFFFFFFF
        values = (
            self.scale[columns]
            * np.log2(1 + counts)
            * np.maximum(np.diff(words.offsets)[text_indices] / 100, 1) ** -0.25
        )
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return SparseRows(columns.astype(np.int32), values.astype(np.float32), offsets)

    def _columns(self, words: pa.Array) -> np.ndarray:
        """Return the column indices of each word and its most discriminative stem (longest on ties, -1 if none)."""
        terms = _hash_terms(words)
        vocab_indices = (
            pd.Index(self.terms).get_indexer(terms.ravel()).reshape(terms.shape)
        )
        has_term = terms != _NO_TERM
        columns = np.where(
            has_term & (vocab_indices < 0),
            len(self.terms) + terms % HASH_BUCKETS,
            vocab_indices,
        )
        # A stem in a hash bucket ranks below any stem with a dedicated column.
        best_stem = 1 + np.where(
            has_term, np.append(self.evidence, -1)[vocab_indices], -np.inf
        )[:, 1:].argmax(axis=1)
        return np.column_stack(
            [columns[:, 0], columns[np.arange(len(words)), best_stem]]
        ).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    features: TermFeatures
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return a score from 0 to 1 based only on the full text. A null or empty text is scored as having no terms."""

        @F.arrow_udf("double")
        def predict_toxicity(texts: pa.Array) -> pa.Array:
            feature_batches = map(self.features.rows, text_slices(texts))
            return pa.array(
                np.concatenate(
                    [self.machine.probabilities(batch) for batch in feature_batches]
                )
            )

        return predict_toxicity(text.cast("string"))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_discriminative: int = DISCRIMINATIVE_TERMS,
    max_common: int = COMMON_TERMS,
    training: Training = Training(),
) -> ToxicityModel:
    """Fit a model to the ``toxic`` column of ``labels``, using balanced class weights.

    At most ``max_rows`` rows are collected to the driver, with up to two feature values per distinct word. Duplicate
    texts count once. If either class has no examples, the model scores every text as 0.
    """
    sample, metrics = materialise_with_metrics(
        sample_labelled_docs(docs, labels, "toxic", max_rows)
        .select("label", "text")
        .distinct(),
        rows="count(*)",
        toxic="count_if(label)",
    )
    if not 0 < metrics["toxic"] < metrics["rows"]:
        empty, zeros = np.zeros(0), np.zeros(HASH_BUCKETS)
        fm = FactorizationMachine(-np.inf, zeros, np.zeros((HASH_BUCKETS, 0)))
        return ToxicityModel(TermFeatures(empty, empty, zeros), fm)
    terms = _select_terms(
        sample, metrics["rows"], metrics["toxic"], max_discriminative, max_common
    )
    g_statistic = terms["evidence"].to_numpy()
    base_rate = metrics["toxic"] / metrics["rows"]
    is_significant = g_statistic >= _MIN_G_STATISTIC
    scale = np.where(np.pad(is_significant, (0, HASH_BUCKETS)), 1, _COMMON_TERM_SCALE)
    features = TermFeatures(terms["term"].to_numpy(), g_statistic, scale)
    term_rate = (
        (terms["toxic"] + _PRIOR_ROWS * base_rate) / (terms["texts"] + _PRIOR_ROWS)
    ).to_numpy()
    log_odds_ratio = np.pad(
        is_significant
        * (np.log(term_rate / (1 - term_rate)) - math.log(base_rate / (1 - base_rate))),
        (0, HASH_BUCKETS),
    )
    prior_mean = _PRIOR_TRUST * log_odds_ratio
    prior_scale = _PRIOR_TRUST + np.abs(log_odds_ratio) / 2
    fm = FactorizationMachine.fit(
        *_training_rows(sample, features), prior_mean, prior_scale, training
    )
    release_memory()
    return ToxicityModel(features, fm)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row independently, returning ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``)."""
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows that score below ``threshold``. Keeps all columns and requires no shuffle."""
    return docs.where(model.score(F.col("text")) < threshold)


def _hash_terms(words: pa.Array) -> np.ndarray:
    """Return a row of 32-bit hashes per word: an even hash for the word, then odd ones for its stems, longest first."""
    normalized = pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))
    word_lengths = pc.utf8_length(normalized).to_numpy()
    terms = np.full((len(words), 1 + len(_STEM_LETTERS)), _NO_TERM)
    terms[:, 0] = _even_hashes(normalized)
    for column, stem_len in enumerate(_STEM_LETTERS, 1):
        stems = pc.utf8_slice_codeunits(
            normalized.filter(word_lengths > stem_len), 0, stem_len
        ).dictionary_encode()
        terms[word_lengths > stem_len, column] = (
            _even_hashes(stems.dictionary)[stems.indices.to_numpy()] + 1
        )
    return terms


def _even_hashes(terms: pa.Array) -> np.ndarray:
    return (hash_words(terms) >> np.uint64(33)).astype(np.int64) * 2


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, term hash) pairs as two parallel arrays."""
    words = split_on_space(texts)
    terms = _hash_terms(words.distinct)[words.codes]
    pairs = pd.unique(
        (segment_ids(words.offsets)[:, None] << 32 | terms)[terms != _NO_TERM]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _select_terms(
    sample: DataFrame,
    n_rows: int,
    n_toxic: int,
    max_discriminative: int,
    max_common: int,
) -> pd.DataFrame:
    """Return each selected ``term``, its document frequencies (``texts``, ``toxic``) and G statistic (``evidence``)."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, budget=_COUNTING_BYTES):
            text_indices, term_hashes = _distinct_terms(batch["text"])
            codes, terms = pd.factorize(term_hashes)
            toxic_counts = np.bincount(
                codes[np.asarray(batch["label"])[text_indices]], minlength=len(terms)
            )
            yield pa.record_batch(
                {"term": terms, "texts": np.bincount(codes), "toxic": toxic_counts}
            )

    base_rate = literal(n_toxic / n_rows)
    observed_and_expected = {
        "toxic": f"texts * {base_rate}",
        "(texts - toxic)": f"texts * (1 - {base_rate})",
        f"({n_toxic} - toxic)": f"({n_rows} - texts) * {base_rate}",
        f"({n_rows - n_toxic} - texts + toxic)": f"({n_rows} - texts) * (1 - {base_rate})",
    }
    g_statistic = " + ".join(
        f"IF({n} > 0, 2 * {n} * ln({n} / ({e})), 0)"
        for n, e in observed_and_expected.items()
    )
    term_stats = store(
        sample.mapInArrow(count_terms, "term bigint, texts bigint, toxic bigint")
        .groupBy("term")
        .agg(*named_columns(texts="sum(texts)", toxic="sum(toxic)"))
        .where("texts > 1")
        .select("*", *named_columns(evidence=g_statistic))
    )
    discriminative = (
        term_stats.where(f"evidence >= {_MIN_G_STATISTIC}")
        .orderBy(F.desc("evidence"), "term")
        .limit(max_discriminative)
    )
    common = term_stats.orderBy(F.desc("texts"), "term").limit(max_common)
    return (
        discriminative.union(common)
        .toArrow()
        .to_pandas()
        .drop_duplicates("term")
        .sort_values("term")
    )


def _training_rows(
    sample: DataFrame, features: TermFeatures
) -> tuple[SparseRows, np.ndarray]:
    """Collect features and labels, sorted by a hash of text and label so the fit doesn't depend on partitioning."""

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            rows = features.rows(batch["text"])
            encoded = batch.drop_columns("text").append_column(
                "columns", to_list_array(rows.columns, rows.offsets)
            )
            yield encoded.append_column(
                "values", to_list_array(rows.values, rows.offsets)
            )

    schema = "turn bigint, label boolean, columns array<int>, values array<float>"
    encoded = sample.selectExpr(
        "xxhash64(text, label) AS turn", "label", "text"
    ).mapInArrow(vectorize, schema)
    collected = encoded.toArrow().combine_chunks()
    release_memory()
    _, labels, columns, values = (
        column.chunk(0) for column in collected.sort_by("turn").columns
    )
    rows = SparseRows(
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        sizes_to_offsets(lengths(columns)),
    )
    return rows, np.asarray(labels)
