"""Filter low-quality text with two fixed base filters and a learned list of interpretable rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.llm.decision_list import DecisionList
from hexloom.llm.documents import sample_labelled_docs
from hexloom.llm.text_statistics import COUNTS, text_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_ROWS = 20_000

# Features available to the rules, each defined as a (numerator, denominator) pair of counts.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DecisionList:
    """Learn rules that reject documents that pass the base filters but have a ``quality`` of 0 in ``labels``.

    Statistics for at most ``max_rows`` labelled documents are collected to the driver. Unless both classes are present,
    no rules are learned and only the base filters apply.
    """
    stats_df = sample_labelled_docs(docs, labels, "quality", max_rows).withColumn(
        "counts", text_statistics(F.col("text"))
    )
    counts = F.col("counts")
    features = (value.alias(name) for name, value in _compute_features(counts).items())
    train_pdf = (
        stats_df.select(
            "doc_id", "label", _fails_base_filters(counts).alias("gated"), *features
        )
        .toArrow()
        .to_pandas()
    )
    train_pdf = train_pdf[~train_pdf["gated"]].sort_values("doc_id")
    return DecisionList.learn(train_pdf[list(FEATURES)], ~train_pdf["label"])


def judge_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return each row's ``doc_id``, ``text_statistics``, ``base_failed``, rejecting ``rule`` (if any) and ``kept``.

    Regardless of the rules, a text fails the base filters if it has fewer than 50 words or more than half of its words
    are in repeated windows. Null and empty texts therefore fail. Rows are evaluated independently.
    """
    stats_df = docs.select("doc_id", text_statistics(F.col("text")).alias("counts"))
    counts = F.col("counts")
    return stats_df.select(
        "doc_id",
        *(counts[name].alias(name) for name in COUNTS),
        _fails_base_filters(counts).alias("base_failed"),
        F.when(
            ~_fails_base_filters(counts), rules.first_match(_compute_features(counts))
        ).alias("rule"),
        _passes_quality_filters(counts, rules).alias("kept"),
    )


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Filter to the rows that ``judge_quality`` keeps, preserving all columns. Requires no shuffle."""
    return docs.where(_passes_quality_filters(text_statistics(F.col("text")), rules))


def _compute_features(counts: Column) -> dict[str, Column]:
    return {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in FEATURES.items()
    }


def _fails_base_filters(counts: Column) -> Column:
    return (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )


def _passes_quality_filters(counts: Column, rules: DecisionList) -> Column:
    return (
        ~_fails_base_filters(counts)
        & rules.first_match(_compute_features(counts)).isNull()
    )
