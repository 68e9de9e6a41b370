"""Fuzzy matching of names against a dictionary, where both sides may be too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom import presets
from hexloom.functions import similarity
from hexloom.functions.match_keys import MatchKeys, key_budget_for
from hexloom.functions.sql import literal, named_columns
from hexloom.functions.text import normalize_name
from hexloom.runtime import (
    prepare_lookup_table,
    pin_and_measure,
    register_modules_by_value,
    repartition_for_fanout,
    estimate_task_count,
)

_NAMES_PER_TASK = 1000
_CANDIDATES_PER_PART = 256
_MAX_FREQUENT_TOKENS = 1024
_TRIAL_NAMES = 8_000
# Generating, shuffling and sorting a blocking key costs more than filtering out this many candidate pairs in the join.
_MEETINGS_PER_KEY = 100

register_modules_by_value(__name__, similarity.__name__)


def unpivot_names(df: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Unpivot name columns into (``level``, ``name``) rows, dropping nulls."""
    return df.unpivot([], list(levels), "level", "name").dropna()


def correct_names(
    names: DataFrame,
    dictionary: DataFrame,
    threshold: float = presets.MATCH_THRESHOLD,
    approximate: bool = False,
) -> DataFrame:
    """Match each distinct (``level``, ``name``) to the most similar dictionary name at the same level.

    Returns ``level``, ``raw_name``, ``corrected_name`` and ``score``. Exact matches take precedence, and other
    ties are broken lexicographically. Names scoring below ``threshold`` are left unchanged with a null score.

    Candidate pairs come from an equi-join on blocking keys that any two sufficiently similar names share, so only a small
    fraction of all pairs is scored and the result is still exact. ``approximate`` trades that guarantee for fewer keys.
    """
    if not 0 < threshold <= 100:
        raise ValueError(f"threshold must be above 0 and at most 100, got {threshold}")
    all_names = names.selectExpr("level", "name", "false AS listed").union(
        dictionary.selectExpr("level", "name", "true")
    )
    distinct_names = all_names.groupBy("level", "name").agg(
        *named_columns(listed="bool_or(listed)", asked="NOT bool_and(listed)")
    )
    vocabulary, metrics = pin_and_measure(
        distinct_names.withColumn("folded", normalize_name(F.col("name"))),
        names="count(*)",
        listed="count_if(listed)",
        longest_on_both_sides="least(max(IF(listed, length(folded), 0)), max(IF(asked, length(folded), 0)))",
    )
    # Names that are empty or exceed this length score 0 against every name on the other side.
    max_length = similarity.MAX_LENGTH_RATIO * (metrics["longest_on_both_sides"] or 0)
    normalized = (
        vocabulary.filter(f"length(folded) BETWEEN 1 AND {max_length}")
        .repartition(
            estimate_task_count(names.sparkSession, metrics["names"], _NAMES_PER_TASK),
            "level",
            "folded",
        )
        .groupBy("level", "folded")
        .agg(*named_columns(match="min(IF(listed, name, NULL))"))
    )
    dictionary_names = normalized.filter("match IS NOT NULL")
    token_counts = _count_letters_and_words(vocabulary.filter("listed"))
    match_keys = MatchKeys(
        *token_counts, threshold, key_budget_for(metrics["listed"]), approximate
    )
    if metrics["names"] > _TRIAL_NAMES and not approximate:
        match_keys = _tune_key_budget(
            match_keys, normalized, _TRIAL_NAMES / metrics["names"]
        )
    query_keys = match_keys.of(normalized.filter("match IS NULL"), False)
    dictionary_keys = match_keys.of(dictionary_names, True)
    matches = _select_best_matches(query_keys, dictionary_keys, threshold).union(
        dictionary_names.selectExpr("*", "100D")
    )
    return (
        vocabulary.filter("asked")
        .join(matches, ["level", "folded"], "left")
        .selectExpr(
            "level",
            "name AS raw_name",
            "IF(listed, name, coalesce(match, name)) AS corrected_name",
            "IF(listed, 100D, score) AS score",
        )
    )


def _count_letters_and_words(names: DataFrame) -> tuple[dict[str, int], dict[str, int]]:
    """Count the most frequent letters and words. All other tokens are treated as rare."""
    tokens = names.selectExpr(
        "explode(concat(split(folded, ''), split(folded, ' '))) AS piece"
    )
    top_tokens = (
        tokens.groupBy("piece")
        .count()
        .orderBy(F.desc("count"), "piece")
        .limit(_MAX_FREQUENT_TOKENS)
        .collect()
    )
    return {token: count for token, count in top_tokens if len(token) == 1}, dict(
        top_tokens
    )


def _tune_key_budget(
    most: MatchKeys, normalized: DataFrame, fraction: float
) -> MatchKeys:
    """Choose the smallest key budget, up to ``most.budget``, that yields few enough candidate pairs per key.

    Pair counts are estimated from a sampled ``fraction`` of the names. Every budget finds the same matches, so
    sampling affects only the cost of the join.
    """
    sample = normalized.sample(fraction, seed=0)
    match_keys = replace(most, budget=key_budget_for(0))
    while match_keys.budget < most.budget:
        keyed = match_keys.of(sample.filter("match IS NULL"), False).union(
            match_keys.of(sample.filter("match IS NOT NULL"), True)
        )
        key_counts = keyed.groupBy("level", "key").agg(
            *named_columns(names="count(*)", listed="count(match)")
        )
        pairs_per_key = key_counts.selectExpr(
            "coalesce(sum((names - listed) * listed) / sum(names), 0)"
        ).first()[0]
        if pairs_per_key <= fraction * _MEETINGS_PER_KEY:
            return match_keys
        match_keys = replace(match_keys, budget=4 * match_keys.budget)
    return most


def _select_best_matches(
    asked: DataFrame, listed: DataFrame, threshold: float
) -> DataFrame:
    @F.arrow_udf("double")
    def score(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(similarity.similarity, left.to_pylist(), right.to_pylist()),
            pa.float64(),
        )

    # Each unmatched character flips at most one bit of the letter bitmask, which lets the join prune most pairs.
    max_edits_sql = f"(a.length + b.length) * {literal(1 - threshold / 100)} + 1e-9D"
    join_condition = f"""a.key = b.key AND a.level = b.level
               AND greatest(bit_count(a.letters ^ b.letters), abs(a.length - b.length)) <= {max_edits_sql}"""
    # Force a sort-merge join to prevent a broadcast: Spark's size estimates miss the roughly 100x fan-out from names to keys.
    pairs = asked.alias("a").join(
        listed.alias("b").hint("merge"), F.expr(join_condition)
    )
    distinct_pairs = pairs.selectExpr(
        "a.level", "a.folded", "b.folded AS candidate", "b.match"
    ).distinct()
    return (
        distinct_pairs.withColumn("score", score("folded", "candidate"))
        .groupBy("level", "folded")
        .agg(
            *named_columns(
                match="min_by(match, struct(-score, match))", score="max(score)"
            )
        )
        .filter(f"score >= {literal(float(threshold))}")
    )


def fuzzy_match_within_block(
    names: DataFrame, dictionary: DataFrame, block: Sequence[str]
) -> DataFrame:
    """Add the most similar dictionary ``name`` with the same ``block`` columns as ``match``, and its ``score``.

    Both tables must be unique on ``block`` and ``name``. The score is ``100 * (1 - Levenshtein distance / longer length)``,
    ignoring case. Ties are broken by exact match first, then lexicographically.

    There is no minimum score, so candidates cannot be pruned in advance. Exact matches skip scoring. For the
    remaining names, a large block's candidates are hash-bucketed into small arrays that are scanned in parallel,
    and only the best candidate in each array is emitted as a row.
    """
    key_cols = [*block, "name"]
    bucket_counts = prepare_lookup_table(
        dictionary.groupBy(*block).agg(
            *named_columns(parts=f"ceil(count(*) / {_CANDIDATES_PER_PART})")
        )
    )
    candidates = prepare_lookup_table(
        dictionary.join(bucket_counts, list(block))
        .groupBy(*block, F.expr("pmod(xxhash64(name), parts) AS part"))
        .agg(
            *named_columns(
                candidates="collect_list(struct(name, lower(name) AS lowered))"
            )
        )
    )
    flagged_names = repartition_for_fanout(names, *key_cols).join(
        dictionary.selectExpr(*key_cols, "name AS identical"), key_cols, "left"
    )
    unmatched = flagged_names.filter("identical IS NULL").join(
        bucket_counts, list(block)
    )
    unmatched = unmatched.selectExpr(
        *key_cols, "lower(name) AS lowered", "explode(sequence(0L, parts - 1)) AS part"
    )
    distance_sql = "levenshtein(lowered, c.lowered) / greatest(length(lowered), length(c.lowered), 1)"
    best_matches = (
        unmatched.join(candidates, [*block, "part"])
        .selectExpr(
            *key_cols,
            f"array_min(transform(candidates, c -> struct({distance_sql} AS unlike, c.name AS name))) AS best",
        )
        .groupBy(*key_cols)
        .agg(*named_columns(best="min(best)"))
    )
    return flagged_names.join(best_matches, key_cols, "left").selectExpr(
        *names.columns,
        "coalesce(identical, best.name) AS match",
        "IF(identical IS NULL, 100 * (1 - best.unlike), 100D) AS score",
    )
