"""Tests for fuzzy name matching. The misspelt place names are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hexloom.functions.match_keys import MatchKeys, key_budget_for
from hexloom.functions.similarity import common_subsequence_length, similarity
from hexloom.operators import matching
from hexloom.plans import places
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    data_dir,
    explain_plan,
    collect_tuples,
    table,
)

NAMES_SCHEMA = "level string, name string"


def make_random_name(rng: random.Random, num_words: int) -> str:
    syllables = [c + v for c in "bdlmnrst" for v in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def perturb_name(rng: random.Random, name: str) -> str:
    for _ in range(rng.randint(1, 2 + len(name) // 12)):
        pos = rng.randrange(len(name) + 1)
        words = name.split() or ["a"]
        name = rng.choice(
            [
                name[:pos] + name[pos + 1 :],
                name[:pos] + rng.choice("aelrx é-") + name[pos:],
                name[:pos] + rng.choice("aelrx") + name[pos + 1 :],
                " ".join(rng.sample(words, len(words))),
                f"{name} {rng.choice([*words, 'sur', make_random_name(rng, 3)])}",
                name[pos // 2 :],
            ]
        )
    return name


def collect_match_keys(
    spark, match_keys: MatchKeys, names, is_dictionary: bool
) -> dict[str, list[tuple]]:
    """Map each name to the length, letter bitmask and blocking keys of each of its variants."""
    keys_df = match_keys.of(
        table(spark, [(name,) for name in set(names)], "folded string").repartition(8),
        is_dictionary,
    )
    assert "Python" not in explain_plan(keys_df)
    variants_by_name = defaultdict(list)
    for name, *variant in collect_tuples(
        keys_df.groupBy("folded", "length", "letters").agg({"key": "collect_list"})
    ):
        variants_by_name[name].append(variant)
    return variants_by_name


@given(st.text("abc ", max_size=90), st.text("abc ", max_size=90))
@settings(deadline=None, database=None)
def test_bit_parallel_lcs_matches_dynamic_programming(a, b):
    assert common_subsequence_length(a, b) == brute_force.lcs_length(a, b)


@pytest.mark.parametrize(
    ("a", "b", "score"),
    [
        ("guayaqil", "guayaquil", 94.12),
        ("quit", "quito", 88.89),
        ("riobanba", "riobamba", 87.5),
        ("santa rosaxx", "santa rosay", 86.96),
        ("rosa santa", "santa rosa", 95),
        ("loja", "via a loja", 90),
        ("la", "la " + "x" * 14, 0),
        ("", "", 0),
    ],
)
def test_similarity_scores(a, b, score):
    assert similarity(a, b) == similarity(b, a) == pytest.approx(score, abs=0.005)


@pytest.mark.parametrize(
    ("threshold", "budget"), [(60, 64), (75, 64), (87.5, 64), (87.5, 500), (92, 200)]
)
def test_similar_names_share_blocking_key_and_pass_bitmask_filter(
    spark, threshold, budget
):
    rng, similar_pairs = random.Random(threshold), []
    corpus = make_random_name(rng, 200)
    match_keys = MatchKeys(Counter(corpus), Counter(corpus.split()), threshold, budget)
    for _ in range(2500):
        original = make_random_name(rng, rng.choice([1, 1, 2, 2, 3, 5, 14]))
        a, b = rng.sample([original, brute_force.fold(perturb_name(rng, original))], 2)
        if similarity(a, b) >= threshold:
            similar_pairs.append((a, b))
    query_keys, dictionary_keys = (
        collect_match_keys(spark, match_keys, names, side)
        for names, side in zip(zip(*similar_pairs), (False, True))
    )
    for a, b in similar_pairs:
        assert any(
            max((mask_a ^ mask_b).bit_count(), abs(len_a - len_b)) * 100
            <= (len_a + len_b) * (100 - threshold)
            for len_a, mask_a, keys_a in query_keys[a]
            for len_b, mask_b, keys_b in dictionary_keys[b]
            if not set(keys_a).isdisjoint(keys_b)
        ), (a, b)
    assert len(similar_pairs) > 1000


@pytest.mark.parametrize(
    ("dictionary_names", "most_pairs"), [(10_000, 0.12), (1_000_000, 0.012)]
)
def test_candidate_pair_ratio_with_shared_token_decreases_as_dictionary_grows(
    spark, dictionary_names, most_pairs
):
    rng = random.Random(4)
    names = sorted({f"puerto {make_random_name(rng, 2)}" for _ in range(600)})
    counts = (Counter("".join(names)), Counter(" ".join(names).split()))
    budget = key_budget_for(dictionary_names)
    query_keys, dictionary_keys = (
        [{key for *_, keys in variants_by_name[name] for key in keys} for name in names]
        for variants_by_name in (
            collect_match_keys(spark, MatchKeys(*counts, 87.5, budget), names, side)
            for side in (False, True)
        )
    )
    inverted_index = defaultdict(list)
    for i, keys in enumerate(dictionary_keys):
        for key in keys:
            inverted_index[key].append(i)
    num_pairs = sum(
        len({j for key in keys for j in inverted_index[key]} - {i})
        for i, keys in enumerate(query_keys)
    )
    assert num_pairs < most_pairs * len(names) * (len(names) - 1)


def test_corrections_match_brute_force(spark):
    rng = random.Random(11)
    dictionary = {
        make_random_name(rng, rng.randint(1, 3)).title() for _ in range(60)
    } | {"Loja", "LOJA", "Ñ", ""}
    names = {
        perturb_name(rng, name) for name in rng.choices(sorted(dictionary), k=250)
    } | {"Loja", "loja", "É", "Ñ", ""}
    corrected = matching.correct_names(
        table(
            spark, [("a", name) for name in names] + [("empty", "Loja")], NAMES_SCHEMA
        ),
        table(spark, [("a", name) for name in dictionary] * 2, NAMES_SCHEMA),
    )
    expected = [
        ("a", name, *brute_force.correct_name(name, dictionary, 87.5)) for name in names
    ]
    assert_same_rows(corrected, [*expected, ("empty", "Loja", "Loja", None)])


@pytest.mark.parametrize(("meetings_per_key", "budget"), [(100, 64), (0, 300)])
def test_key_budget_increases_only_when_collisions_exceed_limit(
    spark, monkeypatch, meetings_per_key, budget
):
    rng = random.Random(12)
    budgets = []
    original_of = MatchKeys.of
    dictionary = {make_random_name(rng, 2) for _ in range(60)}
    names = {perturb_name(rng, name) for name in sorted(dictionary)}
    monkeypatch.setattr(matching, "_TRIAL_NAMES", 80)
    monkeypatch.setattr(matching, "_MEETINGS_PER_KEY", meetings_per_key)
    monkeypatch.setattr(
        matching,
        "key_budget_for",
        lambda num_names: key_budget_for(num_names and 10_000),
    )
    monkeypatch.setattr(
        MatchKeys,
        "of",
        lambda self, *args: budgets.append(self.budget) or original_of(self, *args),
    )
    input_dfs = (
        table(spark, [("a", name) for name in side], NAMES_SCHEMA)
        for side in (names, dictionary)
    )
    expected = [
        ("a", name, *brute_force.correct_name(name, dictionary, 87.5)) for name in names
    ]
    assert_same_rows(matching.correct_names(*input_dfs), expected)
    assert budgets[-2:] == [budget, budget]


def test_zero_threshold_raises(spark):
    with pytest.raises(ValueError, match="threshold"):
        matching.correct_names(
            table(spark, [], NAMES_SCHEMA), table(spark, [], NAMES_SCHEMA), threshold=0
        )


def test_approximate_key_count_is_under_half_of_minimum_exact_count(spark):
    rng = random.Random(5)
    names = table(
        spark,
        [(make_random_name(rng, rng.randint(1, 4)),) for _ in range(300)],
        "folded string",
    )
    exact, approximate = (
        MatchKeys({}, {}, 87.5, approximate=is_approx).of(names, False)
        for is_approx in (False, True)
    )
    assert approximate.count() < exact.count() / 2


def test_approximate_matching_has_high_recall_and_respects_threshold(spark):
    exact, approximate = (
        {row[:2]: row for row in query(spark, data_dir("sf0.1")).collect()}
        for query in (
            places.place_name_corrections,
            places.approx_place_name_corrections,
        )
    )
    assert approximate.keys() == exact.keys()
    corrected_keys = [
        key for key, row in exact.items() if row.corrected_name != row.raw_name
    ]
    assert sum(
        approximate[key].score != exact[key].score for key in corrected_keys
    ) <= 0.02 * len(corrected_keys)
    for row in approximate.values():
        if row.corrected_name != row.raw_name:
            assert (
                87.5
                <= row.score
                == pytest.approx(
                    brute_force.name_score(row.raw_name, row.corrected_name)
                )
            )


def test_large_block_is_matched_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(matching, "_CANDIDATES_PER_PART", 2)
    candidates = [
        ("x", name)
        for name in ("Guayaquil", "Quito", "QUITO", "Loja", "Lima", "", "Cañar")
    ] + [("y", "Quit")]
    expected = [
        ("x", "Guayaqil", "Guayaquil", 800 / 9),
        ("x", "Quit", "QUITO", 80.0),
        ("x", "Quito", "Quito", 100.0),
        ("x", "quito", "QUITO", 100.0),
        ("x", "CANAR", "Cañar", 80.0),
        ("x", "", "", 100.0),
        ("z", "Loja", None, None),
    ]
    names = table(spark, [row[:2] for row in expected], NAMES_SCHEMA)
    assert_same_rows(
        matching.fuzzy_match_within_block(
            names, table(spark, candidates, NAMES_SCHEMA), ["level"]
        ),
        expected,
    )
