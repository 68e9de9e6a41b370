import random

import pytest

from hexloom.llm import jaccard_join, queries
from hexloom.llm.chosen_path import ChosenPaths
from hexloom.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tests.helpers import assert_same_rows, data_dir, collect_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    find_component_ids,
    make_documents,
    prose,
)


def brute_force_jaccard_join(rows: list[tuple[int, str | None]]) -> list[tuple]:
    doc_ids = [doc_id for doc_id, _ in rows]
    shingle_sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        shingle_sets.append(
            {
                " ".join(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            }
        )
    adjacency = [
        [9 * len(a & b) >= 4 * (len(a) + len(b)) for b in shingle_sets]
        for a in shingle_sets
    ]
    return [
        (doc_id, component_id, sum(edges) - 1, doc_id == component_id)
        for doc_id, component_id, edges in zip(
            doc_ids, find_component_ids(doc_ids, adjacency), adjacency
        )
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_skewed_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    chain_words = prose(2, 700).split()
    long_text = prose(3, 40_000)
    texts = [
        *(apply_random_edits(prose(1, 300), seed, 1 + seed % 5) for seed in range(80)),
        *[prose(1, 300)] * 60,
        *(" ".join(chain_words[start : start + 300]) for start in range(0, 400, 20)),
        *(f"{prose(4, 80)} {prose(seed, 25)}" for seed in range(100, 160)),
        *(
            long_text,
            apply_random_edits(long_text, 0, 100),
            prose(1, 300).upper(),
            None,
            "",
            " \n",
            "two words",
            "Two\nwords",
            "words two",
        ),
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 1000), len(texts)), texts))
    search = ChosenPaths(bucket_limit=24, recall=0.999)
    assert_same_rows(
        similarity_classes(make_documents(spark, rows), search),
        brute_force_jaccard_join(rows),
    )


def test_meets_target_recall_at_threshold_without_false_positives(spark):
    rows = []
    for pair_id in range(1200):
        words = [f"w{pair_id}x{n}" for n in range(104)]
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[: 84 if pair_id < 1000 else 83])),
        ]
    duplicate_ids = [
        row.doc_id
        for row in similarity_classes(make_documents(spark, rows))
        .filter("NOT kept")
        .collect()
    ]
    assert len(duplicate_ids) >= 990 and max(duplicate_ids) < 2000


def test_deeper_runs_contribute_less_recall():
    search = ChosenPaths()
    assert search.recall_after([]) == 0
    assert (
        search.recall_after([20] * 8)
        < search.recall_after([4] * 8)
        < search.recall_after([4] * 16)
        < 1
    )
    with pytest.raises(ValueError):
        ChosenPaths(recall=1)


def test_deduplication_handles_repeated_rows_and_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (prose(seed, 200) for seed in range(3))
    rows = [
        (None, text_a, "a"),
        (4, text_a, "b"),
        (4, text_a, "a"),
        (9, apply_random_edits(text_a, 0, 1), "a"),
    ]
    rows += [(4, text_b, None), (None, text_c, "c")]
    docs = make_documents(spark, rows * 2, "doc_id bigint, text string, source string")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        deduplicated_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in [(4, text_a, "a"), (4, text_b, None), (None, text_c, "c")]
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    expected = brute_force_jaccard_join(
        collect_tuples(
            queries.read(spark, data_dir("sf0.001"), "documents").select(
                "doc_id", "text"
            )
        )
    )
    assert not all(row[3] for row in expected)
    assert_same_rows(
        queries.near_duplicate_documents(spark, data_dir("sf0.001")), expected
    )
