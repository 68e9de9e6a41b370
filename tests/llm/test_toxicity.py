"""Tests for toxicity classification. The insults and group names are made-up words."""

import random
import zlib
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest

from hexloom.llm import queries
from hexloom.llm.factorization import FactorizationMachine, SparseRows, Training
from hexloom.llm.toxicity import (
    COMMON_TERMS,
    drop_toxic,
    learn_toxicity,
    score_toxicity,
)
from tests.helpers import assert_same_rows, data_dir, collect_tuples, table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_documents,
    make_edge_case_rows,
    prose,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_linear_time_formula_matches_sum_of_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    columns = np.array([0, 2, 3, 5])
    values = rng.random(4)
    interaction_sum = sum(
        a @ b for a, b in combinations(values[:, None] * model.factors[columns], 2)
    )
    logits = np.array(
        [0.3, 0.3 + values @ model.weights[columns] + interaction_sum, 0.3]
    )
    assert model.probabilities(
        SparseRows(columns, values, np.array([0, 0, 4, 4]))
    ) == pytest.approx(1 / (1 + np.exp(-logits)))


def test_gradients_match_finite_differences_of_mean_loss():
    rng = np.random.default_rng(0)
    labels = np.array([True, False, False])
    rows = SparseRows(np.array([0, 2, 3, 2, 4]), rng.random(5), np.array([0, 3, 3, 5]))
    base_params = rng.normal(size=16)

    def build_model(params: np.ndarray) -> FactorizationMachine:
        return FactorizationMachine(params[0], params[1:6], params[6:].reshape(5, 2))

    def compute_loss(params: np.ndarray) -> float:
        scores = build_model(params).probabilities(rows)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradients = np.concatenate(
        [
            np.ravel(gradient)
            for gradient in build_model(base_params).slopes(rows, labels)
        ]
    )
    numerical_gradients = [
        (compute_loss(base_params + step) - compute_loss(base_params - step)) / 2e-5
        for step in 1e-5 * np.eye(16)
    ]
    assert gradients == pytest.approx(numerical_gradients, abs=1e-7)


def test_learning_group_specific_insults_requires_interaction_terms(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(2000):
        insult, group = rng.randrange(2), rng.randrange(2)
        text = f"{('Glorbs', 'Zinths')[group]} are {('snarfy', 'wuggly')[insult]}! {prose(doc_id, 12)}"
        rows.append((doc_id, text, int(insult == group)))
    docs = make_documents(spark, rows, "doc_id bigint, text string, toxic int")

    def compute_accuracy(training_config: Training) -> float:
        model = learn_toxicity(
            docs, docs.filter("doc_id < 1600"), training=training_config
        )
        predictions = score_toxicity(docs.filter("doc_id >= 1600"), model).collect()
        return np.mean([row.predicted == rows[row.doc_id][2] for row in predictions])

    assert (
        compute_accuracy(Training()) > 0.97
        and compute_accuracy(Training(factors=0)) < 0.7
    )


def test_learns_interaction_of_terms_neither_predictive_alone_nor_most_frequent(spark):
    common_text = " ".join(map(str, range(COMMON_TERMS)))
    rows = []
    for doc_id in range(2000):
        insult, group = doc_id % 2, doc_id // 2 % 2
        text = f"{('Glorbs', 'Zinths')[group]} are {('snarfy', 'wuggly')[insult]}! {prose(doc_id, 12)} {common_text}"
        rows.append((doc_id, text, int(insult == group)))
    docs = make_documents(spark, rows, "doc_id bigint, text string, toxic int")
    predictions = score_toxicity(
        docs.filter("doc_id >= 1600"),
        learn_toxicity(docs, docs.filter("doc_id < 1600")),
    ).collect()
    assert np.mean([row.predicted == rows[row.doc_id][2] for row in predictions]) > 0.97


@pytest.mark.parametrize("root, harmless", [("zog", "zoa"), ("wugglyx", "wugglyo")])
def test_flags_unseen_variants_of_toxic_roots_but_not_similar_harmless_words(
    spark, root, harmless
):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        toxic = int(doc_id % 4 == 0)
        variants = [
            (harmless, root)[toxic] + "".join(rng.choices(ascii_lowercase, k=4))
            for _ in range(2)
        ]
        rows.append((doc_id, " ".join([*variants, prose(doc_id, 60)]), toxic))
    docs = make_documents(spark, rows, "doc_id bigint, text string, toxic int")
    predictions = score_toxicity(
        docs.filter("doc_id >= 300"), learn_toxicity(docs, docs.filter("doc_id < 300"))
    )
    assert_same_rows(
        predictions.select("doc_id", "predicted"),
        [(doc_id, toxic) for doc_id, _, toxic in rows[300:]],
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [*make_edge_case_rows(), *((n, prose(n, 60)) for n in range(30, 100))]
    toxic_rows = [(n, f"{prose(n, 60)} Snarfy, snarfiest") for n in range(100, 130)]
    docs = make_documents(spark, rows + toxic_rows)
    labels = [
        *((n, int(n >= 100)) for n in range(120)),
        (None, 1),
        (121, None),
        (13, 1),
    ]
    model = learn_toxicity(docs, make_documents(spark, labels * 2, LABELS_SCHEMA))
    assert_same_rows(
        drop_toxic(docs, model), [(*row, *CONFLICTING_COLUMNS) for row in rows]
    )
    scores = {row.doc_id: row.score for row in score_toxicity(docs, model).collect()}
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores.values())
    retrained_model = learn_toxicity(
        docs.repartition(7), table(spark, labels, LABELS_SCHEMA)
    )
    assert (retrained_model.machine.weights == model.machine.weights).all()


def test_handles_insufficient_training_examples(spark):
    docs = make_documents(spark, [(1, "one"), (2, None)])
    empty_df = make_documents(spark, [])
    for labels, expected_score in (
        ([], 0),
        ([(1, 1), (2, 1)], 0),
        ([(1, 1), (2, 0)], 0.5),
    ):
        predictions = score_toxicity(
            docs, learn_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
        )
        assert_same_rows(
            predictions,
            [(1, float(expected_score), 0), (2, float(expected_score), 0)],
            tolerance=0.02,
        )
    assert (
        score_toxicity(
            empty_df, learn_toxicity(empty_df, table(spark, [(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_query_is_accurate_on_held_out_split_without_label_leakage(spark, tmp_path):
    docs, labels = (
        queries.read(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    predictions = queries.toxicity_scores(spark, data_dir("sf0.1")).collect()
    labels_by_id = dict(collect_tuples(labels.drop("quality")))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    assert len(predictions) == docs.count() and all(
        row.predicted == (row.score >= 0.7) for row in predictions
    )
    held_out_rows = [row for row in predictions if row.held_out]
    positive_rate_by_label = [
        np.mean(
            [
                row.predicted
                for row in held_out_rows
                if labels_by_id.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    ]
    assert positive_rate_by_label[0] < 0.01 and positive_rate_by_label[1] > 0.9

    docs.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_labels = labels.selectExpr(
        "doc_id", f"IF({queries.HELD_OUT}, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), predictions)
