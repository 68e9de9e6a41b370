import random

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from hexloom.llm import queries, sql
from hexloom.llm.decision_list import DecisionList
from hexloom.llm.documents import sample_labelled_docs
from hexloom.llm.quality_rules import (
    drop_low_quality,
    judge_quality,
    learn_quality_rules,
)
from tests.helpers import (
    assert_same_rows,
    data_dir,
    connect_duckdb,
    explain_plan,
    collect_tuples,
    table,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_rows,
    prose,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def test_statistics_of_edge_case_and_repetitive_texts_match_sql(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "é\n", "\n", " "], k=n)) for n in range(120)
    ]
    unique_words = [f"w{n}" for n in range(60)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:16],
    ]
    docs = make_documents(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                *map(" ".join, boundary_cases),
                prose(0, 200_000),
            ]
        ),
    )
    expected = (
        duckdb.connect()
        .register("documents", docs.toArrow())
        .sql(sql.BASE_STATISTICS)
        .fetchall()
    )
    assert_same_rows(
        judge_quality(docs, DecisionList([])).select(BASE_COLUMNS), expected
    )


def test_learns_conjunction_and_single_threshold_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((4000, 4)), columns=list("abcd"))
    true_labels = ((features.a > 0.6) & (features.b <= 0.3)) | (features.c > 0.9)
    model = DecisionList.learn(features, true_labels ^ (rng.random(4000) < 0.04))
    assert sorted(
        sorted({condition[:2] for condition in rule}) for rule in model.rules
    ) == [
        [("a", True), ("b", False)],
        [("c", True)],
    ]
    prediction = model.first_match({name: F.col(name) for name in features}).isNotNull()
    assert (
        spark.createDataFrame(features.assign(truth=true_labels))
        .where(prediction != F.col("truth"))
        .count()
        < 20
    )


def test_handles_edge_case_rows_and_labels(spark):
    # Deliberately corrupted text.
    corrupted_rows = [
        (100 + seed, prose(seed, 70).replace(" ", "## ")) for seed in range(6)
    ]
    rows = make_edge_case_rows(1000)
    docs = make_documents(spark, rows + corrupted_rows)
    labels = [
        *((n, 1) for n in range(20)),
        *((n, 0) for n in range(100, 104)),
        (None, 0),
        (104, None),
        (13, 0),
    ]
    filtered_df = drop_low_quality(
        docs,
        learn_quality_rules(docs, make_documents(spark, labels * 2, LABELS_SCHEMA)),
    )
    assert_same_rows(
        filtered_df,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in rows
            if len((row[1] or "").split()) >= 50
        ],
    )


def test_learns_no_rules_without_examples_of_both_classes(spark):
    docs = make_documents(spark, make_edge_case_rows(100))
    empty_df = make_documents(spark, [])
    for labels in ([], [(n, 1) for n in range(20)], [(n, 0) for n in range(20)]):
        assert (
            learn_quality_rules(docs, table(spark, labels, LABELS_SCHEMA)).rules == []
        )
    assert (
        judge_quality(
            empty_df,
            learn_quality_rules(empty_df, table(spark, [(1, 0)], LABELS_SCHEMA)),
        ).collect()
        == []
    )


def test_labelled_sample_respects_size_limit(spark):
    docs = make_documents(spark, [(n % 50, f"text {n}") for n in range(500)])
    labels = table(spark, [(n % 50, 1) for n in range(200)], LABELS_SCHEMA)
    assert sample_labelled_docs(docs, labels, "quality", 20).count() == 20


def test_rules_generalize_to_held_out_documents(spark):
    docs, labels = (
        queries.read(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    quality_df = judge_quality(
        docs, learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    )
    assert explain_plan(quality_df, "simple").count(
        "measure("
    ) == 1 and "Exchange" not in explain_plan(quality_df)
    held_out_df = quality_df.join(labels.where("doc_id % 2 = 1"), "doc_id").where(
        "NOT base_failed"
    )
    pass_rate_by_label = dict(
        collect_tuples(
            held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.05


def test_query_matches_sql(spark):
    expected = connect_duckdb(data_dir("sf0.01")).sql(sql.BASE_STATISTICS).fetchall()
    actual = queries.quality_verdicts(spark, data_dir("sf0.01")).collect()
    assert_same_rows([row[: len(BASE_COLUMNS)] for row in actual], expected)
    assert all(row.kept == (not row.base_failed and row.rule is None) for row in actual)
