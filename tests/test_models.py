"""Tests for preprocessing, model fitting and feature attribution on a small synthetic feature table."""

import logging
import math
import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor

from hexloom.errors import InputError
from hexloom.ml.attribution import Leaf, PathSplit, shapley_values
from hexloom.ml.design import DesignEncoder
from hexloom.ml.folds import contiguous_folds
from hexloom.ml.preprocessing import Preprocessing
from hexloom.ml.regressors import Booster, Ensemble
from hexloom.ml.validation import NEG_RMSE, FoldedData, cross_validate, fit_model
from tests.helpers import assert_same_rows, table
from tests.world import EDGE_CASE_TEXTS, QUICK_PARAMETERS

FEATURES_SCHEMA = "hex_id string, cost_of_living double, fold int, x double, kind string, street string"
SMALL_MODEL_PARAMS = {"n_estimators": 4, "max_depth": 3, "learning_rate": 0.3}


def make_feature_rows(num_rows: int = 600) -> list[tuple]:
    rng, rows = random.Random(8), []
    for n in range(num_rows):
        x = rng.choice([rng.random()] * 8 + [None, math.nan])
        kind = rng.choice([None, *EDGE_CASE_TEXTS[:-1]])
        label = (
            (x if x and x == x else 0.9)
            + (kind == "it's")
            + rng.random() / 50
            + 5 * (n < 2)
        )
        rows.append((f"c{n}", label, n % 3, x, kind, f"street {n // 2}"))
    return rows


@pytest.mark.parametrize(
    ("count", "sizes"), [(0, []), (3, [1, 1, 1]), (12, [3, 3, 2, 2, 2])]
)
def test_fold_sizes(spark, count, sizes):
    folds_df = contiguous_folds(spark.range(count).selectExpr("string(id) AS hex_id"))
    expected_folds = [fold for fold, size in enumerate(sizes) for _ in range(size)]
    assert_same_rows(
        folds_df, zip(sorted(map(str, range(count))), range(count), expected_folds)
    )


def test_design_matrix_matches_expected_values(spark):
    schema = "hex_id string, cost_of_living double, train boolean, n long, flat double, two string, three string"
    rows = [
        ("a", 1.0, True, 1, 7.0, "a", "a"),
        ("b", 2.0, True, 3, 7.0, "b", "b"),
        ("c", 3.0, True, None, 7.0, "b"),
    ]
    features = table(spark, [*rows, ("d", 4.0, False, 100, 9.0, "new", "new")], schema)
    assert_same_rows(
        DesignEncoder.fit(features.filter("train")).transform(features),
        [
            ("a", True, 1.0, [0.0, -1.0], [4], 8),
            ("b", True, 2.0, [0.0, 1.0], [5, 7], 8),
            ("c", True, 3.0, [0.0, 0.0], [3, 6, 7], 8),
            ("d", False, None, [2.0, 98.0], [], 8),
        ],
    )


def test_held_out_rows_do_not_leak_into_training(spark):
    rows = make_feature_rows()
    altered_rows = [
        (row[0], 99.0, 0, 1e6, "new", "new") if row[2] == 0 else row for row in rows
    ]
    scoring_df = table(spark, rows, FEATURES_SCHEMA)
    predictions = []
    for dataset in (rows, altered_rows[::-1]):
        fitted_folds = FoldedData(
            table(spark, dataset, FEATURES_SCHEMA), held_out=[0]
        ).fit(Booster("xgb", SMALL_MODEL_PARAMS | {"subsample": 0.7}))
        predictions.append(
            fitted_folds[0].model.transform(scoring_df).select("hex_id", "prediction")
        )
    assert_same_rows(*predictions, tolerance=1e-12)


def test_model_features_match_design_matrix(spark):
    df = table(spark, make_feature_rows(), FEATURES_SCHEMA).selectExpr(
        "* EXCEPT (fold)", "fold > 0 AS train"
    )
    design = DesignEncoder.fit(df.filter("train")).transform(df).collect()
    inputs = (
        fit_model(df.filter("train"), Booster("xgb", SMALL_MODEL_PARAMS))
        .transform(df)
        .select("hex_id", "features")
    )
    expected = [
        (row.hex_id, [*row.scaled, *(int(n in row.ones) for n in range(1, row.width))])
        for row in design
    ]
    assert design[0].width > 300
    assert_same_rows(
        [
            (hex_id, features.toArray().tolist())
            for hex_id, features in inputs.collect()
        ],
        expected,
    )


@pytest.fixture(scope="module")
def large_map(spark):
    """Return 13,000 cells, 13 of which share a rare street category and have a much higher label."""
    street_expr = "IF(id % 1000 = 0, 'rare', string(id % 30)) AS street"
    label_expr = (
        "sin(id % 97) / 50 + hash(id) / 1e11 + int(id % 1000 = 0) AS cost_of_living"
    )
    return spark.range(13_000).selectExpr(
        "string(id) AS hex_id", label_expr, "id % 97 AS x", street_expr
    )


def test_rare_category_is_learned_only_with_small_min_child_samples(large_map):
    def predict_rare_street_mean(min_child_samples):
        model = fit_model(
            large_map,
            Booster(
                "lgbm", SMALL_MODEL_PARAMS | {"min_child_samples": min_child_samples}
            ),
        )
        return (
            model.transform(large_map.filter("street = 'rare'"))
            .selectExpr("avg(prediction)")
            .first()[0]
        )

    assert predict_rare_street_mean(5) > 0.9 and predict_rare_street_mean(30) < 0.1


def test_seeded_model_is_deterministic_across_partition_counts(large_map, settings):
    predictions = []
    booster = Booster(
        "xgb", SMALL_MODEL_PARAMS | {"subsample": 0.7, "colsample_bytree": 0.7}
    )
    for num_partitions in (2, 11):
        settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        model = fit_model(large_map.repartition(num_partitions), booster)
        predictions.append(model.transform(large_map).select("hex_id", "prediction"))
    assert_same_rows(*predictions, tolerance=1e-12)


def test_target_encoding_is_low_dimensional_and_avoids_label_leakage(spark, tmp_path):
    df = table(spark, make_feature_rows(), FEATURES_SCHEMA).selectExpr(
        "* EXCEPT (street)", "hex_id AS street"
    )
    preprocessing = Preprocessing(text_encoding="category_means")
    train_df = PipelineModel(preprocessing.fit_per_fold(df, [0])[0].fitting).transform(
        df.filter("fold != 0")
    )
    assert len({row.features[-1] for row in train_df.collect()}) == 5

    fit_model(
        df.filter("fold != 0").drop("fold"),
        Booster("xgb", SMALL_MODEL_PARAMS),
        preprocessing,
    ).save(f"{tmp_path}/model")
    scored = (
        PipelineModel.load(f"{tmp_path}/model")
        .transform(df.filter("fold = 0 AND cost_of_living < 3"))
        .collect()
    )
    assert {len(row.features) for row in scored} == {4}
    assert (
        np.median(
            [
                abs(row.prediction - row.cost_of_living)
                for row in scored
                if row.kind == "it's"
            ]
        )
        < 0.4
    )


def test_cross_validate_accepts_custom_regressor_and_evaluator(spark):
    metrics = {
        "by_sql": NEG_RMSE,
        "by_evaluator": RegressionEvaluator(metricName="rmse"),
    }
    scores = cross_validate(
        FoldedData(table(spark, make_feature_rows(), FEATURES_SCHEMA)),
        DecisionTreeRegressor(),
        metrics,
    )
    assert [(row.fold, row.held_out_rows) for row in scores.collect()] == [
        (0, 200),
        (1, 200),
        (2, 200),
    ]
    assert all(
        row.by_sql == pytest.approx(row.by_evaluator) for row in scores.collect()
    )


def test_learning_rate_scales_residual_tree_contribution(spark):
    grid = [
        (f"c{a}{b}", 10.0 * a + b, float(a), float(b)) for a in (0, 1) for b in (0, 1)
    ]
    df = table(spark, grid, "hex_id string, cost_of_living double, a double, b double")
    model = fit_model(
        df, Booster("cat", {"iterations": 2, "depth": 1, "learning_rate": 0.2})
    )
    expected = [(hex_id, 10 * a + 0.5 + 0.2 * (b - 0.5)) for hex_id, _, a, b in grid]
    assert isinstance(model, PipelineModel)
    assert_same_rows(model.transform(df).select("hex_id", "prediction"), expected)


def test_hyperparameter_mapping_validation_and_warnings(spark, caplog):
    with caplog.at_level(logging.WARNING):
        xgb, lgbm, cat = (
            member.regressor(rows=100)
            for member in Ensemble(quick_parameters()).members
        )
    assert "reg_alpha" in caplog.text
    assert (xgb.getMaxIter(), xgb.getSubsamplingRate(), lgbm.getMaxDepth()) == (
        4,
        0.8,
        3,
    )
    assert cat.getFeatureSubsetStrategy() == "0.7"
    with pytest.raises(InputError, match="iterations, depth"):
        Booster("cat", SMALL_MODEL_PARAMS)
    with pytest.raises(ValueError, match="xgb, lgbm, cat"):
        Booster("forest", SMALL_MODEL_PARAMS)


def quick_parameters():
    return {model: entry["params"] for model, entry in QUICK_PARAMETERS.items()}


def test_shapley_values_match_mean_over_all_permutations():
    rng = np.random.default_rng(2)
    slot_to_feature = [0, 0, 1, 2, 3, 3]
    splits = [
        PathSplit(
            int(rng.integers(6)), rng.random(), bool(rng.integers(2)), rng.random()
        )
        for _ in range(40)
    ]
    leaves = [Leaf(rng.normal(), tuple(splits[n : n + n % 7])) for n in range(30)]
    inputs = rng.random((20, 6))

    def evaluate_coalition(coalition):
        def get_branch_weight(split):
            follows_branch = (
                inputs[:, split.slot] <= split.threshold
            ) == split.goes_left
            return (
                follows_branch
                if slot_to_feature[split.slot] in coalition
                else split.share
            )

        return sum(
            leaf.value * math.prod(map(get_branch_weight, leaf.path)) for leaf in leaves
        )

    expected = np.zeros((20, 4))
    for order in permutations(range(4)):
        for n, feature in enumerate(order):
            expected[:, feature] += (
                evaluate_coalition(order[: n + 1]) - evaluate_coalition(order[:n])
            ) / 24
    np.testing.assert_allclose(
        shapley_values(inputs, leaves, slot_to_feature, 4), expected, atol=1e-12
    )
