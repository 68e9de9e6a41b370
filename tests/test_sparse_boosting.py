"""Test gradient boosting on wide one-hot encoded inputs, using synthetic cells and streets."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressor
from hexloom.ml import blocks, inspection, regressors
from hexloom.ml.attribution import explain_predictions
from hexloom.ml.regressors import Booster, Ensemble
from hexloom.ml.validation import FoldedData, build_validation_report
from tests.helpers import assert_same_rows, table
from tests.world import QUICK_PARAMETERS

CELLS_SCHEMA = "hex_id string, cost_of_living double, fold int, x double, z double, kind string, town string, street string"
TREE_PARAMS = {"n_estimators": 10, "max_depth": 3, "learning_rate": 0.3}


@pytest.fixture(scope="module")
def cells(spark):
    """Build cells with streets nested in towns and ``kind`` independent of both. Street 7's three cells are outliers."""
    rng, rows = random.Random(3), []
    for n in range(3600):
        x = rng.choice([rng.random()] * 9 + [None])
        z = rng.randrange(5)
        kind = rng.randrange(40)
        street = n // 3
        label = (
            (x or 0.8)
            + z / 9
            + (kind == 5)
            + street // 30 % 7 / 9
            + 20 * (street == 7)
            + rng.random() / 9
        )
        rows.append(
            (
                f"c{n}",
                label,
                n % 3,
                x,
                float(z),
                f"kind {kind}",
                f"town {street // 30}",
                f"street {street}",
            )
        )
    return table(spark, rows, CELLS_SCHEMA)


@pytest.fixture(scope="module")
def data(cells):
    return FoldedData(cells, held_out=[0])


@pytest.fixture
def no_dense_fits(monkeypatch):
    monkeypatch.setattr(
        GBTRegressor, "_fit", lambda *_: pytest.fail("wide rows were made dense")
    )


@pytest.mark.parametrize(
    "limits", [{}, {"max_depth": 6, "min_child_samples": 4, "min_split_gain": 0.2}]
)
def test_sparse_fit_matches_spark_gbt_without_sampling(data, monkeypatch, limits):
    monkeypatch.setattr(blocks, "_ROWS_PER_BLOCK", 800)
    booster = Booster("lgbm", TREE_PARAMS | limits)
    train_df = data.rows.where("fold != 0")
    sparse_model = data.fit(booster)[0].model
    monkeypatch.setattr(regressors, "MAX_DENSE_WIDTH", 10**6)
    dense_model = data.fit(booster)[0].model
    assert sparse_model.stages[-1].totalNumNodes == dense_model.stages[-1].totalNumNodes
    assert_same_rows(
        *(
            model.transform(train_df).select("hex_id", "prediction")
            for model in (sparse_model, dense_model)
        )
    )


def test_wide_fit_stays_sparse_and_learns_rare_category(data, no_dense_fits):
    predictions = data.predict(data.fit(Booster("xgb", TREE_PARAMS))[0]).toPandas()
    assert predictions[predictions.street == "street 7"].prediction.item() > 19
    assert (
        predictions.prediction - predictions.label
    ).std() < 0.6 * predictions.label.std()


def test_sampling_depends_on_seed_not_shuffle_partitions(data, settings, no_dense_fits):
    def fit_and_dump_trees(seed: int, num_partitions: int) -> list[str]:
        settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        booster = Booster(
            "xgb",
            TREE_PARAMS
            | {"n_estimators": 2, "subsample": 0.7, "colsample_bytree": 0.7},
            seed,
        )
        model: PipelineModel = data.fit(booster)[0].model
        return model.stages[-1].toDebugString.splitlines()[1:]

    assert (
        fit_and_dump_trees(1, 2)
        == fit_and_dump_trees(1, 11)
        != fit_and_dump_trees(2, 11)
    )


def test_wide_model_permutation_importance_ranks_address_highest(data, no_dense_fits):
    sources = {"address": ["town", "street"], "numbers": ["x", "z"]}
    report = inspection.source_permutation_importance(
        data, data.fit(Booster("xgb", TREE_PARAMS))[0], sources
    )
    importance = dict(report.select("source", "importance").collect())
    assert importance["address"] > importance["numbers"] > 0


def test_wide_model_learning_curve_ends_at_held_out_rmse(data, no_dense_fits):
    fit = data.fit(Booster("xgb", TREE_PARAMS))[0]
    curve = inspection.learning_curve(data, fit).toPandas()
    predictions = data.predict(fit).toPandas()
    assert (
        list(curve.trees) == list(range(1, 11))
        and curve.fit_rmse.is_monotonic_decreasing
    )
    assert curve.held_out_rmse[9] ** 2 == pytest.approx(
        ((predictions.prediction - predictions.label) ** 2).mean()
    )


@pytest.fixture
def ensemble(no_dense_fits):
    return Ensemble(
        {
            model_name: config["params"]
            for model_name, config in QUICK_PARAMETERS.items()
        }
    )


def test_wide_ensemble_beats_mean_baseline_in_every_fold(cells, ensemble):
    folded_data = FoldedData(cells)
    report = build_validation_report(folded_data, folded_data.fit(ensemble)).toPandas()
    assert (
        list(report.fold) == [0, 1, 2, -1]
        and (report.score > report.baseline_score).all()
    )


def test_jointly_fitted_members_match_standalone_fits(data, ensemble):
    joint_models = data.fit(ensemble)[0].model.stages[-4:-1]
    for member, joint_model in zip(ensemble.members, joint_models, strict=True):
        standalone_model = data.fit(member)[0].model.stages[-1]
        assert (
            standalone_model.toDebugString.splitlines()[1:]
            == joint_model.toDebugString.splitlines()[1:]
        )


@pytest.fixture
def saved(data, ensemble, tmp_path):
    model = data.fit(ensemble)[0].model
    model.save(f"{tmp_path}/model")
    return model, f"{tmp_path}/model"


def test_wide_model_contributions_sum_to_prediction(cells, saved):
    contributions_by_cell = (
        explain_predictions(cells.where("town = 'town 0'"), saved[1])
        .toPandas()
        .groupby("hex_id")
    )
    totals = (
        contributions_by_cell.contribution.sum()
        + contributions_by_cell.base_value.first()
    )
    assert len(totals) == 90
    np.testing.assert_allclose(
        totals, contributions_by_cell.prediction.first(), rtol=1e-12
    )
