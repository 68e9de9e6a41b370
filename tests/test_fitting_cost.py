"""Test that wide models avoid redundant work per task, trial or tree. All cells and streets are synthetic."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from hexloom.ml import blocks, inspection, validation
from hexloom.ml.lookup_stage import LookupStage
from hexloom.ml.preprocessing import Preprocessing
from hexloom.ml.regressors import MODELS, Booster, Ensemble
from hexloom.ml.validation import FoldedData
from hexloom.runtime import PrePickledFunction, run_concurrently
from tests.helpers import explain_plan
from tests.world import QUICK_PARAMETERS

SMALL_MODEL_PARAMS = {
    "n_estimators": 7,
    "max_depth": 2,
    "learning_rate": 0.3,
    "subsample": 0.8,
}


@pytest.fixture(scope="module")
def cells(spark):
    return spark.range(0, 3300, 1, 2).selectExpr(
        "string(id) AS hex_id",
        "sin(id % 11) + id % 4 AS cost_of_living",
        "int(id % 3) AS fold",
        "IF(id % 9 = 0, NULL, sin(id % 11)) AS x",
        "nullif(string(id % 4), '0') AS kind",
        "string(IF(id % 30 = 0, -id, id DIV 2)) AS street",
    )


@pytest.fixture(scope="module")
def data(cells):
    return FoldedData(cells, held_out=[0])


@pytest.fixture(scope="module")
def fit(data):
    return data.fit(Booster("xgb", SMALL_MODEL_PARAMS))[0]


def test_category_metadata_is_in_regressor_input_but_not_in_materialized_plan(
    cells, monkeypatch
):
    monkeypatch.setattr(validation, "pin", pin_spy := Mock(wraps=validation.pin))
    inputs = FoldedData(cells, held_out=[0]).scoring_inputs(0, held_out=False)
    assert (
        "ml_attr"
        not in pin_spy.call_args.args[0]._jdf.queryExecution().optimizedPlan().toJSON()
    )
    assert len(inputs.schema["features"].metadata["ml_attr"]["attrs"]["binary"]) > 1024


def test_rows_are_shuffled_only_for_high_cardinality_features(cells, fit, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    encoded_df = PipelineModel(
        Preprocessing().fit_per_fold(cells, [0])[0].scoring
    ).transform(cells)
    assert explain_plan(encoded_df, "simple").count("SortMergeJoin") == 1
    vectors = [
        dict(df.select("hex_id", "features").collect())
        for df in (encoded_df, fit.model.transform(cells))
    ]
    assert vectors[0] == vectors[1]


def test_learning_curve_encodes_only_held_out_rows(data, fit, monkeypatch):
    row_counts = []
    original_transform = LookupStage._transform
    monkeypatch.setattr(
        LookupStage,
        "_transform",
        lambda stage, df: row_counts.append(df.count())
        or original_transform(stage, df),
    )
    last_point = inspection.learning_curve(data, fit).collect()[-1]
    assert row_counts == [data.held_out_rows(0)]
    train_mse_df = fit.model.transform(data.rows.filter("fold != 0")).selectExpr(
        "avg(pow(prediction - cost_of_living, 2))"
    )
    assert last_point.fit_rmse**2 == pytest.approx(train_mse_df.first()[0])


def test_concurrent_fits_partition_fold_only_once(spark, cells, monkeypatch):
    monkeypatch.setattr(blocks, "_owners", owners_spy := Mock(wraps=blocks._owners))
    folded_data = FoldedData(cells, held_out=[0])
    boosters = [Booster(model, QUICK_PARAMETERS[model]["params"]) for model in MODELS]
    fit_results = run_concurrently(
        spark,
        (lambda booster=booster: folded_data.fit(booster)[0] for booster in boosters),
    )
    assert [result.model.stages[-1].getNumTrees for result in fit_results] == [
        4,
        3,
        3,
    ] and owners_spy.call_count == 1


def test_function_is_pickled_once_across_jobs(spark):
    class PickleCounter:
        pickled = 0

        def __reduce__(self):
            self.pickled += 1
            return int, (5,)

    increment = PickleCounter()
    add_increment = PrePickledFunction(lambda x: x + increment)
    assert [
        spark.sparkContext.parallelize([n], 1).map(add_increment).collect()
        for n in range(3)
    ] == [[5], [6], [7]]
    assert increment.pickled == 1
