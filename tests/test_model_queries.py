"""End-to-end model query tests: accuracy on the shared dataset, and edge-case handling with a few small trees."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from hexloom.errors import InputError
from hexloom.jobs import end_to_end
from hexloom.jobs.features import compute_features
from hexloom.ml.regressors import Booster
from hexloom.plans import sql, streams
from hexloom.sources.tables import Tables
from tests.helpers import data_dir, connect_duckdb
from tests.world import QUICK_PARAMETERS, build_test_dataset, write_tables


def feature_table(input_dir: str) -> pd.DataFrame:
    result = connect_duckdb(input_dir).sql(sql.get_reference_sql("feature_table_job"))
    return pd.DataFrame(result.fetchall(), columns=result.columns).sort_values("hex_id")


def rmse(a, b) -> float:
    return float(np.sqrt(np.mean((a - b) ** 2)))


def assert_near_district_means(
    predictions: pd.DataFrame, features: pd.DataFrame
) -> None:
    """Assert that each unlabelled cell has the expected features and one prediction near its district's mean label."""
    labelled = features[features.train]
    unlabelled = features[~features.train].sort_values("hex_id")
    for column in set(predictions) & set(features) - {"cost_of_living"}:
        assert list(predictions.sort_values("hex_id")[column].fillna(-1)) == list(
            unlabelled[column].fillna(-1)
        )
    district_key = ["province", "county", "district"]
    labels = labelled.cost_of_living
    district_means = (
        labelled.groupby(district_key)
        .cost_of_living.mean()
        .rename("typical")
        .reset_index()
    )
    joined = (
        predictions[["hex_id", "cost_of_living"]]
        .merge(unlabelled[["hex_id", *district_key]])
        .merge(district_means)
    )
    assert predictions.cost_of_living.between(
        labels.min() - 0.2, labels.max() + 0.2
    ).all()
    assert joined.cost_of_living.corr(joined.typical) > 0.8
    assert rmse(joined.cost_of_living, joined.typical) < 0.6 * labels.std(ddof=0)


@pytest.fixture(scope="module", autouse=True)
def fit_each_booster_once():
    """Cache fitted models across tests, since several queries fit the same booster on the same rows."""
    original_fit, model_cache = Booster._fit, {}

    def fit_with_cache(booster, train_df):
        row_hashes = train_df.select(
            F.xxhash64(vector_to_array("features", "float32"), "label").alias("row")
        )
        key = (
            booster.model,
            booster.seed,
            *booster.settings.items(),
            row_hashes.selectExpr("bit_xor(row)").first(),
        )
        if key not in model_cache:
            model_cache[key] = original_fit(booster, train_df)
        return model_cache[key].copy().setPredictionCol(booster.prediction_col)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Booster, "_fit", fit_with_cache)
        yield


@pytest.fixture(scope="module")
def shared():
    return feature_table(data_dir("sf0.01"))


@pytest.fixture(scope="module")
def label_deviation(shared):
    return shared[shared.train].cost_of_living.std(ddof=0)


@pytest.fixture(scope="module")
def odd(world):
    return feature_table(world)


def test_refreshed_h3_predictions_change_only_when_features_change(spark):
    refreshed = streams.stream_prediction_refresh(spark, data_dir("sf0.01")).toPandas()
    features = compute_features(
        Tables(spark, data_dir("sf0.01")).with_cell_prefix("h3_"), grid="h3"
    ).toPandas()
    assert_near_district_means(refreshed, features)
    assert_near_district_means(
        refreshed.assign(cost_of_living=refreshed.first_cost), features
    )
    assert set(refreshed[refreshed.first_cost != refreshed.cost_of_living].changed) == {
        True
    }


def test_streamed_predictions_match_batch_predictions(spark, world, odd):
    scored = streams.stream_cell_scoring(spark, world).toPandas()
    assert sorted(scored.hex_id) == list(odd[~odd.train].hex_id)
    assert (scored.cost_of_living == scored.batch_cost).all()


def test_pipeline_resumes_after_partial_stage_write(
    spark, world, odd, tmp_path, monkeypatch
):
    def fail_after_partial_write(_spark, _addresses, _gazetteer, path):
        spark.range(1).write.csv(path)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(end_to_end, "save_city_distances", fail_after_partial_write)
        end_to_end.run_all_stages(spark, world, str(tmp_path))
    completed_files = set((tmp_path / "mobility_profile.csv").iterdir())
    result = (
        end_to_end.run_all_stages(spark, world, str(tmp_path))
        .toPandas()
        .sort_values("hex_id")
    )

    assert completed_files == set((tmp_path / "mobility_profile.csv").iterdir())
    assert result.cost_of_living.between(0, 1).all()
    for column in (
        "hex_id",
        "district",
        "neighbourhood",
        "closest_city",
        "devices_count",
        "duration_s",
    ):
        assert list(result[column].fillna(-1)) == list(
            odd[~odd.train][column].fillna(-1)
        )
    saved_params = json.loads((tmp_path / "params.json").read_text())
    assert "score" in saved_params["xgb"]
    assert [saved_params[model] for model in ("lgbm", "cat")] == [
        QUICK_PARAMETERS[model] for model in ("lgbm", "cat")
    ]


def test_missing_input_fails_before_any_stage_runs(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        {name: rows for name, rows in build_test_dataset().items() if name != "prices"},
    )
    with pytest.raises(InputError, match="prices"):
        end_to_end.run_all_stages(spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
