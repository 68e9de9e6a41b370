"""Test that the initial load of a prediction map runs independent steps concurrently."""

import threading

from hexloom.jobs import features
from hexloom.ml.regressors import Ridge
from hexloom.sources.tables import Tables
from hexloom.streaming.predictions import PredictionUpdater
from tests.helpers import assert_same_rows, expected_rows


def test_place_name_matching_runs_concurrently_with_initial_profile_write(
    spark, world, tmp_path, monkeypatch
):
    tables = Tables(spark, world)
    updater = PredictionUpdater(spark, f"{tmp_path}/landing", f"{tmp_path}/output")
    matching_started = threading.Event()
    original_census_places = features.census_places
    original_apply = updater.store.apply

    def apply_after_matching_starts(*args):
        assert matching_started.wait(20), "the place names waited for the profile"
        original_apply(*args)

    monkeypatch.setattr(
        features,
        "census_places",
        lambda *args: matching_started.set() or original_census_places(*args),
    )
    monkeypatch.setattr(updater.store, "apply", apply_after_matching_starts)
    updater.create(tables, tables["pings"], Ridge())
    assert_same_rows(
        updater.store.profile.read(), expected_rows("stream_mobility_profile", world)
    )
    mobility_df = (
        tables["test_cells"]
        .select("hex_id")
        .join(updater.store.profile.read(), "hex_id", "left")
    )
    assert_same_rows(updater.read().select(*mobility_df.columns), mobility_df)
