"""End-to-end pipeline from raw tables to predictions. Each stage reads the saved output of upstream stages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from hexloom import presets
from hexloom.jobs.addresses import save_city_distances
from hexloom.jobs.features import SIDE_TABLES, get_validated_cells, save_feature_table
from hexloom.jobs.mobility import save_indexed_pings, save_profile
from hexloom.jobs.training import save_predictions, train_ensemble
from hexloom.jobs.tuning import best_entries
from hexloom.ml.persistence import load_model
from hexloom.ml.regressors import MODELS, find_missing_parameters
from hexloom.sources import files
from hexloom.sources.parameters import parameters_in_use, save_parameters
from hexloom.sources.tables import Tables, read_table

logger = logging.getLogger(__name__)


def run_all_stages(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    resolution: int = presets.RESOLUTION,
    grid: str = "equal_area",
    seed: int = presets.SEED,
    text_encoding: str = "one_hot",
    cell_prefix: str = "",
) -> DataFrame:
    """Run the pipeline, skipping stages already completed in the output folder with the same arguments.

    Returns the unlabelled cells' features with their predicted label. Each model uses the parameters of its study's
    best trial if the inputs include a tuning journal with a usable one, and falls back to ``params.json`` otherwise.
    No new trials are run. Changes to the input files aren't detected; use a new output folder for new inputs.

    ``cell_prefix`` is prepended to the names of the three tables keyed by cell. If none of their cells matches the
    given grid and resolution, the job fails before any stage runs.
    """
    tables = Tables(spark, input_folder).with_cell_prefix(cell_prefix)
    tables.open(
        "pings",
        "gazetteer",
        *SIDE_TABLES,
        *(["tuning_trials"] if "tuning_trials" in tables else []),
    )
    get_validated_cells(tables, resolution, grid)
    stored_parameters = parameters_in_use(tables)

    indexed_path = f"{output_folder}/indexed_pings.parquet"
    profile_path = f"{output_folder}/mobility_profile.csv"
    distances_path = f"{output_folder}/city_distances.csv"
    features_path = f"{output_folder}/features.csv"
    params_path = f"{output_folder}/params.json"
    model_path = f"{output_folder}/model"
    predictions_path = f"{output_folder}/predictions.csv"
    rejects_folder = f"{output_folder}/rejects"
    stages = {
        indexed_path: lambda: save_indexed_pings(
            spark,
            tables.path("pings"),
            indexed_path,
            f"{rejects_folder}/unlocated_pings",
            resolution,
            grid,
        ),
        profile_path: lambda: save_profile(
            read_table(spark, "indexed_pings", indexed_path), profile_path
        ),
        distances_path: lambda: save_city_distances(
            spark, tables.path("addresses"), tables.path("gazetteer"), distances_path
        ),
        features_path: lambda: save_feature_table(
            tables,
            profile_path,
            distances_path,
            features_path,
            rejects_folder,
            False,
            resolution,
            grid,
        ),
        params_path: lambda: save_parameters(
            spark, params_path, {**stored_parameters, **_load_tuned_parameters(tables)}
        ),
        model_path: lambda: train_ensemble(
            spark,
            features_path,
            params_path,
            model_path,
            seed=seed,
            text_encoding=text_encoding,
        ),
        predictions_path: lambda: save_predictions(
            spark, load_model(spark, model_path), features_path, predictions_path
        ),
    }
    settings = {
        "input_folder": tables.folder,
        "resolution": resolution,
        "grid": grid,
        "seed": seed,
    }
    settings |= {"text_encoding": text_encoding, "cell_prefix": cell_prefix}
    _run_pending_stages(spark, stages, settings, f"{output_folder}/_progress.json")
    unlabelled_features = (
        read_table(spark, "feature_table", features_path)
        .filter("NOT train")
        .drop(presets.LABEL, "train")
    )
    return unlabelled_features.join(
        read_table(spark, "predictions", predictions_path), "hex_id"
    )


def _load_tuned_parameters(tables: Tables) -> dict[str, dict]:
    if "tuning_trials" not in tables:
        return {}
    best_by_model = best_entries(tables["tuning_trials"], MODELS)
    return {
        model: entry
        for model, entry in best_by_model.items()
        if not find_missing_parameters(model, entry["params"])
    }


def _run_pending_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable],
    settings: dict,
    progress_path: str,
) -> None:
    """Run ``stages``, keyed by output path, resuming from the first that is incomplete or whose output is missing."""
    progress = files.read_json(spark, progress_path, default={})
    num_completed = progress["finished"] if progress.get("settings") == settings else 0
    for stage_index, (output_path, run_stage) in enumerate(stages.items()):
        if stage_index < num_completed and files.exists(spark, output_path):
            logger.info("keeping %s", output_path)
            continue
        files.write_json(
            spark, progress_path, {"settings": settings, "finished": stage_index}
        )
        logger.info("writing %s", output_path)
        run_stage()
        num_completed = stage_index + 1
        files.write_json(
            spark, progress_path, {"settings": settings, "finished": num_completed}
        )
