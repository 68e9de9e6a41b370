"""Spark ML estimators for the three gradient-boosted tree models, their ensemble, and ridge regression."""

from __future__ import annotations

import logging
import math
import zlib
from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame

from hexloom.errors import InputError
from hexloom.ml.blocks import vector_width
from hexloom.ml.sparse_boosting import fit_sparse
from hexloom.presets import SEED
from hexloom.runtime import run_concurrently

logger = logging.getLogger(__name__)

# Maps each supported GBT setting to its key in the model's parameter files.
PARAMETER_NAMES = {
    "xgb": {
        "trees": "n_estimators",
        "depth": "max_depth",
        "learning_rate": "learning_rate",
        "row_share": "subsample",
        "column_share": "colsample_bytree",
        "min_gain": "gamma",
    },
    "lgbm": {
        "trees": "n_estimators",
        "depth": "max_depth",
        "learning_rate": "learning_rate",
        "row_share": "subsample",
        "column_share": "colsample_bytree",
        "min_gain": "min_split_gain",
        "min_leaf_rows": "min_child_samples",
        "leaves": "num_leaves",
    },
    "cat": {
        "trees": "iterations",
        "depth": "depth",
        "learning_rate": "learning_rate",
        "column_share": "colsample_bylevel",
        "min_leaf_rows": "min_data_in_leaf",
    },
}
MODELS = tuple(PARAMETER_NAMES)
_REQUIRED_PARAMETERS = ("trees", "depth", "learning_rate")

# Spark's trees store and scan every column of every row, so wider inputs use the sparse trainer.
MAX_DENSE_WIDTH = 1024


def validate_model_name(model: str) -> None:
    if model not in MODELS:
        raise ValueError(f"model must be one of {', '.join(MODELS)}, got {model}")


def find_missing_parameters(model: str, params: Mapping[str, Any] | None) -> list[str]:
    """Return the required parameters (tree count, depth, learning rate) that are missing or non-numeric."""
    required_names = (
        PARAMETER_NAMES[model][setting] for setting in _REQUIRED_PARAMETERS
    )
    return [name for name in required_names if not _is_number((params or {}).get(name))]


def _is_number(value: Any) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def _is_wide(dataset: DataFrame) -> bool:
    return vector_width(dataset) > MAX_DENSE_WIDTH


class Booster(Estimator):
    """Spark GBT estimator configured from XGBoost, LightGBM or CatBoost parameters."""

    def __init__(
        self,
        model: str,
        params: Mapping[str, Any],
        seed: int = SEED,
        prediction_col: str = "prediction",
    ):
        super().__init__()
        validate_model_name(model)
        if missing := find_missing_parameters(model, params):
            raise InputError(
                f"the parameters of model {model} lack {', '.join(missing)}"
            )
        param_names = {
            setting: name
            for setting, name in PARAMETER_NAMES[model].items()
            if _is_number(params.get(name))
        }
        self.model = model
        self.settings = {setting: params[name] for setting, name in param_names.items()}
        self.unused = sorted(set(params) - set(param_names.values()))
        self.seed = seed
        self.prediction_col = prediction_col

    def warn_of_unused(self) -> None:
        if self.unused:
            logger.warning(
                "model %s: Spark's boosted trees don't honour %s",
                self.model,
                ", ".join(self.unused),
            )

    def regressor(self, rows: int) -> GBTRegressor:
        """Build a ``GBTRegressor`` for the given number of training rows."""
        settings = self.settings
        depth = int(settings["depth"])
        return GBTRegressor(
            predictionCol=self.prediction_col,
            maxIter=int(settings["trees"]),
            maxDepth=min(depth, math.ceil(math.log2(settings.get("leaves", 2**depth)))),
            # Spark fits each tree to the gradient of the squared error, which is twice the residual.
            stepSize=settings["learning_rate"] / 2,
            subsamplingRate=float(settings.get("row_share", 1)),
            featureSubsetStrategy=str(float(settings.get("column_share", 1))),
            # min_gain is a total reduction in squared error; Spark measures gain per row, on the doubled residual.
            minInfoGain=4 * settings.get("min_gain", 0) / rows,
            minInstancesPerNode=int(settings.get("min_leaf_rows", 1)),
            # Offset the seed per model so that ensemble members draw different samples.
            seed=self.seed + zlib.crc32(self.model.encode()),
        )

    def _fit(self, dataset: DataFrame) -> GBTRegressionModel:
        regressor = self.regressor(
            dataset.count() if self.settings.get("min_gain") else 1
        )
        return (
            fit_sparse(dataset, [regressor])[0]
            if _is_wide(dataset)
            else regressor.fit(dataset)
        )


class MultiBooster(Estimator):
    """Fit one independent booster per model concurrently. Each outputs a ``<model>_prediction`` column."""

    def __init__(self, members: Iterable[Booster]):
        super().__init__()
        self.members = [member.copy() for member in members]
        for member in self.members:
            member.prediction_col = f"{member.model}_prediction"

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        if _is_wide(dataset):
            row_count = dataset.count()
            return PipelineModel(
                fit_sparse(
                    dataset, [member.regressor(row_count) for member in self.members]
                )
            )
        return PipelineModel(
            run_concurrently(
                dataset.sparkSession,
                (partial(member.fit, dataset) for member in self.members),
            )
        )


class Ensemble(MultiBooster):
    """Unweighted average of one booster per model, fitted concurrently. Also outputs each ``<model>_prediction``."""

    def __init__(
        self, params_by_model: Mapping[str, Mapping[str, Any]], seed: int = SEED
    ):
        super().__init__(
            Booster(model, params, seed) for model, params in params_by_model.items()
        )
        for member in self.members:
            member.warn_of_unused()

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        models = super()._fit(dataset).stages
        sum_expr = " + ".join(member.prediction_col for member in self.members)
        mean_stage = SQLTransformer(
            statement=f"SELECT *, ({sum_expr}) / {len(models)} AS prediction FROM __THIS__"
        )
        return PipelineModel([*models, mean_stage])


class Ridge(Estimator):
    """Ridge regression, minimizing mean squared error plus ``penalty`` times the sum of squared weights."""

    def __init__(self, penalty: float = 0.01):
        super().__init__()
        self.penalty = penalty

    def _fit(self, dataset: DataFrame) -> LinearRegressionModel:
        # Spark divides the penalty by the label's standard deviation.
        label_stddev = dataset.selectExpr("stddev_pop(label)").first()[0]
        return LinearRegression(
            regParam=self.penalty * label_stddev, standardization=False, solver="normal"
        ).fit(dataset)
