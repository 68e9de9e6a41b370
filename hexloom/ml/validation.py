"""Cross-validation for any Spark ML regressor, with preprocessing refitted within each fold."""

from __future__ import annotations

import math
import time
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from statistics import fmean

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame

from hexloom.errors import InputError
from hexloom.functions.sql import literal, literal_rows, named_columns
from hexloom.ml.blocks import enable_block_cache
from hexloom.ml.folds import FOLDS, NO_FOLD
from hexloom.ml.lookup_stage import LookupStage
from hexloom.ml.preprocessing import FEATURES_COL, Preprocessing
from hexloom.presets import LABEL
from hexloom.runtime import run_concurrently, pin

# A metric is a SQL aggregate of ``label`` and ``prediction``, or a Spark ML evaluator. Higher is better.
Metric = str | Evaluator

NEG_RMSE = "-sqrt(avg(pow(prediction - label, 2)))"
NEG_MAE = "-avg(abs(prediction - label))"

REPORT_SCHEMA = (
    "fold int, fit_rows bigint, held_out_rows bigint, "
    "score double, baseline_score double, fit_time_s double, score_time_s double"
)

# Boosting runs one job per tree level, so the overhead of smaller tasks outweighs the extra parallelism.
_ROWS_PER_TASK = 4_000


@dataclass(frozen=True)
class FoldFit:
    """A preprocessing and regression pipeline fitted with one fold held out."""

    fold: int
    model: PipelineModel
    fit_time_s: float


class FoldedData:
    """Labelled feature rows with a ``fold`` column, encoded once per held-out fold and reused across fits.

    ``held_out`` defaults to every non-empty fold with a non-empty training set. ``refit`` adds a fit on all rows.
    Each running fit caches its input, so lower ``parallel_folds`` if the executors can't hold that many copies.
    """

    def __init__(
        self,
        rows: DataFrame,
        preprocessing: Preprocessing | None = None,
        held_out: Iterable[int] | None = None,
        refit: bool = False,
        parallel_folds: int = FOLDS + 1,
    ):
        self.spark = rows.sparkSession
        self.parallel_folds = parallel_folds
        self.rows = pin(rows)
        fold_totals = (
            self.rows.groupBy("fold")
            .agg(*named_columns(rows="count(*)", labels=f"sum({LABEL})"))
            .collect()
        )
        self._sizes = {row.fold: row.rows for row in fold_totals}
        self._label_sums = {row.fold: row.labels for row in fold_totals}
        self.folds = [
            fold
            for fold in sorted(self._sizes if held_out is None else held_out)
            if self.fit_rows(fold)
        ]
        if refit and not self._sizes:
            raise InputError("there are no labelled cells to fit on")
        fold_ids = [*self.folds, *([NO_FOLD] if refit else [])]
        self._stages = (
            (preprocessing or Preprocessing()).fit_per_fold(self.rows, fold_ids)
            if fold_ids
            else {}
        )
        self._encoded = dict(
            zip(
                fold_ids,
                run_concurrently(
                    self.spark, (partial(self._encode, fold) for fold in fold_ids)
                ),
            )
        )

    def require_folds(self) -> FoldedData:
        if not self.folds:
            raise InputError(
                "at least two labelled cells are needed, one to fit on and one to hold out"
            )
        return self

    def fit_rows(self, fold: int) -> int:
        return sum(
            size for other_fold, size in self._sizes.items() if other_fold != fold
        )

    def held_out_rows(self, fold: int) -> int:
        return self._sizes.get(fold, 0)

    def mean_fit_label(self, fold: int) -> float:
        """Return the mean training label, which is the baseline prediction for this fold."""
        return sum(
            total
            for other_fold, total in self._label_sums.items()
            if other_fold != fold
        ) / self.fit_rows(fold)

    def fit(self, regressor: Estimator) -> dict[int, FoldFit]:
        """Fit one model per fold concurrently. The regressor receives ``features`` and ``label`` columns."""

        def fit_fold(fold: int) -> FoldFit:
            start_time = time.monotonic()
            model = regressor.copy().fit(self._encoded[fold])
            stages = model.stages if isinstance(model, PipelineModel) else [model]
            return FoldFit(
                fold,
                PipelineModel([*self._stages[fold].scoring, *stages]),
                time.monotonic() - start_time,
            )

        fits = run_concurrently(
            self.spark,
            (partial(fit_fold, fold) for fold in self._encoded),
            self.parallel_folds,
        )
        return {fit.fold: fit for fit in fits}

    def held_out(self, fold: int) -> DataFrame:
        return self.rows.filter(f"fold = {fold}")

    def scoring_inputs(self, fold: int, held_out: bool) -> DataFrame:
        """Return ``features`` and ``label`` for a fold's held-out or training rows, encoded by its scoring stages."""
        stages = self._stages[fold]
        if not held_out and stages.scoring is stages.fitting:
            return self._encoded[fold]
        return self._transform(stages.scoring, fold, held_out).selectExpr(
            FEATURES_COL, f"{LABEL} AS label"
        )

    def predict(self, fit: FoldFit) -> DataFrame:
        """Return the held-out rows with their ``label`` and ``prediction``."""
        return self._transform(
            fit.model.stages, fit.fold, held_out=True
        ).withColumnRenamed(LABEL, "label")

    def score(self, fit: FoldFit, metrics: Mapping[str, Metric]) -> dict[str, float]:
        return _evaluate_metrics(
            self.predict(fit).select("label", "prediction"), metrics
        )

    def fold_scores(
        self, regressor: Estimator, metrics: Mapping[str, Metric]
    ) -> dict[int, dict[str, float]]:
        """Fit one model per fold and score it on the held-out rows."""
        fits = self.fit(regressor)
        scores = run_concurrently(
            self.spark,
            (partial(self.score, fits[fold], metrics) for fold in self.folds),
        )
        return dict(zip(self.folds, scores))

    def mean_scores(
        self, regressor: Estimator, output_cols: Sequence[str], metric: Metric
    ) -> list[float]:
        """Return each prediction column's mean score across folds, encoding the held-out rows only once."""

        def score_outputs(fit: FoldFit) -> list[float]:
            all_predictions = pin(self.predict(fit).select("label", *output_cols))
            per_output = (
                all_predictions.selectExpr("label", f"{name} AS prediction")
                for name in output_cols
            )
            return [
                _evaluate_metrics(predictions, {"score": metric})["score"]
                for predictions in per_output
            ]

        fits = self.fit(regressor)
        scores_by_fold = run_concurrently(
            self.spark, (partial(score_outputs, fits[fold]) for fold in self.folds)
        )
        return list(map(fmean, zip(*scores_by_fold)))

    def _transform(
        self, stages: list[Transformer], fold: int, held_out: bool
    ) -> DataFrame:
        """Apply stages to a fold's held-out or training rows, reusing the lookup joins shared across folds."""
        df = self.rows
        fold_stages = self._stages.get(fold)
        if (
            fold_stages
            and fold_stages.looked_up is not None
            and stages[: len(fold_stages.scoring)] == fold_stages.scoring
        ):
            df = fold_stages.looked_up
            stages = stages[
                sum(isinstance(stage, LookupStage) for stage in fold_stages.scoring) :
            ]
        return PipelineModel(stages).transform(
            df.filter(f"fold {'=' if held_out else '!='} {fold}")
        )

    def _encode(self, fold: int) -> DataFrame:
        """Encode a fold's training rows and partition them deterministically.

        Trees sample per partition. Partitioning depends only on the data, so seeded samples match across sessions.
        The vector metadata lists every category, so it is stripped during the shuffle to avoid sending it to each task.
        """
        encoded = self._transform(self._stages[fold].fitting, fold, held_out=False)
        num_partitions = math.ceil(self.fit_rows(fold) / _ROWS_PER_TASK)
        inputs = encoded.selectExpr("hex_id", FEATURES_COL, f"{LABEL} AS label")
        partitioned = (
            inputs.withMetadata(FEATURES_COL, {})
            .repartition(num_partitions, "hex_id")
            .sortWithinPartitions("hex_id")
        )
        return enable_block_cache(
            pin(partitioned.drop("hex_id")).withMetadata(
                FEATURES_COL, inputs.schema[FEATURES_COL].metadata
            )
        )


def _evaluate_metrics(
    predictions: DataFrame, metrics: Mapping[str, Metric]
) -> dict[str, float]:
    scores = {
        name: metric.evaluate(predictions) * (1 if metric.isLargerBetter() else -1)
        for name, metric in metrics.items()
        if isinstance(metric, Evaluator)
    }
    if aggregates := {
        name: metric for name, metric in metrics.items() if name not in scores
    }:
        scores |= predictions.agg(*named_columns(**aggregates)).first().asDict()
    return {name: scores[name] for name in metrics}


def fit_model(
    labelled: DataFrame,
    regressor: Estimator,
    preprocessing: Preprocessing | None = None,
) -> PipelineModel:
    """Fit preprocessing and a regressor on all labelled feature rows."""
    data = FoldedData(
        labelled.selectExpr("*", "0 AS fold"), preprocessing, held_out=(), refit=True
    )
    return data.fit(regressor)[NO_FOLD].model


def cross_validate(
    data: FoldedData, regressor: Estimator, metrics: Mapping[str, Metric]
) -> DataFrame:
    """Cross-validate a regressor, returning one row per fold with its size and one column per metric."""
    scores = data.fold_scores(regressor, metrics)
    rows = [
        (fold, data.held_out_rows(fold), *metric_scores.values())
        for fold, metric_scores in scores.items()
    ]
    schema = ", ".join(
        ["fold int", "held_out_rows bigint", *(f"{name} double" for name in metrics)]
    )
    return literal_rows(data.spark, rows, schema)


def predict_out_of_fold(
    data: FoldedData,
    fits: Mapping[int, FoldFit],
    output_cols: Sequence[str] = ("prediction",),
) -> DataFrame:
    """Return the out-of-fold predictions in ``output_cols`` for every row.

    Each fold runs as a separate job, since a single job would send every fold's model to every task.
    """
    empty = data.rows.limit(0).selectExpr(
        "hex_id",
        "fold",
        f"{LABEL} AS label",
        *(f"0D AS {name}" for name in output_cols),
    )

    def predict(fold: int) -> DataFrame:
        return pin(data.predict(fits[fold]).select(*empty.columns))

    return reduce(
        DataFrame.union,
        run_concurrently(data.spark, (partial(predict, fold) for fold in data.folds)),
        empty,
    )


def build_validation_report(data: FoldedData, fits: Mapping[int, FoldFit]) -> DataFrame:
    """Report row counts, negative RMSE of the model and the mean baseline, and timings per fold.

    Fold -1 holds the mean scores and timings.
    """

    def evaluate_fold(fold: int) -> tuple[float, ...]:
        start_time = time.monotonic()
        baseline_expr = NEG_RMSE.replace(
            "prediction", literal(data.mean_fit_label(fold))
        )
        scores = data.score(
            fits[fold], {"score": NEG_RMSE, "baseline_score": baseline_expr}
        )
        return (*scores.values(), fits[fold].fit_time_s, time.monotonic() - start_time)

    results = run_concurrently(
        data.spark, (partial(evaluate_fold, fold) for fold in data.folds)
    )
    rows = [
        (fold, data.fit_rows(fold), data.held_out_rows(fold), *row)
        for fold, row in zip(data.folds, results)
    ]
    if rows:
        rows.append((NO_FOLD, None, None, *map(fmean, zip(*results))))
    return literal_rows(data.spark, rows, REPORT_SCHEMA)
