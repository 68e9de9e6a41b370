"""Baseline scores for model comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.sql import named_columns
from hexloom.ml.folds import FOLDS, NO_FOLD
from hexloom.ml.validation import NEG_MAE, NEG_RMSE
from hexloom.presets import LABEL
from hexloom.runtime import pin


def mean_predictor_scores(rows: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Cross-validate the mean label (``global_mean``) and the mean label per ``closest_city`` (``city_mean``).

    A cell whose city is null, or has no label in the other folds, falls back to the global mean. Fold -1 holds the
    unweighted means of the fold scores.
    """
    rows = pin(rows.selectExpr("fold", "closest_city", f"{LABEL} AS label"))
    sums = rows.groupBy("fold", "closest_city").agg(
        *named_columns(total="sum(label)", labels="count(*)")
    )
    out_of_fold = sums.selectExpr(
        "* EXCEPT (fold)",
        f"explode(array_remove(sequence(0, {num_folds - 1}), fold)) AS fold",
    )
    means = out_of_fold.groupingSets(
        [("fold", "closest_city"), ("fold",)], "fold", "closest_city"
    ).agg(
        *named_columns(
            is_global="grouping(closest_city) = 1", mean="sum(total) / sum(labels)"
        )
    )
    # Small enough to broadcast: only a few rows per fold and anchor city.
    means = F.broadcast(pin(means))
    predictions = (
        rows.join(
            means.filter("is_global").selectExpr("fold", "mean AS overall"), "fold"
        )
        .join(means.filter("NOT is_global"), ["fold", "closest_city"], "left")
        .selectExpr(
            "fold",
            "label",
            "stack(2, 'global_mean', overall, 'city_mean', coalesce(mean, overall)) AS (predictor, prediction)",
        )
    )
    scores = predictions.groupBy("predictor", "fold").agg(
        *named_columns(rows="count(*)", rmse=NEG_RMSE, mae=NEG_MAE)
    )
    return (
        scores.selectExpr("* EXCEPT (fold)", f"explode(array(fold, {NO_FOLD})) AS fold")
        .groupBy("predictor", "fold")
        .agg(
            *named_columns(
                held_out_rows="sum(rows)", neg_rmse="avg(rmse)", neg_mae="avg(mae)"
            )
        )
    )
