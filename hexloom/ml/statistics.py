"""Preprocessing statistics for rows with a ``fold`` column, computed for all held-out folds in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hexloom.functions.sql import (
    array_of,
    finite_or_null,
    ident,
    literal,
    literal_rows,
    named_columns,
)
from hexloom.ml.folds import FOLDS, NO_FOLD
from hexloom.operators.features import (
    FeatureColumns,
    unpivot_numeric_features,
    unpivot_text_features,
)

# Features with a standard deviation below this are treated as constant.
MIN_STDDEV = 1e-9


def compute_fold_moments(df: DataFrame, held_out: Sequence[int]) -> DataFrame:
    """Compute the training count, mean and population standard deviation per held-out ``fold`` and numeric feature."""

    def build_moments_expr(fold: int) -> str:
        value = f"IF(fold != {fold}, value, NULL)"
        return (
            f"struct({fold} AS fold, count({value}) AS present_rows, "
            f"avg({value}) AS mean_value, stddev_pop({value}) AS deviation)"
        )

    moments = (
        unpivot_numeric_features(df, ["fold"])
        .groupBy("feature")
        .agg(*named_columns(fits=array_of(map(build_moments_expr, held_out))))
    )
    return moments.selectExpr("feature", "inline(fits)")


def compute_fold_category_stats(
    df: DataFrame, held_out: Sequence[int], total_of: str | None = None
) -> DataFrame:
    """Count ``fit_rows`` and ``held_out_rows`` per held-out ``fold``, text feature and category.

    If ``total_of`` is given, also sum that column over the training rows as ``fit_total``.
    """

    def build_stats_expr(fold: int) -> str:
        total_expr = (
            f", sum(IF(fold != {fold}, {total_of}, NULL)) AS fit_total"
            if total_of
            else ""
        )
        count_exprs = f"count_if(fold != {fold}) AS fit_rows, count_if(fold = {fold}) AS held_out_rows"
        return f"struct({fold} AS fold, {count_exprs}{total_expr})"

    by_category = unpivot_text_features(
        df, ["fold", total_of] if total_of else ["fold"]
    ).groupBy("feature", "category")
    stats = by_category.agg(
        *named_columns(fits=array_of(map(build_stats_expr, held_out)))
    )
    return stats.selectExpr("feature", "category", "inline(fits)")


def build_preprocessing_report(df: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Report training statistics and the number of held-out rows with an unseen category, per fold and feature."""
    columns = FeatureColumns.of(df)
    text_stats = (
        compute_fold_category_stats(df, range(num_folds))
        .groupBy("fold", "feature")
        .agg(
            *named_columns(
                present_rows="sum(IF(category IS NULL, 0, fit_rows))",
                categories="count_if(fit_rows > 0)",
                unseen_rows="sum(IF(fit_rows = 0, held_out_rows, 0))",
            )
        )
    )
    stats = compute_fold_moments(df, range(num_folds)).unionByName(
        text_stats, allowMissingColumns=True
    )
    fold_features = [
        (fold, name, name in columns.text)
        for fold in range(num_folds)
        for name in columns.names
    ]
    return (
        literal_rows(
            df.sparkSession, fold_features, "fold int, feature string, is_text boolean"
        )
        .join(stats, ["fold", "feature"], "left")
        .selectExpr(
            "fold",
            "feature",
            "coalesce(present_rows, 0) AS present_rows",
            "mean_value",
            f"IF(deviation < {literal(MIN_STDDEV)}, 0D, deviation) AS deviation",
            *(
                f"IF(is_text, coalesce({name}, 0), NULL) AS {name}"
                for name in ("categories", "unseen_rows")
            ),
        )
    )


@dataclass(frozen=True)
class Scaler:
    """Z-score scaler using the population standard deviation. ``moments`` omits features with no finite values."""

    moments: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame) -> Scaler:
        return cls.fit_per_fold(
            df.drop("fold").selectExpr("*", "0 AS fold"), [NO_FOLD]
        )[NO_FOLD]

    @classmethod
    def fit_per_fold(cls, df: DataFrame, held_out: Sequence[int]) -> dict[int, Scaler]:
        moments_by_fold: dict[int, dict] = {fold: {} for fold in held_out}
        for row in (
            compute_fold_moments(df, held_out).filter("present_rows > 0").collect()
        ):
            moments_by_fold[row.fold][row.feature] = (row.mean_value, row.deviation)
        return {fold: cls(moments) for fold, moments in moments_by_fold.items()}

    def rounded(self) -> Scaler:
        """Return a copy rounded to 10 significant digits, since summation-order noise could flip a tree split."""
        return Scaler(
            {
                name: [float(f"{value:.10g}") for value in stats]
                for name, stats in self.moments.items()
            }
        )

    def varies(self, name: str) -> bool:
        return name in self.moments and self.moments[name][1] >= MIN_STDDEV

    def scaled(self, name: str) -> str:
        """Return the SQL for a feature's z-score. Non-finite values become null; constant features are only centred."""
        if name not in self.moments:
            return "double(NULL)"
        mean, stddev = self.moments[name]
        centred = f"({finite_or_null(name)} - ({literal(mean)}))"
        if self.varies(name):
            return f"{centred} / {literal(stddev)}"
        return f"IF(abs({centred}) < {literal(MIN_STDDEV)}, 0D, {centred})"

    def transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = {
            name: self.scaled(name) for name in FeatureColumns.of(df).numeric
        }
        return df.selectExpr(
            *(
                f"{scaled_exprs.get(name, ident(name))} AS {ident(name)}"
                for name in df.columns
            )
        )
