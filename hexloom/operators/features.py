"""Build the wide feature table (one row per cell) and reshape it for models and reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from hexloom.functions.sql import array_of, finite_or_null, ident, literal
from hexloom.functions.text import plain_number
from hexloom.operators.joins import attach
from hexloom.presets import LABEL

# Identifier, label and split columns, which are never used as model features.
NON_FEATURE_COLUMNS = ("hex_id", LABEL, "train", "row_no", "fold")


def union_train_test_cells(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Union both cell tables with a ``train`` flag. Missing or non-numeric labels in ``unlabelled`` become null."""
    label_dtype = dict(unlabelled.dtypes).get(LABEL)
    label = (
        plain_number(F.col(LABEL))
        if label_dtype == "string"
        else F.expr(f"double({LABEL if label_dtype else 'NULL'})")
    )
    return labelled.selectExpr("hex_id", LABEL, "true AS train").union(
        unlabelled.select("hex_id", label, F.lit(False))
    )


def assemble_features(
    cells: DataFrame,
    places: DataFrame,
    profile: DataFrame,
    distances: DataFrame,
    quality: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Left join three tables unique on ``hex_id``, then two unique on ``city`` using ``closest_city`` as the join key.

    Unmatched rows get nulls. The first three joins reuse the same partitioning of the cells.
    """
    for cell_features in (places.drop("match_kind"), profile, distances):
        cells = attach(cells, cell_features, ["hex_id"])
    for city_features in (quality, prices):
        cells = attach(cells, city_features, ["closest_city"], right_on=["city"])
    return cells


@dataclass(frozen=True)
class FeatureColumns:
    """Feature column names, grouped by type and sorted. All non-numeric columns are treated as text."""

    numeric: tuple[str, ...]
    text: tuple[str, ...]

    @classmethod
    def of(cls, features: DataFrame) -> FeatureColumns:
        names = sorted(set(features.columns) - set(NON_FEATURE_COLUMNS))
        numeric = tuple(
            name
            for name in names
            if isinstance(features.schema[name].dataType, NumericType)
        )
        return cls(numeric, tuple(name for name in names if name not in numeric))

    @property
    def names(self) -> tuple[str, ...]:
        return self.numeric + self.text


def unpivot_numeric_features(
    features: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell and numeric ``feature``, with its ``value``. Non-finite values become null."""
    value_exprs = {
        name: finite_or_null(name) for name in FeatureColumns.of(features).numeric
    }
    return _unpivot(features, keep, value_exprs, "value: DOUBLE")


def unpivot_text_features(features: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per cell and text ``feature``, with its ``category``."""
    value_exprs = {
        name: f"string({ident(name)})" for name in FeatureColumns.of(features).text
    }
    return _unpivot(features, keep, value_exprs, "category: STRING")


def _unpivot(
    features: DataFrame,
    keep: Sequence[str],
    value_exprs: dict[str, str],
    field_ddl: str,
) -> DataFrame:
    pairs_sql = array_of(
        f"struct({literal(name)}, {sql})" for name, sql in value_exprs.items()
    )
    return features.selectExpr(
        *keep,
        f"inline(CAST({pairs_sql} AS ARRAY<STRUCT<feature: STRING, {field_ddl}>>))",
    )
