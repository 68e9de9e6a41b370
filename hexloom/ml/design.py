"""The sparse design matrix: the model input as plain columns, for learners outside Spark ML."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions.sql import array_of, ident
from hexloom.ml.categories import Vocabulary, category_key
from hexloom.ml.statistics import Scaler
from hexloom.operators.features import FeatureColumns
from hexloom.presets import LABEL
from hexloom.runtime import run_concurrently
from hexloom.sources import files
from hexloom.sources.formats import write_parquet

_INDICATORS = "feature string, category string, hot_index int"


@dataclass(frozen=True)
class DesignEncoder:
    """Encodes feature rows as model inputs: scaled numeric features, their missing flags, then one-hot blocks."""

    scaler: Scaler
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, rows: DataFrame) -> DesignEncoder:
        return cls(
            *run_concurrently(
                rows.sparkSession,
                [lambda: Scaler.fit(rows), lambda: Vocabulary.fit(rows)],
            )
        )

    def save(self, path: str) -> None:
        indicators = self.vocabulary.indicators
        write_parquet(indicators, f"{path}/indicators")
        statistics = {"moments": self.scaler.moments, "widths": self.vocabulary.widths}
        files.write_json(indicators.sparkSession, f"{path}/statistics.json", statistics)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DesignEncoder:
        indicators = spark.read.schema(_INDICATORS).parquet(f"{path}/indicators")
        statistics = files.read_json(spark, f"{path}/statistics.json", default={})
        return cls(
            Scaler(statistics["moments"]), Vocabulary(indicators, statistics["widths"])
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Encode rows as ``scaled`` (the leading values, 0 if missing) and ``ones`` (the later positions set to 1)."""
        numeric = FeatureColumns.of(rows).numeric
        widths = self.vocabulary.widths
        scaled = rows.selectExpr(
            "hex_id",
            "train",
            f"IF(train, {LABEL}, NULL) AS _label",
            f"CAST({array_of(map(self.scaler.scaled, numeric))} AS ARRAY<DOUBLE>) AS _scores",
            *map(ident, widths),
        )
        join_keys = {f"_hot_{n}": category_key(name) for n, name in enumerate(widths)}
        *offsets, width = accumulate(widths.values(), initial=2 * len(numeric))
        one_hot_indices = array_of(
            f"{index} + {offset}" for index, offset in zip(join_keys, offsets)
        )
        missing_indices = f"transform(_scores, (score, n) -> IF(score IS NULL, n + {len(numeric)}, NULL))"
        return (
            self.vocabulary.lookup()
            .add_to(scaled, **join_keys)
            .selectExpr(
                "hex_id",
                "train",
                "_label AS label",
                "transform(_scores, score -> coalesce(score, 0D)) AS scaled",
                f"array_compact(concat({missing_indices}, {one_hot_indices})) AS ones",
                f"{width} AS width",
            )
        )
