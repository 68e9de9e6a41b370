"""Preprocessing as Spark ML stages, so that fitted models support standard persistence and streaming."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.sql import finite_or_null
from hexloom.ml.categories import SMOOTHING, TargetEncoder, Vocabulary, category_key
from hexloom.ml.folds import FOLDS, NO_FOLD
from hexloom.ml.lookup_stage import LookupStage
from hexloom.ml.statistics import Scaler
from hexloom.operators.features import FeatureColumns
from hexloom.runtime import run_concurrently, pin

FEATURES_COL = "features"
TEXT_ENCODINGS = ("one_hot", "category_means")

_INNER_FOLD_SQL = f"int(pmod(xxhash64(hex_id), {FOLDS}))"
_LOW_CARDINALITY_THRESHOLD = 256


class PreprocessingStages(NamedTuple):
    """Stages that add ``features``: ``fitting`` for training rows and ``scoring`` for all other rows.

    If several folds were fitted, ``looked_up`` may hold the rows with the lookup stages' columns already joined.
    """

    fitting: list[Transformer]
    scoring: list[Transformer]
    looked_up: DataFrame | None = None


@dataclass(frozen=True)
class Preprocessing:
    """Scales and mean-imputes numeric features, and optionally flags missing values and encodes text features.

    ``one_hot`` adds an indicator per training category, as in the design matrix. The boosters keep such rows sparse.
    For a regressor whose cost grows with rows times categories, use ``category_means``, which target-encodes each
    feature as one value. Training rows are encoded from out-of-fold labels only. None excludes text features.
    """

    missing_flags: bool = True
    text_encoding: str | None = "one_hot"
    smoothing: float = SMOOTHING

    def __post_init__(self):
        if self.text_encoding not in (*TEXT_ENCODINGS, None):
            raise ValueError(
                f"text_encoding must be one of {', '.join(TEXT_ENCODINGS)}, got {self.text_encoding}"
            )

    def fit_per_fold(
        self, rows: DataFrame, held_out: Sequence[int]
    ) -> dict[int, PreprocessingStages]:
        """Fit the preprocessing stages for each held-out fold on the remaining rows."""
        spark = rows.sparkSession
        encoding = self.text_encoding if FeatureColumns.of(rows).text else None
        scalers, vocabularies = run_concurrently(
            spark,
            [
                lambda: Scaler.fit_per_fold(rows, held_out),
                lambda: (
                    Vocabulary.fit_per_fold(rows, held_out)
                    if encoding == "one_hot"
                    else {}
                ),
            ],
        )

        def fit_excluding_fold(fold: int) -> PreprocessingStages:
            numeric_exprs = self._numbers(
                FeatureColumns.of(rows), scalers[fold].rounded()
            )
            if encoding == "category_means":
                train_rows = rows.filter(f"fold != {fold}").withColumn(
                    "fold", F.expr(_INNER_FOLD_SQL)
                )
                encoder = TargetEncoder(train_rows, self.smoothing)
                return PreprocessingStages(
                    *(
                        _build_target_encoding_stages(
                            rows, numeric_exprs, encoder, fold_sql
                        )
                        for fold_sql in (_INNER_FOLD_SQL, str(NO_FOLD))
                    )
                )
            stages = (
                _build_one_hot_stages(rows, numeric_exprs, vocabularies[fold])
                if encoding
                else _build_assembler_stages(numeric_exprs)
            )
            return PreprocessingStages(stages, stages)

        fit_tasks = (partial(fit_excluding_fold, fold) for fold in held_out)
        joined, *fitted = run_concurrently(
            spark,
            [partial(_join_fold_category_indices, rows, vocabularies), *fit_tasks],
        )
        return {
            fold: stages._replace(looked_up=joined.get(fold))
            for fold, stages in zip(held_out, fitted)
        }

    def _numbers(self, columns: FeatureColumns, scaler: Scaler) -> dict[str, str]:
        """Return SQL by column name. Assembler input names end in their feature's index in ``FeatureColumns.names``."""
        numeric = list(enumerate(columns.numeric))
        inputs = {
            f"_scaled_{n}": f"coalesce({scaler.scaled(name)}, 0D)"
            for n, name in numeric
            if scaler.varies(name)
        }
        if self.missing_flags:
            inputs |= {
                f"_missing_{n}": f"double({finite_or_null(name)} IS NULL)"
                for n, name in numeric
            }
        return inputs or {"_constant_0": "0D"}


def get_slot_feature_indices(model: PipelineModel) -> list[int]:
    """Map each slot of a fitted model's ``features`` vector to its feature's index in ``FeatureColumns.names``."""
    widths = {}
    for stage in model.stages:
        if isinstance(stage, OneHotEncoderModel):
            widths = {
                name: size - 1
                for name, size in zip(stage.getOutputCols(), stage.categorySizes)
            }
    inputs = next(
        stage for stage in model.stages if isinstance(stage, VectorAssembler)
    ).getInputCols()
    return [
        int(name.rpartition("_")[2])
        for name in inputs
        for _ in range(widths.get(name, 1))
    ]


def _text_features_by_index(rows: DataFrame) -> dict[int, str]:
    columns = FeatureColumns.of(rows)
    return dict(enumerate(columns.text, len(columns.numeric)))


def _lookup_output_columns(rows: DataFrame) -> dict[str, str]:
    return {f"_found_{n}": name for n, name in _text_features_by_index(rows).items()}


def _join_fold_category_indices(
    rows: DataFrame, vocabularies: Mapping[int, Vocabulary]
) -> dict[int, DataFrame]:
    """Add every fold's category indices with one set of joins. Skipped for a single fold, which wouldn't benefit."""
    if len(vocabularies) < 2:
        return {}
    columns = _lookup_output_columns(rows)
    combined = Vocabulary.combined(list(vocabularies.values()))
    joined = pin(
        PipelineModel(_build_index_lookup_stages(combined, columns)).transform(rows)
    )
    return {
        fold: joined.withColumns({c: F.expr(f"{c}[{n}]") for c in columns})
        for n, fold in enumerate(vocabularies)
    }


def _build_one_hot_stages(
    rows: DataFrame, numeric_exprs: Mapping[str, str], vocabulary: Vocabulary
) -> list[Transformer]:
    """Build the one-hot stages. Categories without an indicator map to an extra last index, which the encoder drops."""
    text_features = _text_features_by_index(rows)
    widths = vocabulary.widths
    lookups = _build_index_lookup_stages(vocabulary, _lookup_output_columns(rows))
    indices = {
        f"_index_{n}": f"coalesce(_found_{n}, {widths[name]})"
        for n, name in text_features.items()
    }
    encoder = OneHotEncoder(
        inputCols=list(indices), outputCols=[f"_hot_{n}" for n in text_features]
    )
    max_indices = rows.sparkSession.sql(
        f"SELECT {', '.join(f'{widths[name]} AS _index_{n}' for n, name in text_features.items())}"
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_exprs, *encoder.getOutputCols()], outputCol=FEATURES_COL
    )
    return [
        *lookups,
        _build_sql_transformer({**numeric_exprs, **indices}),
        encoder.fit(max_indices),
        assembler,
    ]


def _build_index_lookup_stages(
    vocabulary: Vocabulary, features: Mapping[str, str]
) -> list[LookupStage]:
    """Build the lookup stages. A large lookup shuffles once per feature, so low-cardinality features get their own."""
    low_cardinality = {
        column: name
        for column, name in features.items()
        if vocabulary.widths[name] <= _LOW_CARDINALITY_THRESHOLD
    }
    high_cardinality = {
        column: name
        for column, name in features.items()
        if column not in low_cardinality
    }
    lookups = [(full_lookup := vocabulary.lookup(), features)]
    if low_cardinality and high_cardinality and not full_lookup.is_small:
        lookups = [
            (vocabulary.only(group.values()).lookup(), group)
            for group in (high_cardinality, low_cardinality)
        ]
    return [
        LookupStage(
            lookup, {column: category_key(name) for column, name in group.items()}
        )
        for lookup, group in lookups
    ]


def _build_target_encoding_stages(
    rows: DataFrame,
    numeric_exprs: Mapping[str, str],
    encoder: TargetEncoder,
    fold_sql: str,
) -> list[Transformer]:
    text_features = _text_features_by_index(rows)
    lookup = LookupStage(
        encoder.lookup,
        {
            f"_found_{n}": category_key(name, fold_sql)
            for n, name in text_features.items()
        },
    )
    encoded_exprs = {
        f"_mean_{n}": f"coalesce(_found_{n}.mean, {encoder.prior(fold_sql)}, 0D)"
        for n in text_features
    }
    return [lookup, *_build_assembler_stages({**numeric_exprs, **encoded_exprs})]


def _build_assembler_stages(inputs: Mapping[str, str]) -> list[Transformer]:
    return [
        _build_sql_transformer(inputs),
        VectorAssembler(inputCols=list(inputs), outputCol=FEATURES_COL),
    ]


def _build_sql_transformer(columns: Mapping[str, str]) -> SQLTransformer:
    select_list = ", ".join(f"{sql} AS {name}" for name, sql in columns.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
