"""Queries that build, validate, profile and encode the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexloom.jobs.addresses import save_city_distances
from hexloom.jobs.features import FeatureStore, compute_features, save_feature_table
from hexloom.ml.categories import SMOOTHING, TargetEncoder, Vocabulary
from hexloom.ml.design import DesignEncoder
from hexloom.ml.folds import NO_FOLD, contiguous_folds
from hexloom.ml.statistics import Scaler, build_preprocessing_report
from hexloom.operators.census import PLACE_KEY
from hexloom.operators.diagnostics import (
    compute_label_correlations,
    compute_train_test_shift,
)
from hexloom.operators.features import FeatureColumns
from hexloom.operators.joins import with_upsert_outcome
from hexloom.operators.mobility import mobility_profile
from hexloom.operators.pings import materialise_cell_pings
from hexloom.operators.validation import build_input_report
from hexloom.presets import LABEL
from hexloom.runtime import run_concurrently, new_workspace, pin
from hexloom.sources.formats import write_csv
from hexloom.sources.stored import INITIAL_LOAD
from hexloom.sources.tables import Tables

_CSV_INPUTS = (
    "train_cells",
    "test_cells",
    "addresses",
    "census",
    "prices",
    "quality_of_life",
)


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pin(compute_features(Tables(spark, data_dir)))


def input_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each input that a run would reject, drop or leave unmatched."""
    table_names = (
        "pings",
        "addresses",
        "province_codes",
        "census",
        "prices",
        "train_cells",
        "test_cells",
    )
    return build_input_report(*Tables(spark, data_dir).open(*table_names))


def feature_table_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Build and save the feature table (one wide row per cell) from CSV inputs and the saved profile and distances."""
    output_dir = new_workspace(spark, "feature-table")
    raw_tables = Tables(spark, data_dir)
    profile_path = f"{output_dir}/mobility_profile.csv"
    distances_path = f"{output_dir}/city_distances.csv"
    csv_tables, *_ = run_concurrently(
        spark,
        [
            lambda: raw_tables.export_csv(output_dir, *_CSV_INPUTS),
            lambda: write_csv(
                mobility_profile(materialise_cell_pings(raw_tables["pings"])),
                profile_path,
            ),
            lambda: save_city_distances(
                spark,
                raw_tables.path("addresses"),
                raw_tables.path("gazetteer"),
                distances_path,
            ),
        ],
    )
    return save_feature_table(
        csv_tables,
        profile_path,
        distances_path,
        f"{output_dir}/features.csv",
        f"{output_dir}/rejects",
        strict,
    )


def feature_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature table, refresh it after an address delivery, and flag the rows whose address changed."""
    tables = Tables(spark, data_dir)
    store = FeatureStore(tables, new_workspace(spark, "feature-store"))
    store.create()
    store.refresh("address_csv", tables["address_csv"])
    address_cols = [*PLACE_KEY, "neighbourhood", "lat", "lon"]
    outcomes = with_upsert_outcome(
        store.table.read(),
        store.table.read(as_of=INITIAL_LOAD),
        ["hex_id", "train"],
        address_cols,
    )
    return outcomes.selectExpr(
        "* EXCEPT (outcome)", "outcome != 'unchanged' AS changed"
    )


def feature_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's linear and rank correlation with the cost of living."""
    return compute_label_correlations(_build_features(spark, data_dir))


def train_test_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric feature's coverage and distribution between labelled and unlabelled cells."""
    return compute_train_test_shift(_build_features(spark, data_dir))


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale every numeric feature to a z-score, using statistics fitted on the labelled cells only."""
    features = _build_features(spark, data_dir)
    return (
        Scaler.fit(features.filter("train"))
        .transform(features)
        .drop(LABEL, *FeatureColumns.of(features).text)
    )


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode every categorical feature, using a vocabulary fitted on the labelled cells only."""
    features = _build_features(spark, data_dir)
    return Vocabulary.fit(features.filter("train")).encode(features)


def out_of_fold_category_means(
    spark: SparkSession, data_dir: str, smoothing: float = SMOOTHING
) -> DataFrame:
    """Target-encode every categorical feature: out-of-fold for labelled cells, and from all labels for the rest."""
    features = _build_features(spark, data_dir)
    labelled = pin(contiguous_folds(features.filter("train")).drop("row_no"))
    unlabelled = features.filter("NOT train").selectExpr("*", f"{NO_FOLD} AS fold")
    return TargetEncoder(labelled, smoothing).encode(labelled.union(unlabelled))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse feature vector per cell, using an encoder fitted on the labelled cells, saved and reloaded."""
    features = _build_features(spark, data_dir)
    encoder_path = new_workspace(spark, "encoder")
    DesignEncoder.fit(features.filter("train")).save(encoder_path)
    return DesignEncoder.load(spark, encoder_path).transform(features)


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled cells to five contiguous folds."""
    return contiguous_folds(Tables(spark, data_dir)["train_cells"]).select(
        "hex_id", "row_no", "fold"
    )


def fold_preprocessing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scaling and encoding statistics fitted with each fold held out, and that fold's unseen values."""
    return build_preprocessing_report(
        pin(contiguous_folds(_build_features(spark, data_dir).filter("train")))
    )
