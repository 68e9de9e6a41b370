"""Incremental updates of cell predictions from the ping stream."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame

from hexloom.errors import InputError
from hexloom.jobs.features import compute_features
from hexloom.jobs.training import predict_cells, save_model
from hexloom.ml.persistence import load_model
from hexloom.ml.preprocessing import Preprocessing
from hexloom.ml.validation import fit_model
from hexloom.runtime import pin
from hexloom.sources.stored import INITIAL_LOAD, SnapshotTable
from hexloom.sources.tables import Tables
from hexloom.streaming.pings import ProfileUpdater


class PredictionUpdater(ProfileUpdater):
    """Updates the stored profile, feature table and predictions from the ping stream. The model is never retrained.

    Each batch rescores only the cells whose mobility features changed. Predictions are committed before features,
    so a batch retried after a failure detects the same changed cells and leaves no stale predictions.
    """

    @cached_property
    def features(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.output_path}/features", self.store.profile.part_by
        )

    @cached_property
    def predictions(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, f"{self.output_path}/predictions", self.store.profile.part_by
        )

    @cached_property
    def model(self) -> PipelineModel:
        return load_model(self.spark, f"{self.output_path}/model")

    def create(
        self,
        tables: Tables,
        pings: DataFrame,
        regressor: Estimator,
        preprocessing: Preprocessing | None = None,
    ) -> None:
        """Initialise the profile, features, model and predictions from ``pings``, unless they already exist."""
        if self.predictions.deliveries():
            return

        def build_initial_profile() -> DataFrame:
            self.store.apply(INITIAL_LOAD, pings)
            return self.store.profile.read()

        self.features.replace(
            INITIAL_LOAD,
            compute_features(
                tables, None, self.resolution, self.grid, build_initial_profile
            ),
        )
        fitted_model = fit_model(
            self.features.read().filter("train"), regressor, preprocessing
        )
        save_model(self.spark, fitted_model, f"{self.output_path}/model")
        self.predictions.replace(INITIAL_LOAD, self._predict(self.features.read()))

    def apply(self, delivery_id: str, pings: DataFrame) -> None:
        if not self.predictions.deliveries():
            raise InputError(
                f"no model and first predictions have been stored in {self.output_path}"
            )
        self.store.apply(delivery_id, pings)
        if delivery_id in self.features.deliveries():
            return
        partitions = self.store.ledger.parts(delivery_id)
        mobility_expr = "struct(devices_count, duration_s)"
        current_df = self.store.profile.read(parts=partitions).selectExpr(
            "hex_id", f"{mobility_expr} AS _now"
        )
        stale_df = (
            self.features.read(parts=partitions)
            .join(current_df, "hex_id")
            .filter(f"{mobility_expr} != _now")
        )
        updated_df = stale_df.withColumns(
            {name: stale_df["_now"][name] for name in ("devices_count", "duration_s")}
        )
        updated_df = pin(updated_df.drop("_now"))
        self.predictions.upsert(delivery_id, self._predict(updated_df), "hex_id")
        self.features.upsert(delivery_id, updated_df, "hex_id")

    def read(self, as_of: str | None = None) -> DataFrame:
        """Return each unlabelled cell's mobility features and prediction as of delivery ``as_of`` (default: latest)."""
        mobility_df = (
            self.features.read(as_of)
            .filter("NOT train")
            .select("hex_id", "devices_count", "duration_s")
        )
        return mobility_df.join(self.predictions.read(as_of), "hex_id")

    def _predict(self, features: DataFrame) -> DataFrame:
        return predict_cells(self.model, features.filter("NOT train"))
