"""Queries that replay a stored table through a streaming job and return the job's output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.jobs.training import predict_cells
from hexloom.operators.anchors import find_anchors
from hexloom.plans.models import fit_and_save_ensemble, tuned_ensemble
from hexloom.presets import LABEL, RESOLUTION
from hexloom.runtime import run_concurrently, new_workspace, pin
from hexloom.sources.stored import INITIAL_LOAD
from hexloom.sources.tables import Tables
from hexloom.streaming.addresses import AddressEnricher
from hexloom.streaming.pings import HourlyCounter, PingIndexer, ProfileUpdater
from hexloom.streaming.predictions import PredictionUpdater
from hexloom.streaming.scoring import CellScorer
from hexloom.streaming.trials import BestTrialTracker

_DELIVERY_DAY_SQL = "unix_date(delivered_on)"


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    workspace_dir = new_workspace(spark, "stream")
    return f"{workspace_dir}/landing", f"{workspace_dir}/output"


def stream_index_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index pings as they arrive, deduplicating redelivered records."""
    return PingIndexer(spark, *_new_stream_paths(spark)).replay(
        Tables(spark, data_dir)["pings"], _DELIVERY_DAY_SQL
    )


def stream_hourly_cell_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings and devices per cell and hour from the ping stream, excluding pings that arrive too late."""
    return HourlyCounter(spark, *_new_stream_paths(spark)).replay(
        Tables(spark, data_dir)["pings"], _DELIVERY_DAY_SQL
    )


def stream_mobility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the mobility profile from the ping stream, handling visits that span micro-batches."""
    return ProfileUpdater(spark, *_new_stream_paths(spark)).replay(
        Tables(spark, data_dir)["pings"], _DELIVERY_DAY_SQL
    )


def stream_address_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each cell's latest place names and closest city from the stream of raw address records."""
    records, codes, gazetteer = Tables(spark, data_dir).open(
        "address_csv", "province_codes", "gazetteer"
    )
    return AddressEnricher(
        spark, *_new_stream_paths(spark), codes, find_anchors(gazetteer)
    ).replay(records, "line_no")


def stream_best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the best trial of each study from the stream of trial log records."""
    trial_log = Tables(spark, data_dir)["tuning_trials"]
    return BestTrialTracker(spark, *_new_stream_paths(spark)).replay(
        trial_log, "unix_seconds(logged_at)"
    )


def stream_cell_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of unlabelled cells with the saved ensemble and join its batch predictions for comparison."""
    test_df, model_path = fit_and_save_ensemble(Tables(spark, data_dir))
    scorer = CellScorer(spark, *_new_stream_paths(spark), model_path, test_df.schema)
    batch_predictions = predict_cells(scorer.model, test_df).withColumnRenamed(
        LABEL, "batch_cost"
    )
    streamed_df, batch_df = run_concurrently(
        spark,
        [
            lambda: scorer.replay(test_df, "hash(hex_id)"),
            lambda: pin(batch_predictions),
        ],
    )
    return streamed_df.join(batch_df, "hex_id", "left")


def stream_prediction_refresh(
    spark: SparkSession,
    data_dir: str,
    stream_from: date = date(2023, 3, 27),
    resolution: int = RESOLUTION,
    grid: str = "h3",
    cell_prefix: str = "h3_",
) -> DataFrame:
    """Fit on pings delivered before ``stream_from``, stream the rest, and compare initial and final predictions."""
    tables = Tables(spark, data_dir).with_cell_prefix(cell_prefix)
    is_initial_load = F.col("delivered_on") < stream_from
    updater = PredictionUpdater(spark, *_new_stream_paths(spark), resolution, grid)
    updater.create(
        tables, tables["pings"].filter(is_initial_load), tuned_ensemble(tables)
    )
    final_df = updater.replay(
        tables["pings"].filter(~is_initial_load), _DELIVERY_DAY_SQL
    )
    initial_df = updater.read(as_of=INITIAL_LOAD)
    mobility_sql = "struct(devices_count, duration_s)"
    initial_df = initial_df.selectExpr(
        "hex_id", f"{mobility_sql} AS first", f"{LABEL} AS first_cost"
    )
    return final_df.join(initial_df, "hex_id").selectExpr(
        "hex_id",
        "devices_count",
        "duration_s",
        f"{mobility_sql} != first AS changed",
        "first_cost",
        LABEL,
    )
