"""Streaming summaries of the trial journal for running hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hexloom.operators.trials import study_summaries
from hexloom.sources.schemas import SCHEMAS
from hexloom.sources.stored import AppendTable, SnapshotTable
from hexloom.streaming.base import StreamJob, foreach_batch_writer


class BestTrialTracker(StreamJob):
    """Tracks each study's best trial and its counts of scored and open trials.

    Records may be duplicated or arrive out of order across batches, so all of them are stored, and the summary of
    each study in a batch is recomputed from its full history.
    """

    schema = SCHEMAS["tuning_trials"].ddl

    def __init__(self, spark: SparkSession, landing_path: str, output_path: str):
        super().__init__(spark, landing_path, output_path)
        self.records = AppendTable(spark, f"{output_path}/records")
        self.studies = SnapshotTable(spark, f"{output_path}/studies")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"studies": foreach_batch_writer(stream_df, self.apply)}

    def apply(self, delivery_id: str, records: DataFrame) -> None:
        self.records.append(delivery_id, records)
        affected_studies = self.records.read(delivery_id).select("study").distinct()
        summaries = study_summaries(
            self.records.read().join(affected_studies, "study", "left_semi")
        )
        self.studies.upsert(delivery_id, summaries.drop("all_trials"), "study")

    def read(self) -> DataFrame:
        return self.studies.read()
