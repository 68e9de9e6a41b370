"""Streaming inference on incoming feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from hexloom.jobs.training import predict_cells
from hexloom.ml.persistence import load_model
from hexloom.sources.schemas import SCHEMAS
from hexloom.streaming.base import StreamJob


class CellScorer(StreamJob):
    """Scores each incoming feature row with a saved model and appends the prediction.

    Scoring is stateless and needs no shuffle, and Spark's file sink commits each batch exactly once.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_path: str,
        output_path: str,
        model_path: str,
        schema: str | StructType = SCHEMAS["feature_table"].ddl,
    ):
        super().__init__(spark, landing_path, output_path)
        self.schema = schema
        self.model = load_model(spark, model_path)
        self.predictions_path = f"{output_path}/predictions"

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        writer = predict_cells(self.model, stream_df).writeStream
        return {
            "predictions": writer.format("parquet").option(
                "path", self.predictions_path
            )
        }

    def read(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["predictions"].ddl).parquet(
            self.predictions_path
        )
