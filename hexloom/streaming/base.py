"""Base class for streaming jobs: a file source, an output and checkpoint directory, and historical replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from hexloom.functions.sql import array_of, literal


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``landing_path``.

    All tables and checkpoints are stored under ``output_path``. A job restarted with the same paths resumes from its
    checkpoint. Writes are idempotent: a retried batch keeps its delivery ID, and tables commit each ID only once.
    """

    schema: str | StructType

    def __init__(self, spark: SparkSession, landing_path: str, output_path: str):
        self.spark = spark
        self.landing_path = landing_path
        self.output_path = output_path

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output committed so far."""

    def start(
        self, interval: str | None = "1 minute", files_per_batch: int | None = None
    ) -> list[StreamingQuery]:
        """Start polling for new files every ``interval``. If it is None, process the available files and stop."""
        reader = self.spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.output_path}/checkpoints/{name}"
            )
            for name, writer in self.writers(reader.parquet(self.landing_path)).items()
        ]

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived since the last run, and stop."""
        queries = self.start(interval=None, files_per_batch=files_per_batch)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def replay(
        self, history_df: DataFrame, arrival_expr: str, num_deliveries: int = 2
    ) -> DataFrame:
        """Backfill the job from a historical table and return its output.

        All rows are written to the landing path in ``num_deliveries`` roughly equal chunks, ordered by the integer SQL
        expression ``arrival_expr``. The job catches up from its checkpoint after each chunk.
        """
        quantiles = array_of(
            literal(n / num_deliveries) for n in range(1, num_deliveries + 1)
        )
        upper_bounds = (
            history_df.selectExpr(
                f"percentile_approx({arrival_expr}, {quantiles}, 100)"
            ).first()[0]
            or []
        )
        chunk_expr = " + ".join(
            [
                "0",
                *(
                    f"IF({arrival_expr} > {bound}L, 1, 0)"
                    for bound in upper_bounds[:-1]
                ),
            ]
        )
        for n in range(num_deliveries):
            history_df.filter(f"{chunk_expr} = {n}").write.parquet(
                self.landing_path, mode="append"
            )
            self.catch_up()
        return self.read()


def foreach_batch_writer(
    stream_df: DataFrame, process_batch: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch's delivery ID and DataFrame."""
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(f"batch-{batch_id}", batch_df)
    )
