"""Job execution helpers: Arrow batch sizing, shuffle file cleanup and broadcasting objects to executors."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from hexloom.llm.batches import SLICE_BYTES

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at ``SLICE_BYTES``, unless the session already sets a limit.

    Otherwise every task holds several off-heap copies of a much larger batch. The limit does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(SLICE_BYTES))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each table's shuffle files as soon as it is materialized, instead of at Spark's 30-minute cleanup."""
    previous_value = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous_value)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object with its class definition, so that executors don't need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
