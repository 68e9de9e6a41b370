"""A Spark ML stage that joins a lookup table. The table is saved and loaded with the pipeline model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from hexloom.operators.lookup import Lookup


class LookupStage(Transformer, MLWritable, MLReadable):
    """Adds the columns of ``lookup.add_to(dataset, **keys)`` to a batch or streaming DataFrame."""

    def __init__(self, lookup: Lookup, keys: Mapping[str, str]):
        super().__init__()
        self.lookup, self.keys = lookup, dict(keys)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.lookup.add_to(dataset, **self.keys)

    def write(self) -> MLWriter:
        return _LookupStageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _LookupStageReader()


class _LookupStageWriter(MLWriter):
    def __init__(self, stage: LookupStage):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(
            self.stage, path, self.sparkSession, {"keys": self.stage.keys}
        )
        self.stage.lookup.table.write.parquet(f"{path}/data")


class _LookupStageReader(MLReader):
    def load(self, path: str) -> LookupStage:
        keys = DefaultParamsReader.loadMetadata(path, self.sparkSession)["keys"]
        return LookupStage(Lookup(self.sparkSession.read.parquet(f"{path}/data")), keys)
