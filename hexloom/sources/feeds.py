"""Schema mapping for ping feeds with vendor-specific column names and device ID types."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions.sql import ident, named_columns
from hexloom.sources.schemas import TableSchema
from hexloom.sources.tables import read_table


@dataclass(frozen=True)
class PingFeed:
    """Source column names of a feed. Set ``text_ids`` if device IDs are strings, which are compared exactly."""

    device: str = "device_id"
    lat: str = "lat"
    lon: str = "lon"
    time: str = "timestamp_s"
    text_ids: bool = False

    def read(self, spark: SparkSession, path: str, **extra_columns: str) -> DataFrame:
        """Read the feed without renaming. Raise an error naming any missing or mistyped mapped or extra column."""
        feed_columns = {
            self.device: "string" if self.text_ids else "bigint",
            self.lat: "double",
            self.lon: "double",
        }
        return read_table(
            spark,
            "pings",
            path,
            TableSchema({**extra_columns, **feed_columns, self.time: "bigint"}),
        )

    def as_pings(self, feed_df: DataFrame, **extra_exprs: str) -> DataFrame:
        """Select the four ping columns under their canonical names, followed by the ``extra_exprs`` SQL expressions."""
        mapping = {
            "device_id": self.device,
            "lat": self.lat,
            "lon": self.lon,
            "timestamp_s": self.time,
        }
        return feed_df.select(
            *named_columns(
                **{target: ident(source) for target, source in mapping.items()},
                **extra_exprs,
            )
        )
