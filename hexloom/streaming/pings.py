"""Streaming jobs that process ping deliveries."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hexloom import presets
from hexloom.functions.sql import named_columns
from hexloom.functions.validity import (
    DAY_S,
    HOUR_S,
    is_not_true,
    has_valid_coordinates,
    has_valid_timestamp,
    utc_date,
)
from hexloom.jobs.incremental import BUCKETS, ProfileStore, filter_to_delivery_dates
from hexloom.operators.pings import index_pings, with_cells
from hexloom.runtime import run_concurrently
from hexloom.sources.schemas import SCHEMAS
from hexloom.sources.stored import AppendTable, record_or_validate_settings
from hexloom.streaming.base import StreamJob, foreach_batch_writer


class PingJob(StreamJob):
    """Base class for jobs that map pings to a grid, calling ``apply`` per batch. Files may arrive in any order."""

    schema = SCHEMAS["pings"].ddl

    def __init__(
        self,
        spark: SparkSession,
        landing_path: str,
        output_path: str,
        resolution: int = presets.RESOLUTION,
        grid: str = "equal_area",
    ):
        super().__init__(spark, landing_path, output_path)
        record_or_validate_settings(
            spark, output_path, resolution=resolution, grid=grid
        )
        self.resolution, self.grid = resolution, grid

    @abstractmethod
    def apply(self, delivery_id: str, pings: DataFrame) -> None:
        """Process one micro-batch. Idempotent for a given ``delivery_id``."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"pings": foreach_batch_writer(stream_df, self.apply)}


class PingIndexer(PingJob):
    """Deduplicates ping reports and stores them with their cell, however late the duplicates arrive.

    A watermark would evict old reports, and streaming state without one would grow without bound. Instead, each
    batch is deduplicated against the stored reports for the dates it covers.
    """

    REPORT = ("device_id", "lat", "lon", "ping_time")

    @cached_property
    def reports(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output_path}/reports")

    @cached_property
    def quarantine(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output_path}/quarantine")

    def apply(self, delivery_id: str, pings: DataFrame) -> None:
        is_valid = has_valid_coordinates() & has_valid_timestamp()
        run_concurrently(
            self.spark,
            [
                lambda: self.reports.append(
                    delivery_id, self._new_reports(pings.filter(is_valid))
                ),
                lambda: self.quarantine.append(
                    delivery_id, pings.filter(is_not_true(is_valid))
                ),
            ],
        )

    def _new_reports(self, pings: DataFrame) -> DataFrame:
        dated_df = pings.select(
            "device_id", "lat", "lon", "timestamp_s", utc_date().alias("ping_date")
        )
        reports = index_pings(dated_df.distinct(), self.resolution, self.grid)
        if self.reports.deliveries():
            reports = _null_safe_anti_join(
                reports,
                filter_to_delivery_dates(self.reports.read(), dated_df),
                self.REPORT,
            )
        return reports.sortWithinPartitions("ping_date")

    def read(self) -> DataFrame:
        return self.reports.read().select(*self.REPORT, "hex_id")


class HourlyCounter(PingJob):
    """Counts pings and exact distinct devices per clock hour and cell.

    A valid ping is on time if it is delivered on its own UTC date or up to ``MAX_DELAY_DAYS`` later, and is counted
    regardless of when its file arrives. All other pings go to ``set_aside``. A watermark would drop the rows of
    late-arriving files, so devices are instead deduplicated per hour and cell against the ``sightings`` table.
    """

    MAX_DELAY_DAYS = 2
    KEY = ("hour_start", "hex_id")

    @cached_property
    def sightings(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.output_path}/sightings",
            f"unix_seconds(hour_start) DIV {DAY_S}",
        )

    @cached_property
    def updates(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output_path}/updates")

    @cached_property
    def set_aside(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.output_path}/set_aside")

    def apply(self, delivery_id: str, pings: DataFrame) -> None:
        is_on_time = (
            has_valid_coordinates()
            & has_valid_timestamp()
            & F.datediff("delivered_on", utc_date()).between(0, self.MAX_DELAY_DAYS)
        )
        run_concurrently(
            self.spark,
            [
                lambda: self._count(delivery_id, pings.filter(is_on_time)),
                lambda: self.set_aside.append(
                    delivery_id, pings.filter(is_not_true(is_on_time))
                ),
            ],
        )

    def _count(self, delivery_id: str, pings: DataFrame) -> None:
        hour_cols = named_columns(
            hour_start=f"timestamp_seconds(timestamp_s - timestamp_s % {HOUR_S})"
        )
        per_device = with_cells(pings, self.resolution, self.grid).groupBy(
            *hour_cols, "hex_id", "device_id"
        )
        self.sightings.append(
            delivery_id, per_device.agg(*named_columns(pings="count(*)"))
        )
        batch_sightings = new_sightings = self.sightings.read(delivery_id)
        if previous_ids := [
            other_id
            for other_id in self.updates.deliveries()
            if other_id != delivery_id
        ]:
            existing_sightings = self.sightings.read(
                *previous_ids, parts=self.sightings.parts(delivery_id)
            )
            new_sightings = _null_safe_anti_join(
                batch_sightings, existing_sightings, [*self.KEY, "device_id"]
            )
        ping_counts = batch_sightings.selectExpr(
            *self.KEY, "pings AS ping_count", "0L AS devices_count"
        )
        self.updates.append(
            delivery_id,
            self._totals(
                ping_counts.union(new_sightings.selectExpr(*self.KEY, "0L", "1L"))
            ),
        )

    def _totals(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.KEY).agg(
            *named_columns(
                ping_count="sum(ping_count)", devices_count="sum(devices_count)"
            )
        )

    def read(self) -> DataFrame:
        return self._totals(self.updates.read())


class ProfileUpdater(PingJob):
    """Incrementally updates the mobility profile to match a full recompute over all pings so far.

    Visits span batches, and an arbitrarily late ping can split one. Trajectories are therefore persisted in a
    ``ProfileStore`` rather than in per-device streaming state, which a single high-volume device would outgrow.
    """

    buckets = BUCKETS

    @cached_property
    def store(self) -> ProfileStore:
        return ProfileStore(
            self.spark,
            f"{self.output_path}/mobility",
            self.resolution,
            self.grid,
            self.buckets,
        )

    def apply(self, delivery_id: str, pings: DataFrame) -> None:
        self.store.apply(delivery_id, pings)

    def read(self) -> DataFrame:
        return self.store.profile.read()


def _null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``existing_df`` on ``join_keys``, using null-safe equality."""
    join_condition = F.expr(
        " AND ".join(f"new.{key} <=> known.{key}" for key in join_keys)
    )
    return df.alias("new").join(existing_df.alias("known"), join_condition, "left_anti")
