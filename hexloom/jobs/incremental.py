"""Incrementally maintained ping tables that handle late-arriving data.

Every delivery has an ID. Each processing step commits atomically and is skipped once committed, so applying a
delivery is idempotent: after an interruption or a redelivery, just apply it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom import presets
from hexloom.functions.sql import named_columns
from hexloom.functions.validity import DAY_S, MAX_EPOCH_S, has_valid_timestamp, utc_date
from hexloom.operators.mobility import (
    distinct_cell_devices,
    build_dwell_histogram,
    summarise_cells,
)
from hexloom.operators.pings import filter_by_cells, get_trackable_pings, with_cells
from hexloom.operators.trajectories import visits
from hexloom.runtime import prepare_lookup_table
from hexloom.sources.stored import (
    AppendTable,
    SnapshotTable,
    record_or_validate_settings,
)

BUCKETS = 8
DAYS_PER_PART = 7


class ProfileStore:
    """Incremental mobility profile, equivalent to a full recompute over all pings delivered so far.

    A late ping can split a visit and so affect cells other than its own, but only for the same device and no earlier
    than that device's previous cell transition. Each delivery therefore replays only the tails of its devices'
    trajectories, with and without the new pings, and appends the difference to a ledger of visit count deltas per cell
    and duration. The affected cells are then recomputed from the ledger.

    Pings are partitioned by time period and into ``buckets`` device buckets; the ledger and profile by cell bucket.
    An update reads only the partitions that contain its trajectory tails and affected cells.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        resolution: int = presets.RESOLUTION,
        grid: str = "equal_area",
        buckets: int = BUCKETS,
        days_per_part: int = DAYS_PER_PART,
    ):
        record_or_validate_settings(
            spark,
            path,
            resolution=resolution,
            grid=grid,
            buckets=buckets,
            days_per_part=days_per_part,
        )
        self.spark = spark
        self.resolution = resolution
        self.grid = grid
        device_bucket_expr, cell_bucket_expr = (
            f"pmod(xxhash64({key}), {buckets})" for key in ("device_id", "hex_id")
        )
        period_expr = f"least(greatest(timestamp_s, 0), {MAX_EPOCH_S}) DIV {days_per_part * DAY_S}"
        self.pings = AppendTable(
            spark,
            f"{path}/indexed_pings",
            f"{period_expr} * {buckets} + {device_bucket_expr}",
        )
        self.days = AppendTable(spark, f"{path}/device_days", device_bucket_expr)
        self.ledger = AppendTable(spark, f"{path}/ledger", cell_bucket_expr)
        self.profile = SnapshotTable(spark, f"{path}/profile", cell_bucket_expr)

    def apply(self, delivery_id: str, pings: DataFrame) -> None:
        self.append(delivery_id, pings)
        self.catch_up()

    def append(self, delivery_id: str, pings: DataFrame) -> None:
        """Idempotently append a delivery's pings with valid coordinates, without updating the profile."""
        self.pings.append(delivery_id, with_cells(pings, self.resolution, self.grid))

    def catch_up(self) -> None:
        """Apply all pending deliveries to the profile."""
        delivery_ids = self.pings.deliveries()
        for index in range(len(self.profile.deliveries()), len(delivery_ids)):
            self._take_in(delivery_ids[index], earlier=delivery_ids[:index])

    def _take_in(self, delivery_id: str, earlier: list[str]) -> None:
        self.days.append(
            delivery_id, _summarise_device_days(self.pings.read(delivery_id))
        )
        self.ledger.append(delivery_id, self._bookings(delivery_id, earlier))
        ledger = self.ledger.read(delivery_id)
        if earlier:
            previous_entries = self.ledger.read(
                *earlier, parts=self.ledger.parts(delivery_id)
            )
            ledger = ledger.unionByName(
                filter_by_cells(previous_entries, ledger.select("hex_id").distinct())
            )
        self.profile.upsert(delivery_id, _profile_from_ledger(ledger), "hex_id")

    def _bookings(self, delivery_id: str, earlier: list[str]) -> DataFrame:
        """Build ledger entries: visit count deltas (``change``) per cell and duration, plus distinct cell-device pairs."""
        new_pings = self.pings.read(delivery_id)
        replay_pings = new_pings.selectExpr("*", "1 AS change")
        if earlier:
            tail_pings = self._trajectory_ends(delivery_id, earlier)
            replay_pings = replay_pings.unionByName(
                tail_pings.selectExpr("*", "explode(array(1, -1)) AS change")
            )
        deltas = (
            visits(replay_pings, scope=["change"])
            .groupBy("hex_id", "duration_s")
            .agg(*named_columns(change="sum(change)"))
        )
        return deltas.filter("change != 0").unionByName(
            distinct_cell_devices(new_pings), allowMissingColumns=True
        )

    def _trajectory_ends(self, delivery_id: str, earlier: list[str]) -> DataFrame:
        """Read each delivered device's stored pings, starting before the last cell transition preceding its new pings."""
        first_new_times = (
            self.days.read(delivery_id)
            .groupBy("device_id")
            .agg(*named_columns(first_new="min(since)"))
        )
        stored_days = self.days.read(*earlier, parts=self.days.parts(delivery_id))
        start_agg = named_columns(
            start="max(IF(moved AND until < first_new, since, 0))"
        )
        replay_starts = prepare_lookup_table(
            stored_days.join(first_new_times, "device_id")
            .groupBy("device_id")
            .agg(*start_agg)
        )
        replay_days = (
            stored_days.join(replay_starts, "device_id")
            .filter("until >= start")
            .withColumnRenamed("until", "timestamp_s")
        )
        partitions = {
            partition
            for (partition,) in replay_days.selectExpr(self.pings.part_by)
            .distinct()
            .collect()
        }
        stored_pings = self.pings.read(*earlier, parts=partitions).join(
            replay_starts, "device_id"
        )
        return stored_pings.filter("timestamp_s >= start").drop("start")


def _summarise_device_days(pings: DataFrame) -> DataFrame:
    """Return each device's daily time range and whether it has a cell transition that later deliveries can't undo.

    A replay must not start in a device's last second, where every ping counts, so ``moved`` is false for a range that
    covers a single second.
    """
    moved_expr = "min(xxhash64(hex_id)) < max(xxhash64(hex_id)) AND min(timestamp_s) < max(timestamp_s)"
    device_days = get_trackable_pings(pings).groupBy(
        "device_id", utc_date().alias("day")
    )
    return device_days.agg(
        *named_columns(
            since="min(timestamp_s)", until="max(timestamp_s)", moved=moved_expr
        )
    ).drop("day")


def _profile_from_ledger(ledger: DataFrame) -> DataFrame:
    deltas = ledger.filter("change IS NOT NULL")
    return summarise_cells(
        distinct_cell_devices(ledger.filter("change IS NULL")),
        build_dwell_histogram(deltas, weight="change"),
    )


class DailyCounts:
    """Ping and distinct device counts per UTC date and cell, partitioned by ``ping_date``.

    Distinct counts aren't additive, so each load's per-device counts are retained. A load overwrites only the date
    partitions it has pings for. A ping is late if it was delivered more than a day after its date.
    """

    COLUMNS = {
        "ping_date": "date",
        "hex_id": "string",
        "ping_count": "bigint",
        "devices_count": "bigint",
        "late_pings": "bigint",
        "last_delivery": "date",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        resolution: int = presets.RESOLUTION,
        grid: str = "equal_area",
    ):
        record_or_validate_settings(spark, path, resolution=resolution, grid=grid)
        self.spark = spark
        self.resolution = resolution
        self.grid = grid
        self.table_path = f"{path}/counts"
        self.per_device = AppendTable(spark, f"{path}/per_device")

    def apply(self, delivery_id: str, pings: DataFrame) -> None:
        group_keys = ("ping_date", "hex_id")
        aggs = named_columns(
            ping_count="sum(ping_count)",
            late_pings="sum(late_pings)",
            last_delivery="max(last_delivery)",
        )
        indexed_pings = with_cells(
            pings.filter(has_valid_timestamp()), self.resolution, self.grid
        )
        ping_metrics = indexed_pings.withColumn("ping_date", utc_date()).selectExpr(
            *group_keys,
            "device_id",
            "1L AS ping_count",
            "bigint(datediff(delivered_on, ping_date) > 1) AS late_pings",
            "delivered_on AS last_delivery",
        )
        new_counts = ping_metrics.groupBy(*group_keys, "device_id").agg(*aggs)
        self.per_device.append(
            delivery_id, new_counts.sortWithinPartitions("ping_date")
        )

        affected_rows = filter_to_delivery_dates(
            self.per_device.read(), self.per_device.read(delivery_id)
        )
        per_device_counts = affected_rows.groupBy(*group_keys, "device_id").agg(*aggs)
        daily_counts = per_device_counts.groupBy(*group_keys).agg(
            *aggs, *named_columns(devices_count="count(*)")
        )
        writer = daily_counts.hint("rebalance", "ping_date").write.partitionBy(
            "ping_date"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.table_path, mode="overwrite"
        )

    def read(self) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self.COLUMNS.items()
        )
        return (
            self.spark.read.schema(schema)
            .parquet(self.table_path)
            .select(*self.COLUMNS)
        )


def filter_to_delivery_dates(
    stored_rows: DataFrame, delivery_rows: DataFrame
) -> DataFrame:
    """Return the stored rows whose ``ping_date`` appears in the delivery.

    Valid timestamps span fewer than 50,000 days, so the dates can be collected and pushed down for file skipping.
    """
    dates = [
        row.ping_date for row in delivery_rows.select("ping_date").distinct().collect()
    ]
    return stored_rows.filter(F.col("ping_date").isin(dates))
