"""Assign pings to grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom import presets
from hexloom.functions.grid import with_grid_cell
from hexloom.functions.h3 import with_h3_cell
from hexloom.functions.sql import ident, named_columns
from hexloom.functions.validity import (
    MAX_EPOCH_S,
    is_not_true,
    has_valid_coordinates,
    has_valid_timestamp,
    utc_date,
)
from hexloom.runtime import prepare_lookup_table, store

GRIDS = {"equal_area": with_grid_cell, "h3": with_h3_cell}


def with_cells(
    pings: DataFrame, resolution: int = presets.RESOLUTION, grid: str = "equal_area"
) -> DataFrame:
    """Filter to pings with valid coordinates and add their grid cell as ``hex_id``."""
    if grid not in GRIDS:
        raise ValueError(f"grid must be one of {', '.join(GRIDS)}, got {grid}")
    return GRIDS[grid](pings.filter(has_valid_coordinates()), resolution)


def materialise_cell_pings(
    pings: DataFrame,
    resolution: int = presets.RESOLUTION,
    grid: str = "equal_area",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Materialise device, timestamp and cell from ``with_cells`` so later passes don't rescan the source or recompute cells."""
    return store(
        with_cells(pings, resolution, grid).select(
            "device_id", "timestamp_s", "hex_id", *map(ident, keep)
        )
    )


def get_unlocated_pings(pings: DataFrame) -> DataFrame:
    """Return pings with missing or invalid coordinates, exactly the rows that ``with_cells`` drops."""
    return pings.filter(is_not_true(has_valid_coordinates()))


def get_trackable_pings(pings: DataFrame) -> DataFrame:
    """Return pings with a device id and a valid timestamp, as required to build trajectories."""
    return pings.filter(has_valid_timestamp()).filter("device_id IS NOT NULL")


def index_pings(
    pings: DataFrame, resolution: int = presets.RESOLUTION, grid: str = "equal_area"
) -> DataFrame:
    """Convert pings to the storage schema: add ``hex_id`` and replace ``timestamp_s`` with a ``ping_time`` timestamp."""
    ping_time_sql = f"timestamp_seconds(IF(timestamp_s >= 0 AND timestamp_s < {MAX_EPOCH_S}, timestamp_s, NULL)) AS ping_time"
    return _replace_column(
        with_cells(pings, resolution, grid), "timestamp_s", ping_time_sql
    )


def with_epoch_seconds(indexed_pings: DataFrame) -> DataFrame:
    """Convert stored pings to the schema the operators expect, replacing ``ping_time`` with ``timestamp_s``."""
    return _replace_column(
        indexed_pings, "ping_time", "unix_seconds(ping_time) AS timestamp_s"
    )


def filter_by_cells(pings: DataFrame, cells: DataFrame) -> DataFrame:
    """Keep pings whose ``hex_id`` is in ``cells``. Uses a semi join, so duplicate cells don't duplicate pings."""
    return join_cells(pings, prepare_lookup_table(cells.select("hex_id")), "left_semi")


def join_cells(pings: DataFrame, cells: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``hex_id`` while allowing adaptive query execution (AQE) to split skewed partitions.

    AQE skips skew join optimisation if a downstream aggregation by cell relies on the join's partitioning. Wrapping
    the join key in a struct prevents that dependency.
    """
    keyed_cells = cells.selectExpr("struct(hex_id) AS _cell", "*").drop("hex_id")
    return pings.join(keyed_cells, F.expr("struct(hex_id) = _cell"), how).drop("_cell")


def compute_delivery_delays(pings: DataFrame) -> DataFrame:
    """Count distinct timestamped pings (``reports``) and duplicates (``repeats``) by days from UTC event date to first delivery."""
    deduplicated = (
        pings.filter(has_valid_timestamp())
        .groupBy("device_id", "lat", "lon", "timestamp_s")
        .agg(*named_columns(first_delivery="min(delivered_on)", deliveries="count(*)"))
    )
    delay = F.datediff("first_delivery", utc_date()).alias("delay_days")
    return deduplicated.groupBy(delay).agg(
        *named_columns(reports="count(*)", repeats="sum(deliveries - 1)")
    )


def _replace_column(df: DataFrame, old_col: str, new_sql: str) -> DataFrame:
    return df.selectExpr(
        *(new_sql if name == old_col else ident(name) for name in df.columns)
    )
