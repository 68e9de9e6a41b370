"""Contiguous zones of busy cells.

Zones are connected components. Label propagation would need as many shuffles as a zone's diameter.
Instead, each task runs union-find on one square tile, and only edges that cross tile boundaries are passed on
to larger tiles. A task's input is bounded by the area of an initial tile or the length of a larger tile's internal
boundaries, and a few passes cover the globe.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom import presets
from hexloom.functions.grid import explode_offsets, filter_grid_cells, require_grid
from hexloom.functions.sql import named_columns
from hexloom.operators.mobility import distinct_cell_devices
from hexloom.runtime import (
    prepare_lookup_table,
    pin,
    pin_and_measure,
    register_modules_by_value,
)

_FIRST_TILE = 128
_TILE_GROWTH = 16
_FORWARD_NEIGHBOURS = [(1, 0), (0, 1), (1, -1)]

register_modules_by_value(__name__)


def find_busy_zones(
    pings: DataFrame, min_devices: int = 3, resolution: int = presets.RESOLUTION
) -> DataFrame:
    """Return each cell with at least ``min_devices`` devices, with its zone's id, cell count and distinct device count."""
    cell_devices = pin(distinct_cell_devices(pings))
    busy_cells = cell_devices.groupBy("hex_id").count().where(f"count >= {min_devices}")
    zones = prepare_lookup_table(label_connected_zones(busy_cells, resolution))
    zone_devices = (
        cell_devices.join(zones, "hex_id").select("zone_id", "device_id").distinct()
    )
    zone_members = zone_devices.selectExpr("zone_id", "false AS is_cell").union(
        zones.selectExpr("zone_id", "true")
    )
    zone_sizes = zone_members.groupBy("zone_id").agg(
        *named_columns(
            zone_cells="count_if(is_cell)", zone_devices="count_if(NOT is_cell)"
        )
    )
    return zones.join(prepare_lookup_table(zone_sizes), "zone_id").select(
        "hex_id", "zone_id", "zone_cells", "zone_devices"
    )


def label_connected_zones(
    cells: DataFrame, resolution: int = presets.RESOLUTION, tile: int = _FIRST_TILE
) -> DataFrame:
    """Assign each distinct grid cell a ``zone_id``: the smallest ``hex_id`` in its connected component."""
    cells = pin(cells.select("hex_id"))
    require_grid(cells, resolution)
    cells, min_coords = pin_and_measure(
        filter_grid_cells(cells, resolution),
        q="coalesce(min(q), 0)",
        r="coalesce(min(r), 0)",
    )
    # Shift coordinates to be non-negative so that a large enough tile contains every cell.
    cells = cells.selectExpr(
        "hex_id", f"q - ({min_coords['q']}) AS q", f"r - ({min_coords['r']}) AS r"
    )
    cell_offsets = cells.select("*", explode_offsets(_FORWARD_NEIGHBOURS))
    links = cell_offsets.selectExpr(
        "hex_id AS a", "q", "r", "q + dq AS to_q", "r + dr AS to_r"
    ).join(cells.selectExpr("hex_id AS b", "q AS to_q", "r AS to_r"), ["to_q", "to_r"])
    zones = cells.selectExpr("hex_id", "hex_id AS zone_id")
    while True:
        in_same_tile = (
            f"q DIV {tile} = to_q DIV {tile} AND r DIV {tile} = to_r DIV {tile}"
        )
        links, metrics = pin_and_measure(
            links, crossing=f"count_if(NOT ({in_same_tile}))"
        )
        tile_links = links.where(in_same_tile).selectExpr(
            "a", "b", f"q DIV {tile} AS tile_q", f"r DIV {tile} AS tile_r"
        )
        label_mapping = prepare_lookup_table(
            tile_links.groupBy("tile_q", "tile_r").applyInPandas(
                _union_find, "old string, new string"
            )
        )
        zones = _relabel(zones, "zone_id", label_mapping)
        if not metrics["crossing"]:
            return zones
        links = _relabel(
            _relabel(links.where(f"NOT ({in_same_tile})"), "a", label_mapping),
            "b",
            label_mapping,
        )
        tile *= _TILE_GROWTH


def _relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, F.coalesce("new", column)).select(*df.columns)


def _union_find(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one tile's edges, mapping each non-root label to the smallest label in its component."""
    parent: dict[str, str] = {}

    def find_root(label: str) -> str:
        while label in parent:
            parent[label] = parent.get(parent[label], parent[label])
            label = parent[label]
        return label

    for a, b in zip(links["a"], links["b"]):
        smaller, larger = sorted((find_root(a), find_root(b)))
        if smaller != larger:
            parent[larger] = smaller
    return pd.DataFrame(
        {"old": list(parent), "new": [find_root(label) for label in parent]},
        dtype=object,
    )
