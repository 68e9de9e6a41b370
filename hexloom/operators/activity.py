"""Ping activity aggregated by administrative unit, distance band and ring of cells."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexloom import presets
from hexloom.functions.grid import (
    explode_offsets,
    filter_grid_cells,
    require_grid,
    ring_offsets,
    with_axial,
)
from hexloom.functions.sql import constant, named_columns
from hexloom.functions.validity import has_valid_coordinates
from hexloom.operators.anchors import Anchor, with_anchor_distances
from hexloom.operators.census import PLACE_KEY
from hexloom.operators.mobility import distinct_cell_devices
from hexloom.runtime import prepare_lookup_table


def rollup_by_admin_level(pings: DataFrame, places: DataFrame) -> DataFrame:
    """Count pings, cells and exact distinct devices per district, county, province and overall.

    ``places`` maps each ``hex_id`` to its place names. Unmatched cells and null names are grouped under null keys.
    """
    ping_counts = pings.groupBy("hex_id", "device_id").count()
    with_places = ping_counts.join(
        prepare_lookup_table(places.select("hex_id", *PLACE_KEY)), "hex_id", "left"
    )
    # Unpivot into cell rows, which hold the ping counts, and device rows, which have a null hex_id.
    entities = with_places.selectExpr(
        *PLACE_KEY,
        "stack(2, hex_id, NULL, count, NULL, device_id, 0L) AS (hex_id, device_id, pings)",
    )
    entity_key = ("hex_id", "device_id")
    levels = (
        entities.groupBy(*PLACE_KEY, *entity_key)
        .agg(*named_columns(pings="sum(pings)"))
        .selectExpr(
            """stack(4,
            'district', province, county, district,
            'county', province, county, NULL,
            'province', province, NULL, NULL,
            'all', NULL, NULL, NULL) AS (level, province, county, district)""",
            *entity_key,
            "pings",
        )
    )
    distinct_entities = levels.groupBy("level", *PLACE_KEY, *entity_key).agg(
        *named_columns(pings="sum(pings)")
    )
    return distinct_entities.groupBy("level", *PLACE_KEY).agg(
        *named_columns(
            ping_count="sum(pings)",
            cells="count(hex_id)",
            devices_count="count_if(hex_id IS NULL)",
        )
    )


def aggregate_by_distance_band(
    pings: DataFrame, anchors: Sequence[Anchor], band_km: int = 5
) -> DataFrame:
    """Count pings and distinct devices by closest anchor and distance band, using each ping's own coordinates."""
    distances = with_anchor_distances(
        pings.filter(has_valid_coordinates()).select("device_id", "lat", "lon"), anchors
    )
    min_distance = (
        f"array_min(array({', '.join(anchor.quoted_column for anchor in anchors)}))"
    )
    band = F.expr(f"int(floor({min_distance} / {band_km}) * {band_km}) AS band_km")
    per_device = distances.groupBy("closest_city", band, "device_id").count()
    return per_device.groupBy("closest_city", "band_km").agg(
        *named_columns(ping_count="sum(count)", devices_count="count(*)")
    )


def get_top_cells(
    profile: DataFrame, distances: DataFrame, labelled: DataFrame, per_city: int = 20
) -> DataFrame:
    """Return the top cells by device count for each anchor, with their labels.

    Spark applies the rank limit in every task before the shuffle, so no single task sorts all of a city's cells.
    """
    cells = profile.join(distances.select("hex_id", "closest_city").dropna(), "hex_id")
    rank_window = Window.partitionBy("closest_city").orderBy(
        F.desc("devices_count"), "hex_id"
    )
    top_cells = cells.withColumn("cell_rank", F.row_number().over(rank_window)).filter(
        f"cell_rank <= {per_city}"
    )
    return top_cells.join(
        labelled.select("hex_id", presets.LABEL), "hex_id", "left"
    ).select(
        "closest_city",
        "cell_rank",
        "hex_id",
        "devices_count",
        "duration_s",
        presets.LABEL,
    )


def compute_ring_features(
    cells: DataFrame,
    pings: DataFrame,
    profile: DataFrame,
    steps: int = 2,
    resolution: int = presets.RESOLUTION,
) -> DataFrame:
    """Compute mobility features over the neighbours within ``steps`` of each cell, excluding the cell itself.

    Each active cell is exploded over a fixed set of neighbour offsets, which avoids a distance join.
    """
    require_grid(cells, resolution)
    offsets = ring_offsets(steps)
    activity = (
        with_axial(profile)
        .select("*", explode_offsets(offsets))
        .groupBy(*named_columns(q="q + dq", r="r + dr"))
        .agg(
            *named_columns(
                active_cells="count(*)",
                devices="sum(devices_count)",
                mean_duration_s="avg(duration_s)",
            )
        )
    )
    ring_stats = activity.join(_count_nearby_devices(pings, offsets), ["q", "r"])
    return (
        filter_grid_cells(cells.select("hex_id").distinct(), resolution)
        .join(ring_stats, ["q", "r"], "left")
        .selectExpr(
            "hex_id",
            "int(coalesce(active_cells, 0)) AS active_cells",
            f"coalesce(devices, 0) / {len(offsets)} AS mean_devices",
            "coalesce(ring_devices, 0) AS ring_devices",
            "mean_duration_s",
        )
    )


def _count_nearby_devices(
    pings: DataFrame, offsets: list[tuple[int, int]]
) -> DataFrame:
    """Count the distinct devices seen at any of the ``offsets`` from each (``q``, ``r``).

    The cells a device covers are encoded as one 64-bit mask per 8x8 block. Each (cell, device) pair then
    produces two or three rows to shuffle instead of one per offset.
    """
    masks_by_position = []
    for q, r in itertools.product(range(8), repeat=2):
        masks = Counter()
        for dq, dr in offsets:
            bit = (q + dq) % 8 * 8 + (r + dr) % 8
            masks[(q + dq) // 8, (r + dr) // 8] |= (
                -(1 << bit) if bit == 63 else 1 << bit
            )
        masks_by_position.append(
            [{"dq": dq, "dr": dr, "mask": mask} for (dq, dr), mask in masks.items()]
        )
    mask_lookup = constant(
        masks_by_position, "ARRAY<ARRAY<STRUCT<dq: INT, dr: INT, mask: BIGINT>>>"
    )
    device_masks = (
        with_axial(distinct_cell_devices(pings))
        .selectExpr("*", f"inline(get({mask_lookup}, int((q & 7) * 8 + (r & 7))))")
        .groupBy(
            "device_id",
            *named_columns(
                block_q="shiftright(q, 3) + dq", block_r="shiftright(r, 3) + dr"
            ),
        )
        .agg(*named_columns(mask="bit_or(mask)"))
    )
    return (
        device_masks.selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(mask, bit) = 1")
        .groupBy(*named_columns(q="block_q * 8 + bit DIV 8", r="block_r * 8 + bit % 8"))
        .agg(*named_columns(ring_devices="count(*)"))
    )
