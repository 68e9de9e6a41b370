"""Distances from points to a small set of named anchor cities."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom import presets
from hexloom.errors import InputError
from hexloom.functions.geodesic import with_distance_km
from hexloom.functions.sql import array_of, ident, literal
from hexloom.functions.validity import has_valid_coordinates
from hexloom.runtime import collect_at_most


class Anchor(NamedTuple):
    name: str
    lat: float
    lon: float

    @property
    def column(self) -> str:
        """The name of this anchor's distance column: ``Santo Domingo`` has ``santo_domingo_km``."""
        return re.sub(r"\W+", "_", self.name.lower()) + "_km"

    @property
    def quoted_column(self) -> str:
        return ident(self.column)


def find_anchors(
    gazetteer: DataFrame, names: Sequence[str] = presets.ANCHOR_CITIES
) -> list[Anchor]:
    """Look up anchors by exact name, in order. Raise ``InputError`` if any is missing or has invalid coordinates."""
    matches = gazetteer.filter(
        F.col("name").isin(*names) & has_valid_coordinates()
    ).select("name", "lat", "lon")
    anchors_by_name = {
        row.name: Anchor(*row)
        for row in collect_at_most(matches, len(names), "anchors in the gazetteer")
    }
    missing = [name for name in names if name not in anchors_by_name]
    if missing:
        raise InputError(
            f"table gazetteer: no located place is named {', '.join(missing)}"
        )
    return [anchors_by_name[name] for name in names]


def closest_anchor(anchors: Sequence[Anchor]) -> Column:
    """Return the name of the closest anchor, breaking ties by list order and ignoring null distances."""
    min_distance = f"array_min({array_of(anchor.quoted_column for anchor in anchors)})"
    when_clauses = " ".join(
        f"WHEN {anchor.quoted_column} THEN {literal(anchor.name)}" for anchor in anchors
    )
    return F.expr(f"CASE {min_distance} {when_clauses} END")


def with_anchor_distances(points: DataFrame, anchors: Sequence[Anchor]) -> DataFrame:
    """Add the distance in kilometres from ``lat`` and ``lon`` to each anchor, plus a ``closest_city`` column."""
    for anchor in anchors:
        points = with_distance_km(
            points,
            anchor.column,
            ("lat", "lon"),
            (literal(anchor.lat), literal(anchor.lon)),
        )
    return points.withColumn("closest_city", closest_anchor(anchors))


def nullify_invalid_coordinates(points: DataFrame) -> DataFrame:
    """Set both ``lat`` and ``lon`` to null where the coordinate pair is invalid."""
    return points.withColumns(
        {name: F.when(has_valid_coordinates(), F.col(name)) for name in ("lat", "lon")}
    )


def compute_cell_distances(
    addresses: DataFrame, anchors: Sequence[Anchor]
) -> DataFrame:
    """Return each cell's coordinates, anchor distances and closest city; all null if its coordinates are invalid."""
    return with_anchor_distances(
        nullify_invalid_coordinates(
            addresses.select("hex_id", "lat", "lon").distinct()
        ),
        anchors,
    )
