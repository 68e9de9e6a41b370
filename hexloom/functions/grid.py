"""An equal-area hexagonal grid, computed with column expressions.

Points are projected with the Lambert cylindrical equal-area projection and binned on an axial (q, r) lattice.
Cell ids have the format ``g<resolution>:<q>:<r>``. Cell area shrinks by a factor of seven at each resolution.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.errors import InputError
from hexloom.functions.sql import array_of, literal, with_formula

EARTH_RADIUS_KM = 6371.0088
EDGE_KM_AT_RESOLUTION_8 = 0.533
RESOLUTIONS = range(16)

# Formula steps that round fractional axial coordinates (_q, _r) to the containing cell (_cell_q, _cell_r).
# The three cube coordinates must sum to zero, so the one with the largest rounding error is recomputed.
NEAREST_CELL_STEPS = (
    {
        "_near_q": "floor(_q + 0.5D)",
        "_near_r": "floor(_r + 0.5D)",
        "_near_s": "floor(-_q - _r + 0.5D)",
    },
    {
        "_off_q": "abs(_near_q - _q)",
        "_off_r": "abs(_near_r - _r)",
        "_off_s": "abs(_near_s - (-_q - _r))",
    },
    {
        "_cell_q": "IF(_off_q > _off_r AND _off_q > _off_s, -_near_r - _near_s, _near_q)",
        "_cell_r": "IF(_off_r >= _off_q AND _off_r > _off_s, -_near_q - _near_s, _near_r)",
    },
)


def edge_km(resolution: int) -> float:
    if resolution not in RESOLUTIONS:
        raise ValueError(
            f"resolution must be from 0 to {RESOLUTIONS[-1]}, got {resolution}"
        )
    return EDGE_KM_AT_RESOLUTION_8 * math.sqrt(7) ** (8 - resolution)


def with_grid_cell(points: DataFrame, resolution: int) -> DataFrame:
    """Add ``hex_id`` to points with valid coordinates."""
    return _with_cell(points, str(resolution), literal(edge_km(resolution)))


def with_grid_cells(points: DataFrame, resolutions: tuple[int, ...]) -> DataFrame:
    """Explode points with valid coordinates into one row per resolution, adding ``resolution`` and ``hex_id``."""
    edge_lengths = array_of(
        f"struct({level}, {literal(edge_km(level))})" for level in resolutions
    )
    exploded_df = points.selectExpr(
        "*", f"inline({edge_lengths}) AS (resolution, _edge_km)"
    )
    return _with_cell(exploded_df, "resolution", "_edge_km").drop("_edge_km")


def _with_cell(points: DataFrame, resolution: str, edge: str) -> DataFrame:
    radius = literal(EARTH_RADIUS_KM)
    steps = (
        {"_x": f"{radius} * radians(lon)", "_y": f"{radius} * sin(radians(lat))"},
        {"_q": f"(sqrt(3) * _x - _y) / 3 / {edge}", "_r": f"2 * _y / 3 / {edge}"},
        *NEAREST_CELL_STEPS,
    )
    # concat_ws is non-nullable, so joining on the id doesn't add a null filter that would re-evaluate the formula.
    return with_formula(
        points,
        steps,
        hex_id=f"concat_ws(':', concat('g', {resolution}), _cell_q, _cell_r)",
    )


def with_axial(cells: DataFrame) -> DataFrame:
    """Add the axial coordinates ``q`` and ``r``, parsed from ``hex_id``."""
    return cells.selectExpr(
        "*",
        "try_cast(split_part(hex_id, ':', 2) AS BIGINT) AS q",
        "try_cast(split_part(hex_id, ':', 3) AS BIGINT) AS r",
    )


def is_valid_cell(resolution: int, grid: str = "equal_area") -> Column:
    """Check whether ``hex_id`` matches the cell id format for the given grid and resolution."""
    int_pattern = "-?[0-9]{1,18}"
    id_pattern = (
        f"8{resolution:x}[0-9a-f]{{13}}"
        if grid == "h3"
        else f"g{resolution}:{int_pattern}:{int_pattern}"
    )
    return F.col("hex_id").rlike(rf"\A{id_pattern}\z")


def require_grid(cells: DataFrame, resolution: int, grid: str = "equal_area") -> None:
    """Raise if ``cells`` is non-empty and no id matches the grid and resolution. The scan stops at the first match."""
    if cells.filter(is_valid_cell(resolution, grid)).isEmpty() and (
        invalid_row := cells.select("hex_id").first()
    ):
        raise InputError(
            f"no cell is of the {grid} grid at resolution {resolution}; one id is {invalid_row.hex_id!r}"
        )


def filter_grid_cells(cells: DataFrame, resolution: int) -> DataFrame:
    """Keep rows whose ``hex_id`` is valid at the given resolution, and add ``q`` and ``r``."""
    return with_axial(cells.filter(is_valid_cell(resolution)))


def with_cell_geometry(cells: DataFrame, resolution: int) -> DataFrame:
    """Add the ``lat`` and ``lon`` of the centre of each (``q``, ``r``), and its ``outline`` as a WKT polygon."""
    edge = edge_km(resolution)
    radius = literal(EARTH_RADIUS_KM)

    def unproject(dx: float, dy: float) -> tuple[str, str]:
        sin_lat = f"greatest(least((_y + {literal(dy)}) / {radius}, 1), -1)"
        return f"degrees((_x + {literal(dx)}) / {radius})", f"degrees(asin({sin_lat}))"

    angles = (math.radians(30 + 60 * (n % 6)) for n in range(7))
    vertices = (
        " || ' ' || ".join(unproject(edge * math.cos(angle), edge * math.sin(angle)))
        for angle in angles
    )
    steps = (
        {
            "_x": f"{literal(edge * math.sqrt(3))} * (q + r / 2)",
            "_y": f"{literal(edge * 1.5)} * r",
        },
    )
    lon, lat = unproject(0.0, 0.0)
    outline = f"'POLYGON ((' || array_join({array_of(vertices)}, ', ') || '))'"
    return with_formula(cells, steps, lat=lat, lon=lon, outline=outline)


def ring_offsets(radius: int) -> list[tuple[int, int]]:
    """Return the (dq, dr) offsets of all cells at grid distance 1 to ``radius``."""
    offset_range = range(-radius, radius + 1)
    return [
        (dq, dr)
        for dq in offset_range
        for dr in offset_range
        if 0 < max(abs(dq), abs(dr), abs(dq + dr)) <= radius
    ]


def explode_offsets(offsets: list[tuple[int, int]]) -> Column:
    """Return a generator expression that emits one row per offset, with columns ``dq`` and ``dr``."""
    return F.expr(
        f"inline({array_of(f'struct({dq}, {dr})' for dq, dr in offsets)}) AS (dq, dr)"
    )
