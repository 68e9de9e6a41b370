"""Exact nearest-neighbour search between two large tables, without a radius limit or a cross join."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from hexloom import presets
from hexloom.functions.geodesic import (
    CHORD_MARGIN_FACTOR,
    with_distance_km,
    with_position_km,
)
from hexloom.functions.grid import (
    explode_offsets,
    edge_km,
    filter_grid_cells,
    require_grid,
    ring_offsets,
)
from hexloom.functions.sql import array_of, literal, named_columns
from hexloom.functions.validity import has_valid_coordinates
from hexloom.operators.anchors import nullify_invalid_coordinates
from hexloom.runtime import (
    prepare_lookup_table,
    pin_and_measure,
    repartition_for_fanout,
)

_FAN_OUT = 8
_SITES_PER_LEAF = 64
_TILE_KM = 8.0
_ROUNDING_MARGIN = 1 + 1e-9


class SiteIndex:
    """A hierarchical grid index of sites with Euclidean coordinates in ``axes``. ``finest`` is the smallest block width."""

    def __init__(self, sites: DataFrame, axes: Sequence[str], finest: float):
        self.axes = axes
        bound_exprs = {
            f"{agg_fn}_{axis}": f"coalesce({agg_fn}({axis}), 0D)"
            for axis in axes
            for agg_fn in ("min", "max")
        }
        self.sites, extent = pin_and_measure(sites, **bound_exprs)
        ranges = [(extent[f"min_{axis}"], extent[f"max_{axis}"]) for axis in axes]
        # The last width is the root block width. There are at most two root blocks per axis.
        self.widths = [finest, finest * _FAN_OUT]
        while self.widths[-1] < max(high - low for low, high in ranges):
            self.widths.append(self.widths[-1] * _FAN_OUT)
        self.roots = list(
            itertools.product(
                *(
                    {math.floor(bound / self.widths[-1]) for bound in bounds}
                    for bounds in ranges
                )
            )
        )

        level_exprs = [
            f"struct({self._block(width)} AS block, {self._block(parent_width)} AS parent)"
            for width, parent_width in itertools.pairwise(self.widths)
        ]
        self.blocks, metrics = pin_and_measure(
            self.sites.selectExpr(
                *axes, f"posexplode({array_of(level_exprs)}) AS (level, nest)"
            )
            .groupBy("level", "nest.block", "nest.parent")
            .agg(*named_columns(sites="count(*)", **bound_exprs)),
            by_level=array_of(
                f"coalesce(max(IF(level = {level}, sites, 0)), 0)"
                for level in range(len(level_exprs))
            ),
        )
        self.leaf_level = max(
            (
                i
                for i, max_sites in enumerate(metrics["by_level"])
                if max_sites <= _SITES_PER_LEAF
            ),
            default=0,
        )

    def candidates(
        self,
        queries: DataFrame,
        key_cols: Sequence[str],
        count: int,
        radius: float = 0.0,
        slack: float = 1.0,
    ) -> DataFrame:
        """Pair each query point's ``key_cols`` with candidate sites guaranteed to include its ``count`` nearest.

        The search starts at the root blocks and descends one level per join. At each level, the nearest blocks that
        together contain ``count`` sites give an upper bound on the search distance, and blocks entirely beyond it are
        pruned. This keeps the frontier small even for a query point far from every site.

        ``radius`` extends the guarantee to every point within that distance of the query point. ``slack`` extends it
        to all sites within that multiple of the search distance.
        """
        root_exprs = (
            f"struct({', '.join(f'{i}L AS {axis}' for i, axis in zip(root, self.axes))})"
            for root in self.roots
        )
        frontier = repartition_for_fanout(queries, *key_cols).selectExpr(
            *key_cols, *self.axes, f"explode({array_of(root_exprs)}) AS parent"
        )
        min_distance_sql = self._length(
            "greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D)"
        )
        max_distance_sql = self._length(
            "greatest({axis} - min_{axis}, max_{axis} - {axis})"
        )
        window_sql = f"PARTITION BY {', '.join(key_cols)}"
        for level in reversed(range(self.leaf_level, len(self.widths) - 1)):
            frontier = (
                frontier.join(self.blocks.filter(f"level = {level}"), "parent")
                .selectExpr(
                    "*",
                    f"{min_distance_sql} - {literal(radius)} AS near",
                    f"{max_distance_sql} + {literal(radius)} AS far",
                )
                .selectExpr(
                    "*",
                    f"sum(sites) OVER ({window_sql} ORDER BY far) >= {count} AS is_enough",
                )
                .selectExpr(
                    "*", f"min(IF(is_enough, far, NULL)) OVER ({window_sql}) AS reach"
                )
                .filter(
                    f"reach IS NULL OR near <= reach * {literal(slack * _ROUNDING_MARGIN)}"
                )
                .selectExpr(*key_cols, *self.axes, "block AS parent")
            )
        leaves = self.sites.selectExpr(
            "*", f"{self._block(self.widths[self.leaf_level])} AS parent"
        ).drop(*self.axes)
        return frontier.drop(*self.axes).join(leaves, "parent").drop("parent")

    def _block(self, width: float) -> str:
        return f"struct({', '.join(f'floor({axis} / {literal(width)}) AS {axis}' for axis in self.axes)})"

    def _length(self, component_template: str) -> str:
        return f"sqrt({' + '.join(f'pow({component_template.format(axis=axis)}, 2)' for axis in self.axes)})"


def find_nearest_places(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find the nearest ``place`` to each cell in ``addresses`` by geodesic distance. Break ties by lowest priority, then name.

    Addresses in the same 3D tile share one index search, and exact distances are computed only for its candidates.
    """
    axes = ("x", "y", "z")
    tile_sql = ", ".join(
        f"floor({axis} / {literal(_TILE_KM)}) AS {axis}" for axis in axes
    )
    positions = with_position_km(
        nullify_invalid_coordinates(addresses.select("hex_id", "lat", "lon").distinct())
    )
    points = positions.selectExpr("hex_id", "lat", "lon", f"struct({tile_sql}) AS tile")
    tile_centres = (
        points.select("tile.*")
        .dropna()
        .distinct()
        .selectExpr(
            "struct(*) AS tile",
            *(f"({axis} + 0.5D) * {literal(_TILE_KM)} AS {axis}" for axis in axes),
        )
    )
    places = (
        gazetteer.filter(has_valid_coordinates())
        .groupBy("lat", "lon")
        .agg(*named_columns(best="min(struct(priority, name))"))
    )
    sites = with_position_km(places).selectExpr(
        "best.*", "lat AS place_lat", "lon AS place_lon", *axes
    )
    candidates = SiteIndex(sites, axes, finest=1.0).candidates(
        tile_centres,
        ["tile"],
        count=1,
        radius=_TILE_KM * math.sqrt(3) / 2,
        slack=CHORD_MARGIN_FACTOR,
    )
    pairs = points.join(prepare_lookup_table(candidates), "tile", "left")
    distances = with_distance_km(
        pairs, "distance_km", ("lat", "lon"), ("place_lat", "place_lon")
    )
    nearest = distances.groupBy("hex_id").agg(
        *named_columns(best="min(struct(distance_km, priority, name))")
    )
    return nearest.selectExpr("hex_id", "best.name AS place", "best.distance_km")


def find_nearest_labelled_cells(
    cells: DataFrame,
    labelled: DataFrame,
    count: int = 5,
    resolution: int = presets.RESOLUTION,
) -> DataFrame:
    """Find each grid cell's ``count`` nearest other labelled cells, with their mean label and maximum distance.

    Ties are broken by lowest id. A first pass resolves most cells from the neighbours within three steps, which are
    closer than all other cells; only the remainder fall back to the index search.
    """
    require_grid(cells, resolution)
    key_cols = ("hex_id", "q", "r")
    targets = repartition_for_fanout(
        filter_grid_cells(cells.select("hex_id"), resolution), "hex_id"
    )
    sites = filter_grid_cells(labelled, resolution).selectExpr(
        "hex_id AS neighbour", f"{presets.LABEL} AS cost", "q AS site_q", "r AS site_r"
    )

    def select_nearest(pairs: DataFrame) -> DataFrame:
        """Keep each cell's ``count`` nearest candidates, sorted by ``norm``, the squared distance in units of cell spacing."""
        norm_sql = "pow(site_q - q, 2) + double(site_q - q) * (site_r - r) + pow(site_r - r, 2)"
        candidates_sql = f"collect_list(IF(neighbour != hex_id, struct({norm_sql} AS norm, neighbour, cost), NULL))"
        return pairs.groupBy(*key_cols).agg(
            *named_columns(found=f"slice(sort_array({candidates_sql}), 1, {count})")
        )

    ring_cells = targets.select("*", explode_offsets(ring_offsets(3))).selectExpr(
        "*", "q + dq AS site_q", "r + dr AS site_r"
    )
    result, metrics = pin_and_measure(
        select_nearest(ring_cells.join(sites, ["site_q", "site_r"], "left")),
        short=f"count_if(size(found) < {count})",
    )
    if metrics["short"]:
        queries = result.filter(f"size(found) < {count}").selectExpr(
            "*", "q + r / 2 AS x", "r * sqrt(0.75D) AS y"
        )
        cartesian_sites = sites.selectExpr(
            "*", "site_q + site_r / 2 AS x", "site_r * sqrt(0.75D) AS y"
        )
        index_matches = select_nearest(
            SiteIndex(cartesian_sites, ("x", "y"), finest=4.0).candidates(
                queries, key_cols, count + 1
            )
        )
        result = result.join(
            index_matches.selectExpr("hex_id", "found AS searched"), "hex_id", "left"
        )
        result = result.selectExpr("hex_id", "coalesce(searched, found) AS found")
    return result.selectExpr(
        "hex_id",
        "found.neighbour AS neighbours",
        "try_divide(aggregate(found.cost, 0D, (total, cost) -> total + cost), size(found)) AS mean_cost",
        f"{literal(edge_km(resolution))} * sqrt(3 * array_max(found.norm)) AS farthest_km",
    )
