"""Label propagation from labelled grid cells to their unlabelled neighbours.

Labels propagate one cell per round, so a tile with a halo (``margin``) of n cells can compute n rounds independently.
Each shuffle therefore advances the whole grid by n rounds, and no task holds more than one tile and its halo.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from hexloom import presets
from hexloom.functions.grid import filter_grid_cells, require_grid, ring_offsets
from hexloom.functions.sql import named_columns
from hexloom.runtime import pin, pin_and_measure, register_modules_by_value

_NEIGHBOUR_OFFSETS = ring_offsets(1)
_STATE_SCHEMA = "hex_id string, q long, r long, round_no int, cost double"

register_modules_by_value(__name__)


def propagate_labels(
    cells: DataFrame,
    labelled_cells: DataFrame,
    resolution: int = presets.RESOLUTION,
    tile: int = 192,
    margin: int = 32,
) -> DataFrame:
    """Propagate ``cost`` outward, one ring per round, until every reachable cell has a value.

    Covers the grid cells of both inputs. Labelled cells are seeded with their label at ``round_no`` 0. In each round,
    an unfilled cell takes the mean of its filled neighbours, if it has any. Unreachable cells stay null.
    """
    if not 0 < margin <= tile:
        raise ValueError("margin must be positive and at most the tile width")
    seed_cells = labelled_cells.selectExpr(
        "hex_id", "0 AS round_no", f"{presets.LABEL} AS cost"
    )
    all_cells = seed_cells.unionByName(cells.select("hex_id"), allowMissingColumns=True)
    distinct_cells = pin(
        all_cells.groupBy("hex_id").agg(
            *named_columns(round_no="min(round_no)", cost="min(cost)")
        )
    )
    require_grid(distinct_cells, resolution)
    active_cells = filter_grid_cells(distinct_cells, resolution)
    completed_dfs, completed_rounds = [], 0
    while True:
        active_cells, metrics = pin_and_measure(
            _propagate_within_tiles(active_cells, completed_rounds, tile, margin),
            frontier=f"count_if(round_no = {completed_rounds + margin})",
            empty="count_if(round_no IS NULL)",
        )
        completed_rounds += margin
        if not (metrics["frontier"] and metrics["empty"]):
            return reduce(DataFrame.union, completed_dfs, active_cells).select(
                "hex_id", "round_no", "cost"
            )
        completed_dfs.append(active_cells.where(f"round_no < {completed_rounds}"))
        active_cells = active_cells.where(
            f"round_no IS NULL OR round_no = {completed_rounds}"
        )


def _propagate_within_tiles(
    active_cells: DataFrame, completed_rounds: int, tile: int, margin: int
) -> DataFrame:
    def explode_tiles_sql(axis: str) -> str:
        first_tile, last_tile = (
            f"({axis} + {d} - pmod({axis} + {d}, {tile})) DIV {tile}"
            for d in (-margin, margin)
        )
        return f"explode(sequence({first_tile}, {last_tile})) AS tile_{axis}"

    def propagate_tile(tile_key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        filled = _fill_rings(
            cells, range(completed_rounds + 1, completed_rounds + margin + 1)
        )
        in_tile = (filled["q"] // tile == tile_key[0]) & (
            filled["r"] // tile == tile_key[1]
        )
        return filled[in_tile].drop(columns=["tile_q", "tile_r"])

    tiled_cells = active_cells.selectExpr("*", explode_tiles_sql("q")).selectExpr(
        "*", explode_tiles_sql("r")
    )
    return tiled_cells.groupBy("tile_q", "tile_r").applyInPandas(
        propagate_tile, _STATE_SCHEMA
    )


def _fill_rings(cells: pd.DataFrame, rounds: range) -> pd.DataFrame:
    q, r = ((cells[axis] - cells[axis].min() + 1).to_numpy() for axis in "qr")
    round_no, cost = (
        cells[name].to_numpy(dtype=float, copy=True) for name in ("round_no", "cost")
    )
    totals = np.zeros((q.max() + 2, r.max() + 2, 2))
    frontier = np.flatnonzero(~np.isnan(round_no))
    for current_round in rounds:
        np.add.at(
            totals,
            (q[frontier], r[frontier]),
            np.column_stack([cost[frontier], np.ones(len(frontier))]),
        )
        unfilled = np.flatnonzero(np.isnan(round_no))
        total, count = sum(
            totals[q[unfilled] + dq, r[unfilled] + dr] for dq, dr in _NEIGHBOUR_OFFSETS
        ).T
        frontier = unfilled[count > 0]
        if not len(frontier):
            break
        round_no[frontier], cost[frontier] = (
            current_round,
            total[count > 0] / count[count > 0],
        )
    return cells.assign(round_no=pd.array(round_no, dtype="Int32"), cost=cost)
