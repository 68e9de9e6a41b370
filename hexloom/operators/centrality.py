"""Weighted PageRank of cells in the device movement graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from hexloom.functions.sql import literal, named_columns
from hexloom.operators.slices import RangeSlicer
from hexloom.runtime import pin, pin_and_measure, store, estimate_task_count

_FLOWS_PER_TASK = 100_000
_BLOCKS_PER_TASK = 3
_MAX_BLOCK_CELLS = 65_536


def compute_flow_centrality(
    flows: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``centrality`` of each cell in ``cell_flows``.

    The rank of dangling nodes (cells with no outgoing flows) is redistributed evenly across all cells.

    Cells are indexed in id order and split into blocks. Edges are partitioned once by origin block and cached, and
    each block's ranks are joined to them as a single array. Inflow is partially aggregated before the shuffle.
    Nearby cells tend to share a block and destinations, so far fewer partial sums than flows are shuffled. The
    dangling nodes' rank is computed while each iteration's result is materialized.
    """
    flows = store(flows.select("from_hex_id", "to_hex_id", "share"))
    endpoints = flows.selectExpr(
        "stack(2, from_hex_id, false, to_hex_id, true) AS (hex_id, dead_end)"
    )
    cells, graph_stats = pin_and_measure(
        endpoints.groupBy("hex_id").agg(
            *named_columns(dead_end="bool_and(dead_end)", ends="count(*)")
        ),
        cells="greatest(count(*), 1)",
        dead_ends="count_if(dead_end)",
        flows="coalesce(sum(ends) DIV 2, 0)",
    )
    cells = pin(
        RangeSlicer(
            cells.drop("ends"), [], ["hex_id"], graph_stats["cells"], _MAX_BLOCK_CELLS
        ).numbered("cell")
    )
    num_partitions = estimate_task_count(
        flows.sparkSession, graph_stats["flows"], _FLOWS_PER_TASK
    )
    block_size = min(
        math.ceil(graph_stats["cells"] / (_BLOCKS_PER_TASK * num_partitions)),
        _MAX_BLOCK_CELLS,
    )

    for id_col, index_col in (("from_hex_id", "origin"), ("to_hex_id", "cell")):
        flows = flows.join(
            cells.selectExpr(f"hex_id AS {id_col}", f"cell AS {index_col}"), id_col
        ).drop(id_col)
    # Zero-weight self-loops keep cells with no incoming flows in the result and propagate the dead_end flag.
    self_loops = cells.selectExpr("cell AS origin", "cell", "0D AS share", "dead_end")
    edges = self_loops.union(
        flows.selectExpr("origin", "cell", f"{literal(damping)} * share", "false")
    )
    edges = (
        edges.selectExpr("*", f"origin DIV {block_size} AS block")
        .repartition(num_partitions, "block")
        .persist()
    )

    def pack_into_blocks(inflows: DataFrame) -> tuple[DataFrame, dict[str, float]]:
        by_block = (
            inflows.selectExpr("*", f"cell DIV {block_size} AS block")
            .repartition(num_partitions, "block")
            .groupBy("block")
        )
        sorted_inflows = "sort_array(collect_list(struct(cell, inflow))).inflow"
        blocks = by_block.agg(
            *named_columns(
                inflows=sorted_inflows, stranded="sum(IF(dead_end, inflow, 0D))"
            )
        )
        return pin_and_measure(blocks, inflow="coalesce(sum(stranded), 0D)")

    # A cell's rank is its inflow plus a shared base rank. Ranks have a mean of 1 until the final normalization.
    base_rank = 1.0
    dangling_rank = graph_stats["dead_ends"]
    try:
        blocks, _ = pack_into_blocks(
            cells.selectExpr("cell", "dead_end", "0D AS inflow")
        )
        for _ in range(iterations):
            joined = edges.join(blocks.hint("shuffle_hash"), "block")
            inflow_expr = f"sum(({literal(base_rank)} + inflows[int(origin % {block_size})]) * share)"
            cell_inflows = joined.groupBy("cell").agg(
                *named_columns(dead_end="bool_or(dead_end)", inflow=inflow_expr)
            )
            blocks, dangling_stats = pack_into_blocks(cell_inflows)
            base_rank = 1 - damping + damping * dangling_rank / graph_stats["cells"]
            dangling_rank = (
                base_rank * graph_stats["dead_ends"] + dangling_stats["inflow"]
            )
    finally:
        edges.unpersist()
    ranks = blocks.selectExpr(
        "block", "posexplode(inflows) AS (place, inflow)"
    ).selectExpr(
        f"block * {block_size} + place AS cell",
        f"({literal(base_rank)} + inflow) / {graph_stats['cells']} AS centrality",
    )
    return cells.join(ranks, "cell").select("hex_id", "centrality")
