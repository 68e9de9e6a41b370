"""Connected components by alternating star contractions (Kiveris et al., 2014)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexloom.functions.sql import named_columns
from hexloom.llm.salting import SALT_BITMASK, join_salted, with_salt
from hexloom.runtime import materialise_with_metrics

EDGES = "node bigint, root bigint"
EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (``node``, ``root``) edges, return each endpoint as ``node`` with its component's minimum node as ``root``.

    Each iteration points nodes at their root's root (pointer jumping), then contracts each partition's edges into
    stars. The number of iterations is logarithmic in the longest path. A node has at most one edge per task of the
    previous iteration, so high-degree nodes don't cause partition skew.
    """
    contracted = edges.select("node", "root").mapInArrow(_contract_each_batch, EDGES)
    while True:
        forest, forest_metrics = materialise_with_metrics(contracted, edges="count(*)")
        forest = with_salt(forest, "node")
        endpoints = forest.selectExpr(
            "inline(array(struct(node, root, NULL AS salt), struct(root AS node, root, salt)))"
        )
        root_bounds = endpoints.groupBy("node").agg(
            *named_columns(least="min(root)", greatest="max(root)", salts=SALT_BITMASK)
        )
        root_updates, update_metrics = materialise_with_metrics(
            root_bounds.filter("least < greatest").selectExpr(
                "node AS root", "least", "salts"
            ),
            nodes="count(*)",
        )
        if not update_metrics["nodes"]:
            return forest.select("node", "root").distinct()
        contracted = (
            join_salted(forest, root_updates, "root", "left")
            .selectExpr("node", "coalesce(least, root) AS root")
            .repartition(math.ceil(forest_metrics["edges"] / edges_per_task), "node")
            .mapInArrow(_contract_partition, EDGES)
        )


def local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with their component's minimum node, given edges from ``left`` to ``right``."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[local_roots(len(nodes), *node_indices.reshape(2, -1))],
            }
        )


def _contract_each_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _contract_partition([batch])
