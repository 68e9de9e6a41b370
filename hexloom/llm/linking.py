"""Shared similarity join steps: collapse exact duplicates into nodes, then derive link counts and clusters."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from hexloom.functions.sql import named_columns
from hexloom.llm.components import connected_components, local_roots
from hexloom.llm.salting import SALT_BITMASK, join_salted, with_salt, with_group_totals
from hexloom.llm.tiles import Tile

LINKS = "node bigint, root bigint, links bigint"


def deduplicate_nodes(df: DataFrame, *payload_columns: str) -> DataFrame:
    """Return one ``node`` per ``fingerprint``, with the smallest ``key`` and the row count as ``copies``.

    ``payload_columns`` must be functionally dependent on the fingerprint. Node ids are non-deterministic, so
    materialise the result before using it.
    """
    payload_aggs = {name: f"first({name})" for name in payload_columns}
    return (
        with_salt(df, "key")
        .groupBy("fingerprint")
        .agg(
            *named_columns(
                key="min(key)", copies="count(*)", salts=SALT_BITMASK, **payload_aggs
            )
        )
        .select("*", *named_columns(node="monotonically_increasing_id()"))
    )


def summarize_links(
    tile: Tile, src: np.ndarray, dst: np.ndarray
) -> dict[str, np.ndarray]:
    """For each linked node in a tile, return the number of rows it links to there and its local component root."""
    nodes = tile.rows["node"].to_numpy()
    copies = tile.rows["copies"].to_numpy()
    link_counts = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    roots = nodes[local_roots(len(nodes), src, dst)]
    is_linked = link_counts > 0
    return {
        "node": nodes[is_linked],
        "root": roots[is_linked],
        "links": link_counts[is_linked].astype(np.int64),
    }


def assign_components(df: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``n_links`` to other rows, and the smallest key in its component as ``leader``."""
    degrees = links.groupBy("node").agg(*named_columns(links="sum(links)"))
    node_components = nodes.join(
        connected_components(links).join(degrees, "node"), "node", "left"
    ).select(
        "fingerprint",
        "key",
        *named_columns(
            copy_salts="salts",
            root="coalesce(root, node)",
            n_links="copies - 1 + coalesce(links, 0)",
        ),
    )
    clusters = with_group_totals(
        node_components.filter("n_links > 0"), "root", "fingerprint", leader="min(key)"
    )
    clusters = clusters.selectExpr(
        "fingerprint", "copy_salts AS salts", "n_links", "leader"
    )
    return join_salted(
        with_salt(df.select("key", "fingerprint"), "key"),
        clusters,
        "fingerprint",
        "left",
    ).select(
        "key",
        *named_columns(n_links="coalesce(n_links, 0)", leader="coalesce(leader, key)"),
    )
