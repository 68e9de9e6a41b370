"""Candidate search of the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

A set is represented by its MinHash tokens. A run starts with all sets in one bucket. Each bucket samples token
positions, ``1 / threshold`` of them on average, and the sets that share the token at such a position form a child
bucket. A pair at the threshold thus collides in one child bucket on average, and less similar pairs in fewer.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexloom.functions.sql import literal, named_columns
from hexloom.llm.batches import to_matrix, sizes_to_offsets, segment_ids, splitmix64
from hexloom.llm.components import EDGES, local_roots
from hexloom.llm.salting import with_group_totals
from hexloom.llm.tiles import Tile, map_tiles, replicate_to_tiles
from hexloom.runtime import materialise_with_metrics

TOKENS = 128

# A set's paths are independent of other sets, so tasks extend them several levels before shuffling to count buckets.
LEVELS_PER_SHUFFLE = 4

# Splitting saves no comparisons in a bucket whose mean similarity reaches this fraction of the threshold.
_DENSE_SHARE = 0.9
_PROBE_PAIRS = 4
_MEAN_SIMILARITY = "({}) / {}".format(
    " + ".join(
        f"size(array_remove(zip_with(min_by(tokens, {sort_key}), max_by(tokens, {sort_key}), (a, b) -> a = b), false))"
        for sort_key in (
            f"xxhash64(node, path, {probe})" for probe in range(_PROBE_PAIRS)
        )
    ),
    _PROBE_PAIRS * TOKENS,
)

_FACTORS, _SHIFTS = (
    splitmix64(np.arange(2 * TOKENS, dtype=np.uint64))
    .astype(np.uint32)
    .reshape(2, TOKENS)
    | 1
)
_ELEMENTS_AT_ONCE = 512


def min_hash_tokens(elements: np.ndarray) -> np.ndarray:
    """Compute the 16-bit MinHash tokens of a non-empty set of 64-bit hashes.

    The fraction of matching tokens between two sets estimates their Jaccard similarity.
    """
    values = (elements >> np.uint64(32)).astype(np.uint32)[:, None]
    chunks = (
        values[start : start + _ELEMENTS_AT_ONCE]
        for start in range(0, len(values), _ELEMENTS_AT_ONCE)
    )
    min_hashes = reduce(
        np.minimum, ((chunk * _FACTORS + _SHIFTS).min(axis=0) for chunk in chunks)
    )
    return (min_hashes ^ (min_hashes >> np.uint32(16))).astype(np.int16)


@dataclass(frozen=True)
class ChosenPaths:
    """Candidate search that finds a pair of similarity ``threshold`` with probability at least ``recall``.

    Recall is higher for more similar pairs. Buckets of up to ``bucket_limit`` sets are compared by brute force. Larger
    ones are split again unless they are dense (high mean similarity), in which case all members become candidates.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit >= 2
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and bucket_limit >= 2"
            )

    def candidate_edges(self, sets_df: DataFrame) -> DataFrame:
        """Return edges connecting potentially similar sets, given their ``node`` and ``tokens`` columns.

        Deeper runs are more likely to miss pairs, so runs are added until the target recall is met.
        """
        sets_df = sets_df.select("node", "tokens")
        depths: list[int] = []
        edge_dfs = []
        while self.recall_after(depths) < self.recall:
            expected_depth = max([2 * LEVELS_PER_SHUFFLE, *depths])
            num_runs = 1
            while self.recall_after(depths + [expected_depth] * num_runs) < self.recall:
                num_runs += 1
            # One extra run is cheaper than another round of shuffles.
            edges_df, run_depths = self._run(
                sets_df, range(len(depths), len(depths) + num_runs + 1)
            )
            edge_dfs.append(edges_df)
            depths += run_depths
        return reduce(DataFrame.union, edge_dfs)

    def recall_after(self, depths: Sequence[int]) -> float:
        """Return the probability that runs of these depths find a pair at the threshold, even in their deepest buckets."""
        match_fraction = np.arange(TOKENS + 1) / TOKENS
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        collision_probs = [np.ones(TOKENS + 1)]
        for _ in range(max(depths, default=0)):
            child_miss_prob = 1 - match_fraction * collision_probs[-1]
            collision_probs.append(
                1
                - child_miss_prob**min_children
                * (1 - extra_child_prob + extra_child_prob * child_miss_prob)
            )
        miss_prob = math.prod(1 - collision_probs[depth] for depth in depths)
        return float(
            (self._shared_token_odds() * (1 - miss_prob))[
                self._least_shared_tokens() :
            ].sum()
        )

    def _run(self, sets_df: DataFrame, runs: range) -> tuple[DataFrame, list[int]]:
        """Execute the given runs together and return their edges and the depth each one reached."""
        depths = dict.fromkeys(runs, 0)
        root_paths_sql = ", ".join(
            f"struct({run} AS run, xxhash64({run}, {self.seed}) AS path)"
            for run in runs
        )
        frontier_df, active_runs = sets_df.selectExpr(
            "*", f"array({root_paths_sql}) AS paths"
        ), list(runs)
        small_bucket_dfs, edge_dfs = [], []
        while active_runs:
            depths.update(
                {run: depths[run] + LEVELS_PER_SHUFFLE for run in active_runs}
            )
            children_df = frontier_df.mapInArrow(
                partial(_extend_paths, 1 / self.threshold),
                "node bigint, run int, path bigint",
            )
            # Many paths lead to the same few sets. Keying buckets by a hash of their members avoids duplicate comparisons.
            aggregations = {"size": "count(*)", "bucket": "bit_xor(xxhash64(node))"}
            members_df = with_group_totals(
                children_df, "path", "node", "size > 1", **aggregations
            )
            members_df, size_metrics = materialise_with_metrics(
                members_df, largest="coalesce(max(size), 0)"
            )
            small_bucket_dfs.append(
                members_df.filter(f"size <= {self.bucket_limit}").select(
                    "node", "bucket"
                )
            )
            if size_metrics["largest"] <= self.bucket_limit:
                break
            oversized_df = members_df.filter(f"size > {self.bucket_limit}").join(
                sets_df, "node"
            )
            is_dense = f"{_MEAN_SIMILARITY} >= {literal(_DENSE_SHARE * self.threshold)}"
            oversized_df, sparse_metrics = materialise_with_metrics(
                with_group_totals(
                    oversized_df, "path", "node", root="min(node)", dense=is_dense
                ).drop("tokens"),
                runs="collect_set(IF(dense, NULL, run))",
            )
            edge_dfs.append(oversized_df.filter("dense").select("node", "root"))
            active_paths_df = (
                oversized_df.filter("NOT dense")
                .groupBy("node")
                .agg(*named_columns(paths="collect_list(struct(run, path))"))
            )
            frontier_df, active_runs = (
                sets_df.join(active_paths_df, "node"),
                sparse_metrics["runs"],
            )
        buckets_df = (
            reduce(DataFrame.union, small_bucket_dfs)
            .groupBy("node")
            .agg(*named_columns(buckets="collect_set(bucket)"))
        )
        members_df = sets_df.join(buckets_df, "node").selectExpr(
            "node", "tokens", "explode(buckets) AS bucket", "1 AS blocks"
        )
        edge_dfs.append(
            map_tiles(
                replicate_to_tiles(members_df),
                partial(_brute_force, self._least_shared_tokens()),
                EDGES,
            )
        )
        return reduce(DataFrame.union, edge_dfs), list(depths.values())

    def _shared_token_odds(self) -> np.ndarray:
        """Return the binomial distribution of the number of tokens shared by a pair at the threshold."""
        p = self.threshold
        return np.array(
            [
                math.comb(TOKENS, n) * p**n * (1 - p) ** (TOKENS - n)
                for n in range(TOKENS + 1)
            ]
        )

    def _least_shared_tokens(self) -> int:
        """Return the minimum shared token count for a candidate pair, using up to 1% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._shared_token_odds()), (1 - self.recall) / 100
            )
        )


def _extend_paths(
    branching: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend each path by ``LEVELS_PER_SHUFFLE`` levels.

    Sampling is determined by hashes of the current path, so all sets in a bucket sample the same token positions.
    """
    for batch in batches:
        tokens = to_matrix(batch["tokens"]).view(np.uint16)
        start_paths = batch["paths"].flatten()
        row_indices = batch["paths"].value_parent_indices().to_numpy()
        runs = start_paths.field("run").to_numpy()
        paths = start_paths.field("path").to_numpy().view(np.uint64)
        for _ in range(LEVELS_PER_SHUFFLE):
            child_offsets = sizes_to_offsets(
                (branching + splitmix64(paths) / 2.0**64).astype(np.int64)
            )
            parent = segment_ids(child_offsets)
            branch = np.arange(1, len(parent) + 1) - child_offsets[parent]
            row_indices = row_indices[parent]
            runs = runs[parent]
            branch_hashes = splitmix64(paths[parent] + branch.astype(np.uint64))
            paths = splitmix64(
                branch_hashes ^ tokens[row_indices, branch_hashes % np.uint64(TOKENS)]
            )
        yield pa.record_batch(
            {
                "node": batch["node"].take(row_indices),
                "run": runs,
                "path": paths.view(np.int64),
            }
        )


def _brute_force(least_shared: int, tile: Tile) -> dict[str, np.ndarray]:
    nodes = tile.rows["node"].to_numpy()
    tokens = to_matrix(tile.rows["tokens"])
    shared_counts = (tokens[:, None] == tokens).sum(axis=2, dtype=np.uint8)
    roots = nodes[local_roots(len(nodes), *tile.pairs(shared_counts >= least_shared))]
    return {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
