"""Exact Shapley contributions of each feature to a saved ensemble's predictions.

An absent feature is marginalized as in Lundberg et al. (2020): both branches of each of its splits are followed,
weighted by training row counts. A feature's scaled value, missing flag and indicators act as one player. Each leaf
is then a product game among the few features on its path, whose Shapley values are integrals of a polynomial
(Owen, 1972) that Gaussian quadrature evaluates exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hexloom.errors import InputError
from hexloom.functions.sql import array_of, literal
from hexloom.ml.preprocessing import FEATURES_COL, get_slot_feature_indices
from hexloom.operators.features import FeatureColumns
from hexloom.runtime import register_modules_by_value
from hexloom.sources import files

_NODE_FIELDS = "treeID nodeData prediction impurityStats leftChild rightChild leftCategoriesOrThreshold numCategories"

register_modules_by_value(__name__)


class PathSplit(NamedTuple):
    """A split on the path to a leaf. ``share`` is the fraction of the node's training rows that took this branch."""

    slot: int
    threshold: float
    goes_left: bool
    share: float


class Leaf(NamedTuple):
    value: float
    path: tuple[PathSplit, ...]


def explain_predictions(rows: DataFrame, model_path: str) -> DataFrame:
    """Return one ``contribution`` per cell and feature. With ``base_value``, they sum to the cell's ``prediction``."""
    model = PipelineModel.load(model_path)
    names, slot_features = FeatureColumns.of(rows).names, get_slot_feature_indices(
        model
    )
    members = [stage for stage in model.stages if isinstance(stage, GBTRegressionModel)]
    leaves = []
    for member in members:
        nodes = _load_tree_nodes(rows.sparkSession, model_path, member)
        for tree_id, weight in enumerate(member.treeWeights):
            leaves += _iter_leaves(nodes, tree_id, weight / len(members))
    base_value = sum(
        leaf.value * math.prod(split.share for split in leaf.path) for leaf in leaves
    )

    # A row has many indicators, so densify only those that some tree splits on.
    used_slots = sorted({0, *(split.slot for leaf in leaves for split in leaf.path)})
    slot_index, slot_features = {slot: n for n, slot in enumerate(used_slots)}, [
        slot_features[slot] for slot in used_slots
    ]
    leaves = [
        Leaf(
            value, tuple(split._replace(slot=slot_index[split.slot]) for split in path)
        )
        for value, path in leaves
    ]
    scored = VectorSlicer(
        inputCol=FEATURES_COL, outputCol="_tested", indices=used_slots
    ).transform(model.transform(rows))

    @F.arrow_udf("array<double>")
    def compute_contributions(vectors: pa.Array) -> pa.Array:
        inputs = vectors.flatten().to_numpy().reshape(len(vectors), len(slot_features))
        return pa.array(
            list(shapley_values(inputs, leaves, slot_features, len(names))),
            pa.list_(pa.float64()),
        )

    by_feature = F.posexplode(
        compute_contributions(vector_to_array(F.col("_tested")))
    ).alias("n", "contribution")
    return scored.select("hex_id", "prediction", by_feature).selectExpr(
        "hex_id",
        f"get({array_of(map(literal, names))}, n) AS feature",
        "contribution",
        f"{literal(base_value)} AS base_value",
        "prediction",
    )


def shapley_values(
    inputs: np.ndarray,
    leaves: Sequence[Leaf],
    slot_features: Sequence[int],
    num_features: int,
) -> np.ndarray:
    """Compute each feature's contribution to each row of ``inputs``. ``slot_features`` maps slots to feature indices.

    A leaf's contribution depends only on which features satisfy its path's splits, so each combination is computed once.
    """
    points, weights = np.polynomial.legendre.leggauss(
        max(len(leaf.path) for leaf in leaves) // 2 + 1
    )
    points, weights = (points[:, None] + 1) / 2, weights / 2
    values = np.zeros((num_features, len(inputs)))
    columns = np.ascontiguousarray(inputs.T)
    for leaf in leaves:
        on_path, absent = {}, {}
        for split in leaf.path:
            feature = slot_features[split.slot]
            on_path[feature] = on_path.get(feature, True) & (
                (columns[split.slot] <= split.threshold) == split.goes_left
            )
            absent[feature] = absent.get(feature, 1.0) * split.share
        combinations, combination_ids = _flag_combinations(
            list(on_path.values()), len(inputs)
        )
        present = dict(zip(on_path, combinations))
        factors = {
            feature: absent[feature] + points * (present[feature] - absent[feature])
            for feature in present
        }
        for feature in present:
            integrand = math.prod(
                (factors[other] for other in factors if other != feature),
                start=np.ones_like(points),
            )
            values[feature] += (
                leaf.value
                * (present[feature] - absent[feature])
                * (weights @ integrand)
            ).take(combination_ids)
    return values.T


def _flag_combinations(
    flags: Sequence[np.ndarray], rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all flag combinations and each row's index into them, or one combination per row if that is fewer."""
    if (count := 2 ** len(flags)) > rows:
        return np.array(flags, float), np.arange(rows)
    combination_ids = np.zeros(rows, np.min_scalar_type(count - 1))
    for flag in reversed(flags):
        combination_ids += combination_ids + flag.view(np.uint8)
    return (np.arange(count) >> np.arange(len(flags))[:, None] & 1).astype(
        float
    ), combination_ids.astype(np.intp)


def _load_tree_nodes(
    spark: SparkSession, model_path: str, member: GBTRegressionModel
) -> dict[tuple[int, int], Row]:
    """Load a booster's nodes by (tree ID, node ID) from the saved model files, since PySpark doesn't expose them."""
    stage_dirs = files.glob_basenames(spark, f"{model_path}/stages/*_{member.uid}")
    if len(stage_dirs) == 1 and files.exists(
        spark, path := f"{model_path}/stages/{stage_dirs[0]}/data"
    ):
        nodes_df = spark.read.parquet(path)
        if all(
            f"{field}:" in nodes_df.schema.simpleString()
            for field in _NODE_FIELDS.split()
        ):
            nodes = {
                (row.treeID, row.nodeData.id): row.nodeData
                for row in nodes_df.collect()
            }
            if len(nodes) == member.totalNumNodes:
                return nodes
    raise InputError(
        f"can't explain {model_path}: its trees aren't saved in the layout of Spark 4.1"
    )


def _iter_leaves(
    nodes: Mapping[tuple[int, int], Row],
    tree_id: int,
    weight: float,
    node_id: int = 0,
    path: tuple[PathSplit, ...] = (),
) -> Iterator[Leaf]:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        yield Leaf(weight * node.prediction, path)
        return
    threshold = node.split.leftCategoriesOrThreshold[0]
    low = node.leftChild
    high = node.rightChild
    if node.split.numCategories > 0:
        # A categorical split on an indicator stores the value that goes left instead of a threshold.
        threshold, low, high = (0.5, high, low) if threshold else (0.5, low, high)
    for child, goes_left in ((low, True), (high, False)):
        row_fraction = nodes[tree_id, child].impurityStats[0] / node.impurityStats[0]
        split = PathSplit(node.split.featureIndex, threshold, goes_left, row_fraction)
        yield from _iter_leaves(nodes, tree_id, weight, child, (*path, split))
