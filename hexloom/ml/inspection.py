"""Learning curves and permutation importance for a fitted booster on held-out rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from hexloom.functions.sql import array_of, ident, literal, literal_rows, named_columns
from hexloom.ml.preprocessing import FEATURES_COL
from hexloom.ml.validation import NEG_RMSE, FoldedData, FoldFit
from hexloom.operators.features import FeatureColumns
from hexloom.operators.slices import RangeSlicer
from hexloom.presets import FEATURE_SOURCES, LABEL, SEED
from hexloom.runtime import run_concurrently, pin

CURVE_SCHEMA = "trees int, fit_rows bigint, held_out_rows bigint, fit_rmse double, held_out_rmse double"
IMPORTANCE_SCHEMA = "source string, features int, held_out_rows bigint, base_rmse double, shuffled_rmse double, importance double"


def learning_curve(data: FoldedData, fit: FoldFit) -> DataFrame:
    """Compute training and held-out RMSE per boosting iteration, in one pass each regardless of the tree count."""
    booster = fit.model.stages[-1]

    def compute_rmse_curve(held_out: bool) -> list[float]:
        inputs = data.scoring_inputs(fit.fold, held_out).withMetadata(FEATURES_COL, {})
        return [
            math.sqrt(mse) for mse in booster.evaluateEachIteration(inputs, "squared")
        ]

    curves = run_concurrently(
        data.spark,
        (partial(compute_rmse_curve, held_out) for held_out in (False, True)),
    )
    row_counts = (data.fit_rows(fit.fold), data.held_out_rows(fit.fold))
    rows = [
        (num_trees, *row_counts, *rmse)
        for num_trees, rmse in enumerate(zip(*curves), start=1)
    ]
    return literal_rows(data.spark, rows, CURVE_SCHEMA)


def source_permutation_importance(
    data: FoldedData,
    fit: FoldFit,
    sources: Mapping[str, Sequence[str]] = FEATURE_SOURCES,
    seed: int = SEED,
) -> DataFrame:
    """Measure the increase in held-out RMSE when all columns of a data source are permuted together.

    The permutation pairs the n-th row by id with the n-th row by a seeded hash of the id. All sources are scored in
    one pass.
    """
    rows = data.held_out(fit.fold)
    row_count = data.held_out_rows(fit.fold)
    columns = FeatureColumns.of(rows).names
    donors = rows.selectExpr(
        "hex_id", f"xxhash64({seed}, hex_id) AS draw", "struct(*) AS _donor"
    )
    permuted = (
        RangeSlicer(donors, [], ["draw", "hex_id"], row_count)
        .numbered("_position")
        .select("_position", "_donor")
    )
    paired = pin(
        RangeSlicer(rows, [], ["hex_id"], row_count)
        .numbered("_position")
        .join(permuted, "_position")
    )
    source_by_column = {
        column: source
        for source, group in sources.items()
        for column in group
        if column in columns
    }
    variants = paired.selectExpr(
        "*", f"explode({array_of(map(literal, [None, *sources]))}) AS _source"
    ).selectExpr(
        "_source",
        f"{LABEL} AS label",
        *(
            f"IF(_source = {literal(source_by_column.get(c))}, _donor.{ident(c)}, {ident(c)}) AS {ident(c)}"
            for c in columns
        ),
    )
    rmse = dict(
        fit.model.transform(variants)
        .groupBy("_source")
        .agg(*named_columns(rmse=f"-({NEG_RMSE})"))
        .collect()
    )
    base_rmse = rmse[None]
    report = [
        (
            source,
            list(source_by_column.values()).count(source),
            row_count,
            base_rmse,
            rmse[source],
            rmse[source] - base_rmse,
        )
        for source in sources
    ]
    return literal_rows(data.spark, report, IMPORTANCE_SCHEMA)
