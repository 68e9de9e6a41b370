"""Exact feature and label statistics. Ranks are derived from cumulative counts over distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.grid import (
    explode_offsets,
    filter_grid_cells,
    require_grid,
    ring_offsets,
)
from hexloom.functions.sql import (
    array_of,
    constant,
    finite_or_null,
    ident,
    literal_rows,
    named_columns,
)
from hexloom.operators.features import FeatureColumns, unpivot_numeric_features
from hexloom.operators.lookup import Lookup
from hexloom.operators.slices import RangeSlicer
from hexloom.presets import LABEL, RESOLUTION
from hexloom.runtime import pin_and_measure, repartition_for_fanout

# Round to this many decimals before ranking so that floating-point noise doesn't break ties.
RANK_DECIMALS = 6
_MIN_STDDEV_SQL = "1e-9D"


def compute_label_correlations(features: DataFrame) -> DataFrame:
    """Compute each numeric feature's Pearson and Spearman correlation with the label over its finite training values."""
    train_df = features.filter("train")
    pairs = unpivot_numeric_features(train_df, [f"{LABEL} AS label"]).filter(
        "value IS NOT NULL"
    )
    pearson_df = pairs.groupBy("feature").agg(
        *named_columns(pairs="count(*)", pearson=_correlation_sql("value", "label"))
    )
    return _include_all_features(
        features, pearson_df.join(_compute_rank_correlations(train_df), "feature")
    ).selectExpr(
        "feature",
        "coalesce(pairs, 0) AS pairs",
        "pearson",
        "IF(pearson IS NULL, NULL, by_rank) AS spearman",
    )


def _compute_rank_correlations(train_df: DataFrame) -> DataFrame:
    """Compute each feature's Spearman correlation as ``by_rank``. Ranks are zero-centred and doubled to be integers.

    Label ranks are looked up once per cell for all features, then summed per distinct feature value. This avoids
    joining the feature ranks back to the cells.
    """
    feature_names = FeatureColumns.of(train_df).numeric
    label_sql = f"round({LABEL}, {RANK_DECIMALS}) AS tied"
    count_exprs = {
        f"ties_{i}": f"count({finite_or_null(name)})"
        for i, name in enumerate(feature_names)
    }
    totals = train_df.agg(*named_columns(rows="count(*)", **count_exprs)).first()
    label_counts = train_df.groupBy(F.expr(label_sql)).agg(
        *named_columns(rows="count(*)", **count_exprs)
    )
    label_counts = _with_cumulative_counts(
        label_counts,
        [],
        "tied",
        up_to="rows",
        **{f"up_to_{col}": col for col in count_exprs},
    )
    ranks_sql = array_of(
        f"2 * up_to_{col} - {col} - {totals[col]}" for col in count_exprs
    )
    label_ranks = Lookup(
        label_counts.selectExpr(
            "struct(tied) AS key", f"CAST({ranks_sql} AS ARRAY<BIGINT>) AS value"
        )
    )

    cells = label_ranks.add_to(
        train_df.select("hex_id", LABEL, *map(ident, feature_names)),
        _ranks=f"struct({label_sql})",
    )
    index_sql = f"int(array_position({constant(list(feature_names), 'ARRAY<STRING>')}, feature)) - 1"
    pairs = unpivot_numeric_features(cells, ["_ranks"]).filter("value IS NOT NULL")
    pairs = pairs.selectExpr(
        "feature",
        f"round(value, {RANK_DECIMALS}) AS tied",
        f"double(_ranks[{index_sql}]) AS y",
    )
    value_stats = pairs.groupBy("feature", "tied").agg(
        *named_columns(ties="count(*)", y="sum(y)", y_squared="sum(y * y)")
    )
    total_sql = f"{constant([totals[col] for col in count_exprs], 'ARRAY<BIGINT>')}[{index_sql}]"
    ranked = _with_cumulative_counts(value_stats, ["feature"], "tied", up_to="ties")
    spearman_sql = "try_divide(sum(x * y), sqrt(sum(ties * x * x) * sum(y_squared)))"
    return (
        ranked.selectExpr("*", f"double(2 * up_to - ties - {total_sql}) AS x")
        .groupBy("feature")
        .agg(*named_columns(by_rank=spearman_sql))
    )


def compute_train_test_shift(features: DataFrame) -> DataFrame:
    """Compare the train and test splits of each numeric feature by missing rate, mean and Kolmogorov-Smirnov distance."""
    values = unpivot_numeric_features(features, keep=["train"])
    split_filters = {"train": "train", "test": "NOT train"}

    def build_split_aggs(name: str, agg_sql: str) -> dict[str, str]:
        return {
            f"{split}_{name}": f"{agg_sql} FILTER (WHERE {condition})"
            for split, condition in split_filters.items()
        }

    summary = values.groupBy("feature").agg(
        *named_columns(
            **build_split_aggs("missing", "avg(int(value IS NULL))"),
            **build_split_aggs("mean", "avg(value)"),
            **build_split_aggs("values", "count(value)"),
        )
    )
    value_counts = (
        values.filter("value IS NOT NULL")
        .groupBy("feature", F.expr(f"round(value, {RANK_DECIMALS}) AS tied"))
        .agg(*named_columns(**build_split_aggs("ties", "count(*)")))
    )
    cumulative = _with_cumulative_counts(
        value_counts,
        ["feature"],
        "tied",
        train_up_to="train_ties",
        test_up_to="test_ties",
    )
    ks_sql = "max(abs(try_divide(train_up_to, train_values) - try_divide(test_up_to, test_values)))"
    # The summary has only one row per feature, so it is safe to broadcast.
    distances = (
        cumulative.join(F.broadcast(summary), "feature")
        .groupBy("feature")
        .agg(*named_columns(ks_distance=ks_sql))
    )
    return _include_all_features(
        features, summary.join(distances, "feature", "left")
    ).select(
        "feature",
        "train_missing",
        "test_missing",
        "train_mean",
        "test_mean",
        "ks_distance",
    )


def compute_label_autocorrelation(
    labelled: DataFrame, max_steps: int = 4, resolution: int = RESOLUTION
) -> DataFrame:
    """Compute the label's spatial autocorrelation and root mean squared difference by grid distance (``steps``).

    Each cell is joined to its neighbours at a fixed number of offsets, and every pair is counted once.
    """
    require_grid(labelled, resolution)
    cells = filter_grid_cells(labelled, resolution).selectExpr(
        "q", "r", f"{LABEL} AS label"
    )
    forward_offsets = [offset for offset in ring_offsets(max_steps) if offset > (0, 0)]
    shifted_cells = (
        repartition_for_fanout(cells, "q", "r")
        .select("*", explode_offsets(forward_offsets))
        .selectExpr(
            "q + dq AS q",
            "r + dr AS r",
            "greatest(abs(dq), abs(dr), abs(dq + dr)) AS steps",
            "label AS other",
        )
    )
    return (
        shifted_cells.join(cells, ["q", "r"])
        .groupBy("steps")
        .agg(
            *named_columns(
                pairs="count(*)",
                correlation=_correlation_sql("label", "other"),
                rms_gap="sqrt(avg(pow(label - other, 2)))",
            )
        )
    )


def _with_cumulative_counts(
    ties: DataFrame, group_cols: list[str], value: str, **count_cols: str
) -> DataFrame:
    ties, metrics = pin_and_measure(ties, rows="count(*)")
    slicer = RangeSlicer(ties, group_cols, [value], metrics["rows"])
    return slicer.running(
        slicer.sliced(),
        **{name: ("sum", column) for name, column in count_cols.items()},
    )


def _correlation_sql(x: str, y: str) -> str:
    has_variance = (
        f"stddev_pop({x}) >= {_MIN_STDDEV_SQL} AND stddev_pop({y}) >= {_MIN_STDDEV_SQL}"
    )
    return f"IF({has_variance}, try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})), NULL)"


def _include_all_features(features: DataFrame, summary: DataFrame) -> DataFrame:
    name_rows = [(name,) for name in FeatureColumns.of(features).numeric]
    return literal_rows(features.sparkSession, name_rows, "feature string").join(
        summary, "feature", "left"
    )
