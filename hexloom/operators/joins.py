"""Row-preserving left joins, and change detection between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.errors import InputError
from hexloom.functions.sql import ident


def attach(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_on: Sequence[str] | None = None,
) -> DataFrame:
    """Left join ``right``, appending its columns to those of ``left``. Null join keys never match.

    ``right_on`` names the right join keys if they differ; they are dropped from the result. A right column
    whose name collides with a left column gets the suffix ``_right``.
    """
    key_aliases = {name: f"_key_{i}" for i, name in enumerate(right_on or on)}
    left_cols = set(left.columns)
    renamed = right.toDF(
        *(
            key_aliases.get(name, f"{name}_right" if name in left_cols else name)
            for name in right.columns
        )
    )
    join_condition = " AND ".join(
        f"{ident(name)} = {alias}" for name, alias in zip(on, key_aliases.values())
    )
    return left.join(renamed, F.expr(join_condition), "left").drop(
        *key_aliases.values()
    )


def require_unique_key(df: DataFrame, key_cols: Sequence[str], table_name: str) -> None:
    """Raise ``InputError`` on a duplicate non-null key, since joining on it would multiply rows."""
    duplicates = df.groupBy(*key_cols).count().filter("count > 1").dropna().head(1)
    if duplicates:
        raise InputError(
            f"table {table_name}: {', '.join(key_cols)} = {duplicates[0][:-1]} occurs {duplicates[0][-1]} times"
        )


def with_upsert_outcome(
    after: DataFrame,
    before: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str] = (),
) -> DataFrame:
    """Mark each row of ``after`` as ``inserted``, ``updated`` or ``unchanged`` using a null-safe comparison.

    ``compare_cols`` restricts the comparison to the given columns.
    """
    values_sql = f"struct({', '.join(ident(name) for name in compare_cols or after.columns if name not in key_cols)})"
    joined = attach(
        after, before.selectExpr(*key_cols, f"{values_sql} AS _before"), key_cols
    )
    outcome_sql = f"CASE WHEN _before IS NULL THEN 'inserted' WHEN _before = {values_sql} THEN 'unchanged' ELSE 'updated' END"
    return joined.withColumn("outcome", F.expr(outcome_sql)).drop("_before")


def latest_per_key(df: DataFrame, key_col: str, version_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_col``. Aggregates map-side before the shuffle."""
    values_sql = ", ".join(ident(name) for name in df.columns if name != key_col)
    latest = df.groupBy(key_col).agg(
        F.expr(f"max_by(struct({values_sql}), {ident(version_col)}) AS _latest")
    )
    return latest.select(key_col, "_latest.*").selectExpr(*map(ident, df.columns))
