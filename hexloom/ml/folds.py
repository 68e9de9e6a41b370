"""Assign labelled cells to validation folds. Cells are ordered by ``hex_id``, because tables have no row order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hexloom.operators.slices import RangeSlicer

FOLDS = 5

# Sentinel that matches no row, so holding it out trains on all rows.
NO_FOLD = -1


def contiguous_folds(cells: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add ``row_no`` and ``fold``. Each fold is a contiguous range of rows; the first folds take the remainder.

    Neighbouring cells mostly share a fold, so a model is evaluated on areas that it wasn't trained on.
    """
    row_count = cells.count()
    size, remainder = divmod(row_count, num_folds)
    fold_sql = f"IF(row_no < {remainder * (size + 1)}, row_no DIV {size + 1}, (row_no - {remainder}) DIV {max(size, 1)})"
    return (
        RangeSlicer(cells, [], ["hex_id"], row_count)
        .numbered("row_no")
        .selectExpr("*", f"int({fold_sql}) AS fold")
    )


def interleaved_folds(cells: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Add ``row_no`` and ``fold``, assigning rows round-robin so that every fold covers the whole map."""
    return (
        RangeSlicer(cells, [], ["hex_id"])
        .numbered("row_no")
        .selectExpr("*", f"int(row_no % {num_folds}) AS fold")
    )
