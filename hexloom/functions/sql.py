"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Matches quotes, escapes, Spark variable substitution, and the ``SQLTransformer`` placeholder.
_SPECIAL = re.compile(r"['\\$]|__THIS__")


def ident(name: str) -> str:
    """Quote a column name so that dots, dashes and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Return an exact SQL literal for ``value``. Strings with special characters are hex-encoded to avoid escaping."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        is_safe = value.isprintable() and not _SPECIAL.search(value)
        return f"'{value}'" if is_safe else f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"CAST('{value}' AS DOUBLE)"
        )
    return str(value)


def array_of(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def constant(value: list | dict, data_type: str) -> str:
    """Return SQL for a lookup table of nested lists and dicts, which Spark parses once during query planning."""
    return f"from_json({literal(json.dumps(value))}, '{data_type}')"


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns from ``name="sql"`` pairs, for use in ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS {ident(name)}") for name, sql in expressions.items()]


def finite_or_null(name: str) -> str:
    """Return SQL that casts a numeric column to double, replacing NaN and infinite values with null."""
    return (
        f"IF(abs(double({ident(name)})) < double('inf'), double({ident(name)}), NULL)"
    )


def with_formula(
    df: DataFrame, steps: Sequence[Mapping[str, str]], **results: str
) -> DataFrame:
    """Add the ``results`` columns to ``df``, computed from intermediate columns that are then dropped.

    Each step maps column names to SQL and may reference columns from earlier steps. Spark evaluates each
    intermediate once per row, whereas a single nested expression would re-evaluate it at every use.
    """
    passthrough_cols = [ident(name) for name in df.columns if name not in results]
    for step in steps:
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in step.items()))
    return df.selectExpr(
        *passthrough_cols, *(f"{sql} AS {ident(name)}" for name, sql in results.items())
    )


def with_optimizer_barrier(df: DataFrame, name: str) -> DataFrame:
    """Prevent the optimizer from pushing downstream filters and join keys into the formula that computes a column.

    Pushdown inlines every intermediate, so the expression grows exponentially with the number of steps. It stops
    at a generator, so the column is wrapped in a single-row ``explode``.
    """
    other_cols = [ident(col_name) for col_name in df.columns if col_name != name]
    return df.selectExpr(*other_cols, f"explode(array({ident(name)})) AS {ident(name)}")


def codegen_split(sql: str) -> str:
    """Wrap an expression in a no-op that makes Spark codegen start a new method.

    The JVM doesn't JIT-compile methods over 8,000 bytes, so a long formula runs many times faster when split.
    """
    return f"transform(array({sql}), _same -> _same)[0]"


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few rows of numbers and strings, such as fold scores."""
    structs = array_of(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"SELECT inline(CAST({structs} AS ARRAY<STRUCT<{schema}>>))")
