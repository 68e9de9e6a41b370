"""Helpers for comparing results and reading the shared test tables."""

from __future__ import annotations

import io
import math
import os
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hexloom.plans.sql import get_reference_sql


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``input_dir``."""
    connection = duckdb.connect(config={"memory_limit": "6GB", "temp_directory": ""})
    for path in Path(input_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
    return connection


def expected_rows(query: str, input_dir: str) -> list[tuple]:
    return connect_duckdb(input_dir).sql(get_reference_sql(query)).fetchall()


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Add a failing assertion to ``df`` so that the job evaluating it raises an error."""
    return df.where("assert_true(spark_partition_id() < 0, 'stopped') IS NULL")


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow so that Spark can rescan it without calling Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the system time zone."""
    columns = [
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance=1e-8,
):
    """Assert that the rows match in any order, comparing floats within a relative and absolute tolerance."""
    actual_sorted, expected_sorted = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_sorted, expected_sorted):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_sorted) == len(
        expected_sorted
    ), f"got {len(actual_sorted)} rows, expected {len(expected_sorted)}"


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_key = [repr(value) for value in row if not isinstance(value, (float, list))]
    return (
        exact_key,
        [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ],
        repr(row),
    )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as if every executor had been replaced."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
