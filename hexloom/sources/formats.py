"""CSV I/O with lossless round trips, and sinks that return the written data as a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hexloom.functions.sql import ident
from hexloom.sources.files import require_safe_overwrite

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads an unquoted empty field as null regardless of nullValue. Setting nullValue to a sentinel that never
# occurs in the data preserves quoted empty fields as empty strings.
_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": "\ufdd0null\ufdd0",
}


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read RFC 4180 CSV files with a header, resolving columns by name.

    Columns in ``column_types`` use the given type. Any other column types are inferred from a full scan.
    The read fails if a value can't be parsed as its column's type.
    """
    column_types = column_types or {}
    dtypes = spark.read.options(**_READ_OPTIONS).csv(path).dtypes
    if any(name not in column_types for name, _ in dtypes):
        dtypes = (
            spark.read.options(**_READ_OPTIONS)
            .csv(path, inferSchema=True, samplingRatio=1.0)
            .dtypes
        )
    return read_csv_with_schema(
        spark,
        [path],
        [(name, column_types.get(name, inferred)) for name, inferred in dtypes],
    )


def read_csv_with_schema(
    spark: SparkSession, paths: list[str], dtypes: list[tuple[str, str]]
) -> DataFrame:
    """Read CSV files with an explicit schema. The read fails if a file's header doesn't match."""
    schema = ", ".join(f"{ident(name)} {dtype}" for name, dtype in dtypes)
    return spark.read.options(**_READ_OPTIONS).csv(
        paths, schema=schema, enforceSchema=False
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured with the CSV dialect that round-trips through ``read_csv``."""
    return df.write.options(**_CSV_DIALECT)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to a directory of CSV files with headers and read the directory back. ``mode`` may be ``append``."""
    require_safe_overwrite(df.sparkSession, path, df)
    csv_writer(df).csv(path, mode=mode)
    return read_csv_with_schema(df.sparkSession, [path], df.dtypes)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and read it back."""
    require_safe_overwrite(df.sparkSession, path, df)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
