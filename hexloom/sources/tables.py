"""Load Parquet or CSV input tables with schema validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hexloom import presets
from hexloom.errors import InputError
from hexloom.functions.sql import literal_rows
from hexloom.runtime import run_concurrently
from hexloom.sources import files
from hexloom.sources.formats import read_csv, write_csv
from hexloom.sources.schemas import SCHEMAS, TableSchema


def read_table(
    spark: SparkSession, table_name: str, path: str, schema: TableSchema | None = None
) -> DataFrame:
    """Read and validate a table: as CSV if ``path`` or its part files end in ``.csv``, otherwise as Parquet."""
    schema = schema or SCHEMAS[table_name]
    if not files.exists(spark, path):
        raise InputError(f"table {table_name}: nothing found at {path}")
    if path.endswith(".csv") or (
        not path.endswith(".parquet") and files.has_csv_parts(spark, path)
    ):
        alias_types = {
            alias: schema.types[name] for alias, name in schema.aliases.items()
        }
        return schema.conform(
            read_csv(spark, path, {**schema.types, **alias_types}), table_name
        )
    return schema.conform(spark.read.parquet(path), table_name)


class Tables:
    """A catalog of the input tables in a directory, each stored as ``<name>.parquet`` or ``<name>.csv``.

    Keyword arguments override the paths of individual tables. If there is no ``province_codes`` table,
    Ecuador's codes are used.
    """

    def __init__(self, spark: SparkSession, data_dir: str, **paths: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self._paths = paths
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if name == "province_codes" and name not in self:
                self._opened[name] = literal_rows(
                    self.spark, presets.PROVINCE_CODES.items(), SCHEMAS[name].ddl
                )
            else:
                self._opened[name] = read_table(self.spark, name, self.path(name))
        return self._opened[name]

    def path(self, name: str) -> str:
        path = self._find(name)
        if path is None:
            raise InputError(
                f"table {name}: neither {name}.parquet nor {name}.csv is in {self.folder}"
            )
        return path

    def open(self, *names: str) -> list[DataFrame]:
        """Load and validate several tables concurrently."""
        return run_concurrently(
            self.spark, (partial(self.__getitem__, name) for name in names)
        )

    def with_cell_prefix(self, prefix: str) -> Tables:
        """Return a catalog that reads cell-keyed tables from prefixed names, e.g. to select one of several grids."""
        prefixed_paths = {
            name: self.path(prefix + name)
            for name in ("train_cells", "test_cells", "addresses")
        }
        return Tables(self.spark, self.folder, **{**self._paths, **prefixed_paths})

    def export_csv(self, output_dir: str, *names: str) -> Tables:
        """Export the given tables to CSV and return a catalog that reads the exports instead of the originals."""
        csv_paths = {name: f"{output_dir}/{name}.csv" for name in names}
        source_dfs = self.open(*names)
        run_concurrently(
            self.spark,
            (
                partial(write_csv, df, path)
                for df, path in zip(source_dfs, csv_paths.values())
            ),
        )
        return Tables(self.spark, self.folder, **{**self._paths, **csv_paths})

    def _find(self, name: str) -> str | None:
        if name in self._paths:
            return self._paths[name]
        candidates = (f"{self.folder}/{name}.{suffix}" for suffix in ("parquet", "csv"))
        return next(
            (path for path in candidates if files.exists(self.spark, path)), None
        )
