"""Parquet tables updated one batch (delivery) at a time, with atomic, idempotent commits.

Both table types write a batch to a new directory, then commit it by replacing the manifest in a single rename.
An interrupted write leaves the batch either fully committed or not committed at all, and a batch that is
already in the manifest is skipped. Nothing is deleted: directories that the manifest doesn't reference
can be expired by the storage system's retention policy. Concurrent writers are not supported.

A table can be partitioned by a low-cardinality integer SQL expression, such as a hash bucket. Each partition
has its own subdirectory, so reads and writes can prune the partitions they don't need.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hexloom.errors import InputError
from hexloom.functions.sql import named_columns
from hexloom.runtime import pin_and_measure
from hexloom.sources import files

# ID of the batch that creates a table.
INITIAL_LOAD = "first-load"

_PARTITION_COL = "part_no"


def record_or_validate_settings(
    spark: SparkSession, path: str, **settings: Any
) -> None:
    """Save the settings used to build the tables under ``path``, or raise if they differ from those already saved."""
    saved_settings = files.read_json(spark, f"{path}/_settings.json", default=None)
    if saved_settings is None:
        files.write_json(spark, f"{path}/_settings.json", settings)
    elif saved_settings != settings:
        raise InputError(
            f"the tables in {path} were built with {saved_settings}, not with {settings}"
        )


def _folders_by_partition(folders: str | Mapping[str, str]) -> dict[int, str]:
    return (
        {0: folders}
        if isinstance(folders, str)
        else {int(partition): folder for partition, folder in folders.items()}
    )


class _StoredTable:
    def __init__(self, spark: SparkSession, path: str, part_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.part_by = part_by

    def deliveries(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return list(self._manifest()["folders"])

    def parts(self, batch_id: str) -> dict[int, str]:
        """Map each partition of a batch to its directory. An unpartitioned table has only partition 0."""
        return _folders_by_partition(self._manifest()["folders"][batch_id])

    def _commit(
        self,
        batch_id: str,
        df: DataFrame,
        unchanged_partitions: Mapping[int, str] | None = None,
    ) -> None:
        folders = self._manifest()["folders"]
        if batch_id in folders:
            return
        folder = folders[batch_id] = f"{len(folders):06d}-{uuid.uuid4().hex[:12]}"
        if self.part_by:
            partitioned_df = df.select(
                "*", *named_columns(**{_PARTITION_COL: self.part_by})
            ).hint("rebalance", _PARTITION_COL)
            partitioned_df.write.partitionBy(_PARTITION_COL).parquet(
                f"{self.path}/{folder}"
            )
            partition_dirs = files.glob_basenames(
                self.spark, f"{self.path}/{folder}/{_PARTITION_COL}=*"
            )
            folders[batch_id] = {
                **(unchanged_partitions or {}),
                **{
                    name.partition("=")[2]: f"{folder}/{name}"
                    for name in partition_dirs
                },
            }
        else:
            df.write.parquet(f"{self.path}/{folder}")
        manifest = {"schema": df.schema.jsonValue(), "folders": folders}
        files.write_json(self.spark, f"{self.path}/_manifest.json", manifest)

    def _read(self, deliveries: list[str], parts: Collection[int] | None) -> DataFrame:
        if not deliveries:
            raise InputError(f"no table has been stored at {self.path}")
        manifest = self._manifest()
        folders = [
            f"{self.path}/{folder}"
            for batch_id in deliveries
            for partition, folder in _folders_by_partition(
                manifest["folders"][batch_id]
            ).items()
            if parts is None or partition in parts
        ]
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *folders
        )

    def _manifest(self) -> dict:
        return files.read_json(
            self.spark, f"{self.path}/_manifest.json", default={"folders": {}}
        )


class AppendTable(_StoredTable):
    """An append-only table containing the union of all committed batches."""

    def append(self, batch_id: str, df: DataFrame) -> None:
        """Append ``df``, unless this batch has already been committed."""
        self._commit(batch_id, df)

    def read(self, *deliveries: str, parts: Collection[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), optionally limited to the partitions in ``parts``."""
        return self._read(list(deliveries) or self.deliveries(), parts)


class SnapshotTable(_StoredTable):
    """A versioned table in which each batch creates a new snapshot."""

    def replace(self, batch_id: str, df: DataFrame) -> None:
        """Commit ``df`` as the current snapshot, unless this batch has already been committed."""
        self._commit(batch_id, df)

    def upsert(self, batch_id: str, df: DataFrame, key: str) -> None:
        """Upsert ``df`` on ``key``, which must be non-null and must determine the partition.

        Partitions with no incoming rows are neither read nor rewritten; the new snapshot reuses their files.
        """
        committed_ids = self.deliveries()
        unchanged_partitions = {}
        if committed_ids and batch_id not in committed_ids:
            df, metrics = pin_and_measure(df, parts=f"collect_set({self.part_by or 0})")
            changed_partitions = metrics["parts"] if self.part_by else [0]
            unchanged_partitions = {
                partition: folder
                for partition, folder in self.parts(committed_ids[-1]).items()
                if partition not in changed_partitions
            }
            df = (
                self.read(parts=changed_partitions)
                .join(df.select(key), key, "left_anti")
                .unionByName(df)
            )
        self._commit(batch_id, df, unchanged_partitions)

    def read(
        self, as_of: str | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the snapshot at batch ``as_of`` (default: latest), optionally limited to the partitions in ``parts``."""
        return self._read([as_of] if as_of else self.deliveries()[-1:], parts)
