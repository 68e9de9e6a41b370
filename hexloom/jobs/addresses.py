"""Address table jobs: compute distances to anchor cities and merge incremental CSV deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hexloom import presets
from hexloom.operators.anchors import compute_cell_distances, find_anchors
from hexloom.operators.deliveries import (
    ADDRESS_COLUMNS,
    get_invalid_records,
    get_valid_records,
    get_latest_addresses,
    parse_records,
)
from hexloom.runtime import run_concurrently, pin
from hexloom.sources.formats import write_csv, write_parquet
from hexloom.sources.stored import INITIAL_LOAD, AppendTable, SnapshotTable
from hexloom.sources.tables import read_table


def save_city_distances(
    spark: SparkSession,
    addresses_path: str,
    gazetteer_path: str,
    output_path: str,
    anchor_names: Sequence[str] = presets.ANCHOR_CITIES,
) -> DataFrame:
    """Write each address cell's anchor distances and nearest anchor to CSV, overwriting existing output."""
    points, anchors = run_concurrently(
        spark,
        [
            lambda: read_table(spark, "address_points", addresses_path),
            lambda: find_anchors(
                read_table(spark, "gazetteer", gazetteer_path), anchor_names
            ),
        ],
    )
    return write_csv(compute_cell_distances(points, anchors), output_path)


def ingest_delivery(
    spark: SparkSession, delivery_path: str, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write a delivery's valid records to a typed table and quarantine the invalid ones.

    Returns every record with its ``status``, read back from the two outputs.
    """
    records = pin(parse_records(read_table(spark, "address_csv", delivery_path)))
    valid_records, invalid_records = run_concurrently(
        spark,
        [
            lambda: write_parquet(get_valid_records(records), output_path),
            lambda: write_parquet(get_invalid_records(records), quarantine_path),
        ],
    )
    loaded_records = valid_records.selectExpr(
        "line_no", "'ok' AS status", *ADDRESS_COLUMNS
    )
    return loaded_records.unionByName(
        invalid_records.drop("csv_text"), allowMissingColumns=True
    )


class AddressStore:
    """Address table with one row per cell. Merges are atomic, so an interruption never leaves a partial update."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = SnapshotTable(spark, f"{path}/addresses")
        self.quarantine = AppendTable(spark, f"{path}/quarantine")

    def create(self, addresses: DataFrame) -> None:
        """Create the table from the deduplicated address rows if it doesn't exist."""
        self.table.replace(INITIAL_LOAD, addresses.select(*ADDRESS_COLUMNS).distinct())

    def merge(self, delivery_id: str, csv_records: DataFrame) -> None:
        """Upsert the latest valid record for each cell, replacing the whole row, and quarantine invalid records."""
        records = pin(parse_records(csv_records))
        run_concurrently(
            self.spark,
            [
                lambda: self.quarantine.append(
                    delivery_id, get_invalid_records(records)
                ),
                lambda: self.table.upsert(
                    delivery_id, get_latest_addresses(records).drop("line_no"), "hex_id"
                ),
            ],
        )
