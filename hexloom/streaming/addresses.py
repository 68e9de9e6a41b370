"""Streaming enrichment of address records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from hexloom.operators.addresses import build_address_hierarchy
from hexloom.operators.anchors import (
    Anchor,
    nullify_invalid_coordinates,
    with_anchor_distances,
)
from hexloom.operators.deliveries import (
    get_invalid_records,
    get_latest_addresses,
    parse_records,
)
from hexloom.operators.joins import latest_per_key
from hexloom.runtime import run_concurrently, pin
from hexloom.sources.schemas import SCHEMAS
from hexloom.sources.stored import AppendTable, SnapshotTable
from hexloom.streaming.base import StreamJob, foreach_batch_writer


class AddressEnricher(StreamJob):
    """Maintains each cell's place names and closest city from its latest valid record (highest ``line_no``)."""

    schema = SCHEMAS["address_csv"].ddl

    def __init__(
        self,
        spark: SparkSession,
        landing_path: str,
        output_path: str,
        province_codes: DataFrame,
        anchors: Sequence[Anchor],
    ):
        super().__init__(spark, landing_path, output_path)
        self.province_codes = province_codes
        self.anchors = anchors
        self.table = SnapshotTable(spark, f"{output_path}/addresses")
        self.quarantine = AppendTable(spark, f"{output_path}/quarantine")

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"addresses": foreach_batch_writer(parse_records(stream_df), self.apply)}

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        batch_df = pin(batch_df)
        run_concurrently(
            self.spark,
            [
                lambda: self.quarantine.append(batch_id, get_invalid_records(batch_df)),
                lambda: self.table.replace(
                    batch_id, self._merged(get_latest_addresses(batch_df))
                ),
            ],
        )

    def _merged(self, addresses: DataFrame) -> DataFrame:
        distances_df = with_anchor_distances(
            nullify_invalid_coordinates(addresses), self.anchors
        )
        hierarchy_df = build_address_hierarchy(
            distances_df, self.province_codes, keep=["line_no", "closest_city"]
        )
        enriched_df = hierarchy_df.selectExpr("* EXCEPT (closest_city)", "closest_city")
        if not self.table.deliveries():
            return enriched_df
        return latest_per_key(
            self.table.read().unionByName(enriched_df), "hex_id", "line_no"
        )

    def read(self) -> DataFrame:
        return self.table.read()
