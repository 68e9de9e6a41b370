"""Jobs that build the feature table from the input tables and refresh it incrementally."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation

from hexloom.errors import InputError
from hexloom.functions.grid import require_grid
from hexloom.functions.sql import named_columns
from hexloom.operators.addresses import (
    build_address_hierarchy,
    normalize_addresses,
    find_unknown_province_codes,
)
from hexloom.operators.anchors import compute_cell_distances, find_anchors
from hexloom.operators.census import PLACE_KEY, match_census, convert_counts_to_shares
from hexloom.operators.deliveries import get_latest_addresses, parse_records
from hexloom.operators.features import assemble_features, union_train_test_cells
from hexloom.operators.joins import require_unique_key
from hexloom.operators.mobility import mobility_profile
from hexloom.operators.pings import materialise_cell_pings
from hexloom.operators.prices import compute_city_prices, has_malformed_price
from hexloom.presets import LABEL, RESOLUTION
from hexloom.runtime import run_concurrently, pin
from hexloom.sources.formats import write_csv, write_parquet
from hexloom.sources.stored import INITIAL_LOAD, SnapshotTable
from hexloom.sources.tables import Tables, read_table

logger = logging.getLogger(__name__)

# Inputs to the feature table other than pings and the gazetteer.
SIDE_TABLES = (
    "train_cells",
    "test_cells",
    "addresses",
    "province_codes",
    "census",
    "prices",
    "quality_of_life",
)


def report_unknown_codes(
    tables: Tables, report_path: str, strict: bool = False
) -> None:
    """Write a report of addresses with an unknown province code. With ``strict``, fail if there are any."""
    rows = find_unknown_province_codes(*tables.open("addresses", "province_codes"))
    _quarantine_rows(
        rows, report_path, "addresses have an unknown province code", strict
    )


def quarantine_prices(
    prices: DataFrame, quarantine_path: str, strict: bool = False
) -> None:
    """Quarantine rows with a malformed price. With ``strict``, fail if there are any."""
    _quarantine_rows(
        prices.filter(has_malformed_price(prices)),
        quarantine_path,
        "price rows are unreadable",
        strict,
    )


def _quarantine_rows(rows: DataFrame, path: str, reason: str, strict: bool) -> None:
    observation = Observation()
    write_parquet(rows.observe(observation, *named_columns(rows="count(*)")), path)
    if row_count := observation.get["rows"]:
        if strict:
            raise InputError(f"{row_count} {reason}; see {path}")
        logger.warning("%d %s; see %s", row_count, reason, path)


def census_places(tables: Tables, addresses: DataFrame | None = None) -> DataFrame:
    """Return normalized place names and census features for each address cell. Fails on duplicate census keys."""
    province_codes, census = tables.open("province_codes", "census")
    hierarchy = build_address_hierarchy(
        tables["addresses"] if addresses is None else addresses, province_codes
    )
    places, _ = run_concurrently(
        tables.spark,
        [
            lambda: normalize_addresses(hierarchy, census),
            lambda: require_unique_key(census, PLACE_KEY, "census"),
        ],
    )
    return match_census(places, convert_counts_to_shares(census))


def get_validated_cells(tables: Tables, resolution: int, grid: str) -> DataFrame:
    """Return the train and test cells. Fails if none belongs to the grid, since no ping could be joined to them."""
    cells = union_train_test_cells(*tables.open("train_cells", "test_cells"))
    require_grid(cells, resolution, grid)
    return cells


def compute_features(
    tables: Tables,
    cells: DataFrame | None = None,
    resolution: int = RESOLUTION,
    grid: str = "equal_area",
    profile: DataFrame | Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Compute features from the raw tables for ``cells``, which defaults to the train and test cells.

    If a mobility ``profile`` is given, no pings are read. A callable is evaluated concurrently with the other features.
    """

    def get_cells() -> DataFrame:
        validated_cells = get_validated_cells(tables, resolution, grid)
        return validated_cells if cells is None else cells

    def get_profile() -> DataFrame:
        if profile is None:
            return pin(
                mobility_profile(
                    materialise_cell_pings(tables["pings"], resolution, grid)
                )
            )
        return profile() if callable(profile) else profile

    return _build_feature_table(tables, get_cells, tables["addresses"], get_profile)


def save_feature_table(
    tables: Tables,
    profile_path: str,
    distances_path: str,
    output_path: str,
    rejects_folder: str,
    strict: bool = False,
    resolution: int = RESOLUTION,
    grid: str = "equal_area",
) -> DataFrame:
    """Join the input tables to the saved profile and distances, and write the result to CSV.

    Rows with unknown province codes or malformed prices are written to ``rejects_folder``. With ``strict``, either
    fails the job before existing output is overwritten. A profile or cell list that doesn't match the given grid
    fails it in the same way, regardless of ``strict``.
    """
    spark = tables.spark
    tables.open(*SIDE_TABLES)
    profile = read_table(spark, "mobility_profile", profile_path)
    features, *_ = run_concurrently(
        spark,
        [
            lambda: _build_feature_table(
                tables,
                cells=lambda: get_validated_cells(tables, resolution, grid),
                addresses=tables["addresses"],
                profile=lambda: profile,
                distances=lambda: read_table(spark, "city_distances", distances_path),
            ),
            lambda: require_grid(profile, resolution, grid),
            lambda: report_unknown_codes(
                tables, f"{rejects_folder}/unknown_codes", strict
            ),
            lambda: quarantine_prices(
                tables["prices"], f"{rejects_folder}/unreadable_prices", strict
            ),
        ],
    )
    return write_csv(features, output_path)


def _build_feature_table(
    tables: Tables,
    cells: Callable[[], DataFrame],
    addresses: DataFrame,
    profile: Callable[[], DataFrame],
    distances: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Prepare the feature table's six independent inputs concurrently, then join them."""

    def compute_distances() -> DataFrame:
        return pin(compute_cell_distances(addresses, find_anchors(tables["gazetteer"])))

    def load_quality_of_life() -> DataFrame:
        require_unique_key(tables["quality_of_life"], ["city"], "quality_of_life")
        return tables["quality_of_life"]

    input_loaders = [
        cells,
        lambda: census_places(tables, addresses),
        profile,
        distances or compute_distances,
        load_quality_of_life,
        lambda: compute_city_prices(tables["prices"]),
    ]
    return assemble_features(*run_concurrently(tables.spark, input_loaders))


class FeatureStore:
    """Persisted feature table that is updated incrementally from address deliveries."""

    def __init__(self, tables: Tables, path: str):
        self.tables = tables
        self.table = SnapshotTable(tables.spark, path)

    def create(self, resolution: int = RESOLUTION, grid: str = "equal_area") -> None:
        """Create the feature table if it doesn't exist."""
        self.table.replace(
            INITIAL_LOAD,
            compute_features(self.tables, resolution=resolution, grid=grid),
        )

    def refresh(self, delivery_id: str, csv_records: DataFrame) -> None:
        """Recompute and upsert the delivery's cells. Labels and mobility features are reused, so no pings are read."""
        addresses = pin(get_latest_addresses(parse_records(csv_records)))
        affected_rows = self.table.read().join(
            addresses.select("hex_id"), "hex_id", "left_semi"
        )
        refreshed_rows = _build_feature_table(
            self.tables,
            cells=lambda: affected_rows.select("hex_id", LABEL, "train"),
            addresses=addresses,
            profile=lambda: affected_rows.select(
                "hex_id", "devices_count", "duration_s"
            ).distinct(),
        )
        self.table.upsert(delivery_id, refreshed_rows, "hex_id")
