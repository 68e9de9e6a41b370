"""Queries on addresses, the census and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexloom.jobs.addresses import AddressStore, ingest_delivery
from hexloom.jobs.features import census_places, quarantine_prices, report_unknown_codes
from hexloom.operators import addresses, prices
from hexloom.operators.census import convert_counts_to_shares, find_unmatched_places
from hexloom.operators.deliveries import infer_column_types
from hexloom.operators.joins import with_upsert_outcome
from hexloom.runtime import run_concurrently, new_workspace
from hexloom.sources.stored import INITIAL_LOAD
from hexloom.sources.tables import Tables


def _load_hierarchy_and_census(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    raw_addresses, province_codes, census = Tables(spark, data_dir).open(
        "addresses", "province_codes", "census"
    )
    return addresses.build_address_hierarchy(raw_addresses, province_codes), census


def address_hierarchy(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each cell's province, county, district and neighbourhood. Report unknown codes, or raise if ``strict``."""
    tables = Tables(spark, data_dir)
    report_unknown_codes(tables, new_workspace(spark, "unknown-codes"), strict)
    return addresses.build_address_hierarchy(
        tables["addresses"], tables["province_codes"]
    )


def place_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each distinct place name to the closest census spelling that meets the similarity threshold."""
    return addresses.correct_place_names(*_load_hierarchy_and_census(spark, data_dir))


def approx_place_name_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match census spellings using a few blocking keys per name. Names with over two errors may stay uncorrected."""
    return addresses.correct_place_names(
        *_load_hierarchy_and_census(spark, data_dir), approximate=True
    )


def normalized_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's four place names, with province, county and district normalized to census spelling."""
    return addresses.normalize_addresses(*_load_hierarchy_and_census(spark, data_dir))


def district_corrections_within_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct district names by edit distance against the districts of the same county."""
    return addresses.correct_district_names(
        *_load_hierarchy_and_census(spark, data_dir)
    )


def unmatched_places_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report place names that still have no census match, with the reason, as candidates for new rewrite rules."""
    hierarchy, census = _load_hierarchy_and_census(spark, data_dir)
    return find_unmatched_places(
        addresses.normalize_addresses(hierarchy, census), census
    )


def census_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the census with each pair of yes/no counts converted to a share."""
    return convert_counts_to_shares(Tables(spark, data_dir)["census"])


def address_census_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join census features to each cell with an address, falling back to the district that shares its county's name."""
    return census_places(Tables(spark, data_dir))


def city_prices(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Compute mean prices per city, imputing missing values. Quarantine malformed rows, or raise if ``strict``."""
    raw_prices = Tables(spark, data_dir)["prices"]
    quarantine_path = new_workspace(spark, "unreadable-prices")
    mean_prices, _ = run_concurrently(
        spark,
        [
            lambda: prices.compute_city_prices(raw_prices),
            lambda: quarantine_prices(raw_prices, quarantine_path, strict),
        ],
    )
    return mean_prices


def address_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid records of a raw address delivery, and quarantine the invalid ones with a reason."""
    output_dir = new_workspace(spark, "address-delivery")
    source_path = Tables(spark, data_dir).path("address_csv")
    return ingest_delivery(
        spark, source_path, f"{output_dir}/addresses", f"{output_dir}/quarantine"
    )


def address_csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of a raw address delivery from all of its records."""
    return infer_column_types(Tables(spark, data_dir)["address_csv"])


def address_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the addresses, upsert the later delivery into them, and report each cell's upsert outcome."""
    initial_addresses, updates = Tables(spark, data_dir).open(
        "addresses", "address_csv"
    )
    store = AddressStore(spark, new_workspace(spark, "address-store"))
    store.create(initial_addresses)
    store.merge("address_csv", updates)
    return with_upsert_outcome(
        store.table.read(), store.table.read(as_of=INITIAL_LOAD), ["hex_id"]
    )
