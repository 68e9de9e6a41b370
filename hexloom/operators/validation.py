"""Pre-run data quality checks that count the rows a run would reject, drop or leave unmatched."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.functions.sql import ident, named_columns
from hexloom.functions.validity import (
    is_not_true,
    has_valid_coordinates,
    has_valid_timestamp,
)
from hexloom.operators.addresses import PROVINCE_CODE_COL
from hexloom.operators.census import DENSITY_COL
from hexloom.operators.prices import has_malformed_price


def build_input_report(
    pings: DataFrame,
    addresses: DataFrame,
    province_codes: DataFrame,
    census: DataFrame,
    prices: DataFrame,
    train_cells: DataFrame,
    test_cells: DataFrame,
) -> DataFrame:
    """Return one row per table and check, with ``total_rows`` and ``bad_rows``. An input row may fail several checks."""
    address_cells = (
        addresses.select("hex_id").distinct().selectExpr("hex_id", "true AS addressed")
    )
    flagged_addresses = _count_row_copies(addresses).join(
        province_codes.selectExpr(f"code AS {PROVINCE_CODE_COL}", "true AS known"),
        PROVINCE_CODE_COL,
        "left",
    )
    flagged_test_cells = test_cells.join(
        train_cells.selectExpr("hex_id", "true AS labelled"), "hex_id", "left"
    )
    invalid_coords = is_not_true(has_valid_coordinates())
    invalid_timestamp = is_not_true(has_valid_timestamp())
    missing_address = F.isnull("addressed")
    is_labelled = F.col("labelled")
    reports = (
        _run_checks(
            "pings",
            _count_row_copies(pings),
            unlocated=invalid_coords,
            untimed=invalid_timestamp,
            no_device=F.isnull("device_id"),
        ),
        _run_checks(
            "addresses",
            flagged_addresses,
            unlocated=invalid_coords,
            unknown_code=F.expr(f"{PROVINCE_CODE_COL} IS NOT NULL AND known IS NULL"),
        ),
        _run_checks("census", census, no_density=F.isnull(DENSITY_COL)),
        _run_checks("prices", prices, bad_number=has_malformed_price(prices)),
        _run_checks(
            "train_cells",
            train_cells.join(address_cells, "hex_id", "left"),
            no_address=missing_address,
        ),
        _run_checks(
            "test_cells",
            flagged_test_cells.join(address_cells, "hex_id", "left"),
            no_address=missing_address,
            also_in_train=is_labelled,
        ),
    )
    return reduce(DataFrame.union, reports)


def _count_row_copies(df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding each row's occurrence count as ``_copies``."""
    return df.groupBy(*map(ident, df.columns)).agg(*named_columns(_copies="count(*)"))


def _run_checks(table_name: str, df: DataFrame, **checks: Column) -> DataFrame:
    """Run all of a table's checks in one pass. If ``df`` has ``_copies``, also report duplicates as ``repeated``."""
    weight = F.col("_copies") if "_copies" in df.columns else F.lit(1)
    failure_counts = {
        name: F.sum(F.when(is_invalid, weight)) for name, is_invalid in checks.items()
    }
    if "_copies" in df.columns:
        failure_counts["repeated"] = F.sum(weight - 1)
    totals = df.agg(
        F.sum(weight).alias("total"),
        *(count.alias(name) for name, count in failure_counts.items()),
    )
    return totals.unpivot(
        "total", list(failure_counts), "check_name", "bad"
    ).selectExpr(
        f"'{table_name}' AS table_name",
        "check_name",
        "coalesce(total, 0) AS total_rows",
        "coalesce(bad, 0) AS bad_rows",
    )
