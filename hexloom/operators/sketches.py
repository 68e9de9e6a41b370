"""Approximate aggregations with bounded memory per cell. Each needs one shuffle of sketches, whereas the exact
version shuffles every (cell, device) pair.

Distinct devices are counted with theta sketches, which retain the smallest hashes. A sketch is exact until it reaches
capacity, and depends only on the set of devices, not on row order or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hexloom.functions.sql import named_columns
from hexloom.functions.validity import has_valid_timestamp, utc_date

# 2^13 hashes: at most 64 KiB per sketch, and a standard error of 1.1% beyond that many devices.
SKETCH_BITS = 13


def _aggregate_sketches(pings: DataFrame, *group_cols: str) -> DataFrame:
    return pings.groupBy(*group_cols).agg(
        *named_columns(
            ping_count="count(*)",
            devices=f"theta_sketch_agg(device_id, {SKETCH_BITS})",
            has_unknown_device="bool_or(device_id IS NULL)",
        )
    )


_DEVICE_ESTIMATE_SQL = "theta_sketch_estimate(devices) + bigint(has_unknown_device)"


def estimate_devices(pings: DataFrame) -> DataFrame:
    """Compute the exact ping count and approximate distinct device count per cell."""
    return _aggregate_sketches(pings, "hex_id").selectExpr(
        "hex_id", "ping_count", f"{_DEVICE_ESTIMATE_SQL} AS devices_estimate"
    )


def build_daily_summaries(pings: DataFrame) -> DataFrame:
    """Build one mergeable summary per cell and UTC day."""
    return _aggregate_sketches(
        pings.filter(has_valid_timestamp()).withColumn("ping_date", utc_date()),
        "hex_id",
        "ping_date",
    )


def estimate_weekly_reach(summaries: DataFrame, window_days: int = 7) -> DataFrame:
    """For each cell and day with pings, count pings and estimate distinct devices over the ``window_days`` ending that day."""
    exploded = summaries.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS age"
    ).selectExpr("* EXCEPT (ping_date)", "date_add(ping_date, age) AS ping_date")
    merged = exploded.groupBy("hex_id", "ping_date").agg(
        *named_columns(
            week_pings="sum(ping_count)",
            devices=f"theta_union_agg(devices, {SKETCH_BITS})",
            has_unknown_device="bool_or(has_unknown_device)",
            youngest="min(age)",
        )
    )
    return merged.filter("youngest = 0").selectExpr(
        "hex_id", "ping_date", "week_pings", f"{_DEVICE_ESTIMATE_SQL} AS week_devices"
    )


def estimate_dwell(visits_df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Count visits per cell and estimate their median and 90th percentile duration to within ``rank_error``."""
    quantiles_sql = (
        f"percentile_approx(duration_s, array(0.5D, 0.9D), {round(1 / rank_error)})"
    )
    summary = visits_df.groupBy("hex_id").agg(
        *named_columns(visits="count(*)", quantiles=quantiles_sql)
    )
    return summary.selectExpr(
        "hex_id",
        "visits",
        "double(quantiles[0]) AS median_s",
        "double(quantiles[1]) AS p90_s",
    )
