"""Tests for physical plan properties that matter at scale but aren't visible in query results."""

import re
import time

import pytest

from hexloom.operators.mobility import distinct_cell_devices, compute_hourly_presence
from hexloom.operators.pings import join_cells
from hexloom.operators.slices import RangeSlicer
from hexloom.plans import mobility, places, spatial
from hexloom.runtime import prepare_lookup_table
from tests.helpers import (
    assert_same_rows,
    expected_rows,
    simulate_executor_loss,
    explain_plan,
)

# The JVM doesn't JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8000


def test_ping_scan_uses_predicate_pushdown_and_column_pruning(spark, world):
    plan = explain_plan(mobility.approx_device_counts(spark, world))
    assert "GreaterThanOrEqual(lat,-90.0)" in plan
    assert "ReadSchema: struct<device_id:bigint,lat:double,lon:double>" in plan


@pytest.mark.parametrize(
    "query",
    [
        mobility.h3_cell_index,
        mobility.device_visits,
        spatial.city_distance_band_activity,
    ],
)
def test_per_ping_codegen_fits_jit_limit_and_avoids_python_udfs(
    spark, world, small_slices, settings, query
):
    settings({"spark.sql.adaptive.enabled": "false"})
    result = query(spark, world)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", explain_plan(result, "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
    assert "Python" not in explain_plan(result)


def test_planning_is_fast_with_thousands_of_range_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "4000"})
    numbered = RangeSlicer(spark.range(200_000), [], ["id"]).numbered("position")
    start_time = time.monotonic()
    explain_plan(numbered)
    assert time.monotonic() - start_time < 20


def test_name_matching_uses_equi_join(spark, world):
    plan = explain_plan(places.place_name_corrections(spark, world))
    assert "SortMergeJoin" in plan and not re.search("Cartesian|NestedLoop", plan)


def test_top_cells_are_limited_before_shuffle(spark, world):
    assert re.search(
        r"row_number\(\), 20, Partial",
        explain_plan(spatial.top_cells_per_city(spark, world)),
    )


def test_aqe_splits_skewed_cell_in_shuffle_join(spark, no_broadcasts, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    pings = spark.range(200_000).selectExpr(
        "string(IF(id % 2 = 0, 0, id % 999)) AS hex_id", "id AS device_id"
    )
    cell_devices = distinct_cell_devices(
        join_cells(
            pings,
            prepare_lookup_table(spark.range(999).selectExpr("string(id) AS hex_id")),
        )
    )
    counts = cell_devices.groupBy("hex_id").count()
    assert len(counts.collect()) == 999
    assert "skew=true" in explain_plan(counts)


def test_result_is_correct_after_losing_shuffle_output_and_cached_blocks(
    spark, world, small_slices
):
    flows = mobility.cell_flows(spark, world)
    simulate_executor_loss(spark)
    assert_same_rows(flows, expected_rows("cell_flows", world))


def test_hourly_presence_sizes_partitions_by_hour_count_and_avoids_device_hour_shuffle(
    spark,
):
    day_visits = spark.range(250_000).selectExpr(
        "'a' AS hex_id", "id AS device_id", "0L AS start_s", "86400L AS duration_s"
    )
    device_shuffles = re.findall(
        r"hashpartitioning\((.*device_id.*), (\d+)\)",
        explain_plan(compute_hourly_presence(day_visits)),
    )
    assert [
        ("local_hour" in keys, int(num_partitions))
        for keys, num_partitions in device_shuffles
    ] == [(False, 12)]
