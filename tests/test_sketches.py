import math
from collections import defaultdict

from hexloom.operators import sketches
from hexloom.plans import mobility, sql
from tests.helpers import assert_same_rows, connect_duckdb

INDEXED_PINGS_SQL = sql.get_reference_sql("index_pings_job")


def test_device_counts_are_exact_at_low_cardinality(spark, world):
    exact_sql = f"SELECT hex_id, count(*), count(DISTINCT [device_id]) FROM ({INDEXED_PINGS_SQL}) GROUP BY 1"
    assert_same_rows(
        mobility.approx_device_counts(spark, world),
        connect_duckdb(world).sql(exact_sql).fetchall(),
    )


def test_high_cardinality_estimate_is_accurate_and_ignores_order_and_duplicates(spark):
    unique_df = spark.range(300_000).selectExpr("'A' AS hex_id", "id AS device_id")
    shuffled_df = unique_df.union(unique_df.filter("device_id < 90000")).repartition(3)
    estimate, shuffled_estimate = (
        sketches.estimate_devices(pings).first().devices_estimate
        for pings in (unique_df.coalesce(1), shuffled_df)
    )
    assert estimate == shuffled_estimate
    assert abs(estimate / 300_000 - 1) < 0.04


def test_weekly_reach_counts_distinct_devices_in_seven_day_window(spark, world):
    exact_sql = f"""
        WITH dated AS (SELECT *, ping_time::DATE AS day FROM ({INDEXED_PINGS_SQL}))
        SELECT ends.hex_id, ends.day, count(*), count(DISTINCT [device_id])
        FROM (SELECT DISTINCT hex_id, day FROM dated) AS ends
        JOIN dated ON dated.hex_id = ends.hex_id AND ends.day - dated.day BETWEEN 0 AND 6
        GROUP BY 1, 2"""
    assert_same_rows(
        mobility.approx_weekly_reach(spark, world),
        connect_duckdb(world).sql(exact_sql).fetchall(),
    )


def test_dwell_quantiles_are_within_one_percent_rank_error(spark, world):
    durations_by_cell = defaultdict(list)
    for _, _, hex_id, _, duration, _ in (
        connect_duckdb(world).sql(sql.get_reference_sql("device_visits")).fetchall()
    ):
        durations_by_cell[hex_id].append(duration)
    durations_by_cell["crowded"] = [n * n for n in range(100_000)]
    hot_cell_df = spark.range(100_000).selectExpr(
        "'crowded' AS hex_id", "id * id AS duration_s"
    )
    estimates = (
        mobility.approx_median_dwell(spark, world)
        .union(sketches.estimate_dwell(hot_cell_df))
        .collect()
    )
    assert {row.hex_id: row.visits for row in estimates} == {
        hex_id: len(durations) for hex_id, durations in durations_by_cell.items()
    }
    for hex_id, n, *quantiles in estimates:
        sorted_durations = sorted(durations_by_cell[hex_id])
        for p, estimate in zip((0.5, 0.9), quantiles):
            min_rank = max(1, math.floor((p - 0.01) * n))
            max_rank = min(n, math.ceil((p + 0.01) * n) + 1)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )
