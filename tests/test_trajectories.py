import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest

from hexloom.operators import mobility, trajectories
from hexloom.operators.slices import SLICE_COL, RangeSlicer
from tests import brute_force
from tests.helpers import assert_same_rows, table
from tests.world import EDGE_CASE_TEXTS

PINGS_SCHEMA = "device_id long, timestamp_s long, hex_id string"

EXAMPLE_PINGS = [
    *[
        (1, timestamp_s, cell)
        for cell, timestamp_s in zip("AABAA", (0, 60, 100, 400, 450))
    ],
    (2, 10, "A"),
    (2, 40, "C"),
    (3, 5, "D"),
    (4, 0, "B"),
    (4, 20, "B"),
    (4, 20, "B"),
    (None, 0, "A"),
    (None, 999, "A"),
]


def make_slice_boundary_pings(seed: int, copies: int) -> list[tuple]:
    """Generate trajectories that cover every slice boundary case."""
    rng = random.Random(seed)
    pings = [(1, rng.randrange(400), rng.choice("ABC")) for _ in range(500)]
    pings += [
        (2, timestamp_s, "A" if timestamp_s < 390 else "B")
        for timestamp_s in range(400)
    ]
    pings += [(3, timestamp_s, "A") for timestamp_s in range(300)]
    pings += [
        (4, min(timestamp_s, 20), f"cell {timestamp_s // 2}")
        for timestamp_s in range(400)
    ]
    pings += [
        (5, timestamp_s, "AB"[timestamp_s // 70 % 2]) for timestamp_s in range(400)
    ] + [(5, 399, "B")] * 2
    pings += [
        (n, rng.randrange(4), rng.choice("AB"))
        for n in range(10, 90)
        for _ in range(rng.randint(1, 5))
    ]
    pings += [(1, 399, "B"), (3, 150, "A"), (6, 7, "A")] * copies
    return pings + [
        (1, None, "A"),
        (1, -1, "A"),
        (1, 4_000_000_000, "A"),
        (None, 5, "A"),
    ]


def test_mobility_profile_on_small_example(spark):
    expected = [("A", 3, 50.0), ("B", 2, 20.0), ("C", 1, None), ("D", 1, None)]
    assert_same_rows(
        mobility.mobility_profile(table(spark, EXAMPLE_PINGS, PINGS_SCHEMA)), expected
    )


def test_scoped_profile_ignores_out_of_scope_pings(spark):
    scoped_pings = table(spark, EXAMPLE_PINGS, PINGS_SCHEMA).selectExpr(
        "*", "hex_id AS scope"
    )
    expected = [("A", 3, 450.0), ("B", 2, 10.0), ("C", 1, None), ("D", 1, None)]
    assert_same_rows(
        mobility.mobility_profile(scoped_pings, ["scope"]).drop("scope"), expected
    )


def test_summarise_dwell_accepts_custom_aggregation(spark):
    min_dwell_df = mobility.summarise_dwell(
        table(spark, EXAMPLE_PINGS, PINGS_SCHEMA),
        lambda df: df.groupBy("hex_id").min("duration_s"),
    )
    assert_same_rows(min_dwell_df, [("A", 30), ("B", 0)])


@pytest.mark.parametrize(("seed", "copies"), [(1, 0), (2, 2), (3, 400), (4, 12_000)])
def test_sliced_trajectory_visits_match_brute_force(spark, small_slices, seed, copies):
    pings = make_slice_boundary_pings(seed, copies)
    assert_same_rows(
        trajectories.visits(table(spark, pings, PINGS_SCHEMA), numbered=True),
        brute_force.visits(pings),
    )


@pytest.mark.parametrize("copies", [0, 400])
def test_sliced_trajectories_preserve_all_cell_transitions(spark, small_slices, copies):
    pings = make_slice_boundary_pings(5, copies)
    sorted_pings = sorted(pings[:-4])
    transition_counts = Counter(
        (a[2], b[2]) for a, b in pairwise(sorted_pings) if a[0] == b[0] and a[2] != b[2]
    )
    flows = trajectories.cell_flows(table(spark, pings, PINGS_SCHEMA))
    assert_same_rows(
        flows.select("from_hex_id", "to_hex_id", "moves"),
        [(*pair, n) for pair, n in transition_counts.items()],
    )


@pytest.mark.parametrize(
    "second", ["id", "IF(id % 3 = 0, 5, id)"], ids=["busy device", "repeated ping"]
)
def test_window_partition_size_is_bounded_under_device_skew(spark, second):
    pings = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS device_id", f"{second} AS timestamp_s"
    )
    slicer = RangeSlicer(pings, ["device_id"], ["timestamp_s"], min_rows=1000)
    slice_sizes = (
        slicer.sliced_keys()
        .groupBy("device_id", SLICE_COL)
        .agg({"*": "count", "copies": "sum"})
        .toPandas()
    )
    assert slice_sizes["count(1)"].max() < 30_000
    assert slice_sizes["sum(copies)"].sum() == 600_000


def test_running_aggregates_with_null_groups_and_edge_case_keys(spark):
    rng = random.Random(9)
    names = [f"{rng.choice(EDGE_CASE_TEXTS)}{n}" for n in range(300)]
    rows = [
        (group, name, rng.randrange(-5, 9))
        for group in ("a", None)
        for name in [None, *sorted(names)]
    ]
    expected = []
    for group in ("a", None):
        group_rows = [row for row in rows if row[0] == group]
        values = [row[2] for row in group_rows]
        expected += [
            (*row, *aggregates)
            for row, *aggregates in zip(
                group_rows, accumulate(values), accumulate(values, max)
            )
        ]
    slicer = RangeSlicer(
        table(spark, rng.sample(rows, len(rows)), "kind string, name string, n long"),
        ["kind"],
        ["name"],
    )
    assert slicer.splits_any
    assert_same_rows(
        slicer.running(slicer.sliced(), total=("sum", "n"), most=("max", "n")).drop(
            SLICE_COL
        ),
        expected,
    )
