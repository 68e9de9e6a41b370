import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from hexloom.operators import centrality
from hexloom.operators.centrality import compute_flow_centrality
from hexloom.operators.nearest import (
    SiteIndex,
    find_nearest_labelled_cells,
    find_nearest_places,
)
from hexloom.operators.spreading import propagate_labels
from hexloom.operators.zones import label_connected_zones
from hexloom.plans import mobility, spatial, sql
from tests import brute_force
from tests.brute_force import make_cell_id
from tests.helpers import assert_same_rows, data_dir, connect_duckdb, table

LABELLED_SCHEMA = "hex_id string, cost_of_living double"
PLACES_SCHEMA = "name string, lat double, lon double, priority int"


def make_cell_table(spark, cells):
    return table(spark, [(hex_id,) for hex_id in cells], "hex_id string")


@pytest.fixture(scope="module")
def shared():
    return connect_duckdb(data_dir("sf0.01"))


def test_connected_zones_span_multiple_tiles(spark, no_broadcasts):
    rng = random.Random(1)
    cells = {
        make_cell_id(q, r)
        for q in range(-20, 20)
        for r in range(-20, 20)
        if rng.random() < 0.5
    }
    cells |= {make_cell_id(q, 40) for q in range(-300, 300)} | {
        make_cell_id(5000, 5000)
    }
    assert_same_rows(
        label_connected_zones(make_cell_table(spark, cells), tile=4),
        brute_force.find_connected_zones(cells).items(),
    )


def test_busy_zones(spark, shared):
    devices_by_cell = defaultdict(set)
    for device_id, *_, hex_id in shared.sql(
        sql.get_reference_sql("index_pings_job")
    ).fetchall():
        devices_by_cell[hex_id].add(device_id)
    zone_by_cell = brute_force.find_connected_zones(
        {hex_id for hex_id, devices in devices_by_cell.items() if len(devices) >= 3}
    )
    zone_sizes = Counter(zone_by_cell.values())
    devices_by_zone = defaultdict(set)
    for hex_id, zone in zone_by_cell.items():
        devices_by_zone[zone] |= devices_by_cell[hex_id]
    expected = [
        (hex_id, zone, zone_sizes[zone], len(devices_by_zone[zone]))
        for hex_id, zone in zone_by_cell.items()
    ]
    assert_same_rows(spatial.busy_zones(spark, data_dir("sf0.01")), expected)


def test_labels_propagate_across_multiple_tiles_and_passes(spark):
    rng = random.Random(2)
    cells = {
        make_cell_id(q, r)
        for q in range(-12, 12)
        for r in range(-12, 12)
        if rng.random() < 0.75
    } | {make_cell_id(99, 99)}
    labels = {
        hex_id: rng.random()
        for hex_id in rng.sample(sorted(cells - {make_cell_id(99, 99)}), 4)
    }
    cells_df = make_cell_table(spark, [*cells, *cells, "g7:0:0", "x"])
    propagated_df = propagate_labels(
        cells_df, table(spark, labels.items(), LABELLED_SCHEMA), tile=8, margin=3
    )
    assert_same_rows(propagated_df, brute_force.spread(cells, labels))


def test_cost_spread_to_unlabelled(spark, shared):
    cells = {
        row[-1]
        for row in shared.sql(sql.get_reference_sql("index_pings_job")).fetchall()
    }
    cells |= {row[0] for row in shared.sql("FROM test_cells").fetchall()}
    expected = brute_force.spread(
        cells, dict(shared.sql("FROM train_cells").fetchall())
    )
    assert_same_rows(
        spatial.cost_spread_to_unlabelled(spark, data_dir("sf0.01")), expected
    )


def test_cell_flow_rank(spark, world):
    flows = connect_duckdb(world).sql(sql.get_reference_sql("cell_flows")).fetchall()
    expected = brute_force.page_rank([(row[0], row[1], row[-1]) for row in flows])
    assert_same_rows(
        mobility.cell_flow_rank(spark, world), expected.items(), tolerance=1e-12
    )


def test_centrality_with_dangling_nodes_and_no_broadcast(spark, no_broadcasts):
    flows = [("a", "b", 0.25), ("a", "c", 0.75), ("b", "c", 1.0), ("d", "a", 1.0)]
    ranks_df = compute_flow_centrality(
        table(spark, flows, "from_hex_id string, to_hex_id string, share double"),
        iterations=4,
    )
    assert_same_rows(
        ranks_df, brute_force.page_rank(flows, iterations=4).items(), tolerance=1e-12
    )


def test_centrality_iteration_checkpoints_one_row_per_cell_block(spark, monkeypatch):
    edges = [
        (n, (n * step + 1) % 310, share)
        for n in range(300)
        for step, share in ((1, 0.75), (7, 0.25))
    ]
    flows = [(f"c{src}", f"c{dst}", share) for src, dst, share in edges]
    checkpoints = []
    original_pin = centrality.pin_and_measure
    monkeypatch.setattr(centrality, "_FLOWS_PER_TASK", 200)
    monkeypatch.setattr(
        centrality,
        "pin_and_measure",
        lambda df, **metrics: checkpoints.append(original_pin(df, **metrics))
        or checkpoints[-1],
    )
    ranks_df = compute_flow_centrality(
        table(spark, flows, "from_hex_id string, to_hex_id string, share double"),
        iterations=3,
    )
    assert_same_rows(
        ranks_df, brute_force.page_rank(flows, iterations=3).items(), tolerance=1e-12
    )
    assert [df.count() for df, _ in checkpoints[-3:]] == [9, 9, 9]


@pytest.mark.parametrize("labelled_cells", [0, 3, 900])
def test_nearest_labelled_cells_at_any_distance(spark, labelled_cells):
    rng = random.Random(labelled_cells)
    grid_coords = [(q, r) for q in range(-20, 20) for r in range(-20, 20)] + [
        (3000 + 40 * n, -900) for n in range(60)
    ]
    labels = {site: rng.random() for site in rng.sample(grid_coords, labelled_cells)}
    targets = {
        *rng.sample(grid_coords, 60),
        *list(labels)[:3],
        (-30_000, 7000),
        (1500, -450),
        (0, 60),
        (10**6, 10**6),
    }
    expected = []
    for q, r in targets:
        offsets = (
            (site_q - q, site_r - r, make_cell_id(site_q, site_r), cost)
            for (site_q, site_r), cost in labels.items()
        )
        neighbours = sorted(
            (dq * dq + dq * dr + dr * dr, hex_id, cost)
            for dq, dr, hex_id, cost in offsets
        )
        squared_distances, hex_ids, costs = list(
            zip(*[entry for entry in neighbours if entry[0]][:5])
        ) or ((), (), ())
        summary = (
            (fmean(costs), 0.533 * math.sqrt(3 * squared_distances[-1]))
            if hex_ids
            else (None, None)
        )
        expected.append((make_cell_id(q, r), list(hex_ids), *summary))
    labelled_df = table(
        spark,
        [(make_cell_id(*site), cost) for site, cost in labels.items()]
        + [("g9:0:0", 1.0)],
        LABELLED_SCHEMA,
    )
    assert_same_rows(
        find_nearest_labelled_cells(
            make_cell_table(spark, [make_cell_id(*target) for target in targets]),
            labelled_df,
        ),
        expected,
    )


def test_site_index_prunes_candidates_for_distant_probe(spark):
    sites = spark.range(40_000).selectExpr(
        "double(id % 200) AS x", "double(id DIV 200) AS y"
    )
    probes = table(spark, [(1, 9000.0, 7000.0)], "probe int, x double, y double")
    assert (
        5
        <= SiteIndex(sites, ["x", "y"], finest=4.0)
        .candidates(probes, ["probe"], count=5)
        .count()
        < 200
    )


def test_nearest_place_uses_ellipsoidal_distance_and_handles_antimeridian(spark):
    """Spherical distance would pick East over North for the near pair, as would chord distance for the far pair."""
    address_schema = "hex_id string, lat double, lon double"
    near_places = table(
        spark,
        [("East", 0.0, 1.0, 1), ("North", 1.005, 0.0, 1), ("Beyond", 0.0, -179.9, 1)],
        PLACES_SCHEMA,
    )
    points = table(
        spark,
        [("origin", 0.0, 0.0), ("edge", 0.0, 179.9), ("lost", None, 0.0)],
        address_schema,
    )
    expected = [("origin", "North"), ("edge", "Beyond"), ("lost", None)]
    assert_same_rows(
        find_nearest_places(points, near_places).drop("distance_km"), expected
    )
    far_places = table(
        spark, [("East", 0.0, 170.0, 1), ("North", 9.9, 180.0, 1)], PLACES_SCHEMA
    )
    assert (
        find_nearest_places(points.filter("hex_id = 'origin'"), far_places)
        .first()
        .place
        == "North"
    )
