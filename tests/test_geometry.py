import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from hexloom.errors import InputError
from hexloom.functions import h3
from hexloom.functions.geodesic import FLATTENING, POLAR_RADIUS_KM, with_distance_km
from hexloom.functions.grid import edge_km, ring_offsets, with_grid_cell
from hexloom.operators.anchors import Anchor, closest_anchor, find_anchors
from hexloom.plans.spatial import cell_outlines
from tests import brute_force
from tests.helpers import assert_same_rows, table
from tests.world import cell_centre_lat_lon

POINT_PAIR_SCHEMA = (
    "lat1 double, lon1 double, lat2 double, lon2 double, expected double"
)


def collect_distances(spark, pairs):
    return with_distance_km(
        table(spark, pairs, POINT_PAIR_SCHEMA), "km", ("lat1", "lon1"), ("lat2", "lon2")
    ).collect()


def test_distances_match_published_values(spark):
    pairs = [
        (0, 0, 0, 1, 111.319491),
        (0, 0, 1, 0, 110.574389),
        (-0.22, -78.51, -2.90, -79.00, 301.315553),
        (0, 179.5, 0, -179.5, 111.319491),
        (90, 0, -90, 0, 20003.931459),
        (0, 0, 0, 180, 20003.931459),
        (-30, 10, 30, -170, 20003.931459),
        (0, 0, 0.5, 179.5, 19936.288579),
        (0, 0, 0.5, 179.7, 19944.127421),
        (-30, 0, 29.9, 179.8, 19989.832828),
    ]
    for row in collect_distances(spark, pairs):
        assert row.km == pytest.approx(row.expected, abs=2e-6), row


def test_distance_is_zero_for_equal_points_and_null_for_null_input(spark):
    pairs = [
        (1, 1, 1, 1, 0),
        (0, 0, 0, 0, 0),
        (-2.9, 180, -2.9, -180, 0),
        (90, 5, 90, 5, 0),
    ]
    pairs += [
        (None, 1, 1, 1, None),
        (1, None, 1, 1, None),
        (1, 1, None, 1, None),
        (1, 1, 1, None, None),
    ]
    assert all(row.km == row.expected for row in collect_distances(spark, pairs))


def test_distances_match_numerically_integrated_geodesics(spark):
    rng = np.random.default_rng(3)
    nodes, weights = np.polynomial.legendre.leggauss(40)
    arcs = np.concatenate(
        [
            rng.uniform(0, math.pi, 1000),
            math.pi - 10 ** rng.uniform(-12, -1, 1000),
            [1e-7, math.pi],
        ]
    )
    pairs = []
    for arc in arcs:
        azimuth = rng.uniform(0, math.pi / 2)
        start = rng.uniform(-math.pi, math.pi)
        sigma = start + arc * (nodes + 1) / 2
        arc_scale = np.sqrt(
            1 + ((1 - FLATTENING) ** -2 - 1) * (math.cos(azimuth) * np.sin(sigma)) ** 2
        )
        lon_correction = (
            FLATTENING
            * math.sin(azimuth)
            * arc
            / 2
            * weights
            @ ((2 - FLATTENING) / (1 + (1 - FLATTENING) * arc_scale))
        )
        endpoints = np.array([start, start + arc])
        lat = np.degrees(
            np.arctan(
                np.tan(np.arcsin(math.cos(azimuth) * np.sin(endpoints)))
                / (1 - FLATTENING)
            )
        )
        lon = (
            np.diff(
                np.arctan2(math.sin(azimuth) * np.sin(endpoints), np.cos(endpoints))
            )[0]
            % math.tau
            - lon_correction
        )
        pairs.append(
            (
                lat[0],
                0.0,
                lat[1],
                math.degrees(lon),
                POLAR_RADIUS_KM * arc / 2 * weights @ arc_scale,
            )
        )
    assert (
        max(abs(row.km - row.expected) for row in collect_distances(spark, pairs))
        < 2e-6
    )


def test_closest_anchor_breaks_ties_by_order_and_skips_nulls(spark):
    anchors = [Anchor(name, 0.0, 0.0) for name in ("Cuenca", "O'Higgins Sur", "Quito")]
    rows = [
        (5, 5, 5, "Cuenca"),
        (9, 5, 5, "O'Higgins Sur"),
        (9, 8, 5, "Quito"),
        (None, 9, 8, "Quito"),
        (None,) * 4,
    ]
    distances = table(
        spark,
        rows,
        "cuenca_km double, o_higgins_sur_km double, quito_km double, expected string",
    )
    assert all(
        actual == expected
        for actual, expected in distances.select(
            closest_anchor(anchors), "expected"
        ).collect()
    )


def test_missing_anchor_raises(spark):
    gazetteer = table(
        spark,
        [("Quito", -0.2, -78.5), ("cuenca", -2.9, -79.0)],
        "name string, lat double, lon double",
    )
    with pytest.raises(InputError, match="Cuenca"):
        find_anchors(gazetteer, ["Quito", "Cuenca"])


def test_point_is_assigned_to_cell_with_nearest_centre(spark):
    rng = np.random.default_rng(5)
    points = table(
        spark,
        zip(rng.uniform(-60, 60, 500), rng.uniform(-179, 179, 500)),
        "lat double, lon double",
    )

    def project(lat, lon):
        return math.radians(lon), math.sin(math.radians(lat))

    for lat, lon, hex_id in with_grid_cell(points, 8).collect():
        distances = {
            cell_id: math.dist(
                project(lat, lon),
                project(*cell_centre_lat_lon(*brute_force.parse_axial(cell_id))),
            )
            for cell_id in [hex_id, *brute_force.neighbours(hex_id)]
        }
        assert min(distances, key=distances.get) == hex_id


def test_outline_matches_cell_boundary(spark, world):
    points = []
    for row in cell_outlines(spark, world).collect():
        vertices = [
            tuple(map(float, vertex.split()))
            for vertex in row.outline[len("POLYGON ((") : -2].split(",")
        ]
        assert len(set(vertices)) == 6 and vertices[0] == vertices[-1]
        for (lon, lat), scale in product(vertices, (0.999, 1.001)):
            points.append(
                (
                    row.hex_id,
                    scale < 1,
                    row.lat + scale * (lat - row.lat),
                    row.lon + scale * (lon - row.lon),
                )
            )
    indexed = with_grid_cell(
        table(spark, points, "cell string, inside boolean, lat double, lon double"), 8
    )
    assert len(points) > 1000 and indexed.where("inside != (hex_id = cell)").isEmpty()


def test_grid_sizes():
    assert [len(ring_offsets(steps)) for steps in (1, 2, 3)] == [6, 18, 36]
    assert edge_km(6) == pytest.approx(7 * edge_km(8))
    with pytest.raises(ValueError, match="resolution"):
        edge_km(16)


@pytest.mark.parametrize(
    ("lat", "lon", "resolution", "expected"),
    [
        (37.7752702151959, -122.418307270836, 9, "8928308280fffff"),
        (37.3615593, -122.0553238, 7, "87283472bffffff"),
        (40.689167, -74.044444, 10, "8a2a1072b59ffff"),
        (20.0, 123.0, 2, "824b9ffffffffff"),
        (0.0, 0.0, 0, "8075fffffffffff"),
        (0.0, 0.0, 8, "88754e6499fffff"),
        (0.0, 0.0, 15, "8f754e64992d6d8"),
    ],
)
def test_known_h3_ids(spark, lat, lon, resolution, expected):
    indexed = h3.with_h3_cell(
        table(spark, [(lat, lon)], "lat double, lon double"), resolution
    )
    assert_same_rows(indexed, [(lat, lon, expected)])


def test_h3_faces_form_regular_icosahedron_with_base_cells_on_home_faces():
    lat, lon, _ = np.array(h3.FACES).T
    faces = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    assert np.abs(np.sort(faces @ faces.T)[:, -4:-1] - math.sqrt(5) / 3).max() < 1e-14
    dot_products = h3.base_cell_centres() @ faces.T
    is_on_face = dot_products > dot_products.max(axis=1, keepdims=True) - 1e-13
    assert np.bincount(is_on_face.sum(axis=1)).tolist() == [0, 80, 30, 0, 0, 12]
    assert is_on_face[range(122), h3.HOME_FACES].all()


@pytest.mark.parametrize("resolution", [1, 2])
def test_h3_cells_tile_the_globe(spark, resolution):
    """An incorrect rotation on any face would split or merge cells across an edge or around a pentagon."""
    num_points = 150_000
    points = spark.range(num_points).selectExpr(
        f"degrees(asin(2 * (id + 0.5D) / {num_points} - 1)) AS lat",
        "pmod(id * 137.50776405003785D, 360) - 180 AS lon",
    )
    points_by_cell = defaultdict(list)
    for lat, lon, hex_id in (
        h3.with_h3_cell(points, resolution).toPandas().itertuples(index=False)
    ):
        points_by_cell[hex_id].append((lat, lon))
    assert len(points_by_cell) == 2 + 120 * 7**resolution
    for lat, lon in (
        np.radians(cell_points).T for cell_points in points_by_cell.values()
    ):
        vectors = np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        assert (
            np.linalg.norm(vectors - vectors[0], axis=1).max()
            < 1.16 * h3.BASE_SPACING / math.sqrt(7) ** resolution
        )
