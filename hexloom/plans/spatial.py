"""Spatial queries: distances, nearest neighbours, zones and activity by area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hexloom.functions.grid import filter_grid_cells, with_cell_geometry
from hexloom.jobs.addresses import save_city_distances
from hexloom.jobs.features import census_places, get_validated_cells
from hexloom.operators import activity, nearest, zones
from hexloom.operators.anchors import compute_cell_distances, find_anchors
from hexloom.operators.diagnostics import compute_label_autocorrelation
from hexloom.operators.features import union_train_test_cells
from hexloom.operators.mobility import mobility_profile
from hexloom.operators.pings import with_cells
from hexloom.operators.spreading import propagate_labels
from hexloom.presets import RESOLUTION
from hexloom.runtime import run_concurrently, new_workspace, pin
from hexloom.sources.tables import Tables


def city_distances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export addresses to CSV, then compute and save the distance in km from each cell to each anchor city."""
    workspace_dir = new_workspace(spark, "distances")
    tables = Tables(spark, data_dir).export_csv(workspace_dir, "addresses")
    return save_city_distances(
        spark,
        tables.path("addresses"),
        tables.path("gazetteer"),
        f"{workspace_dir}/distances.csv",
    )


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest gazetteer place for each cell that has an address."""
    return nearest.find_nearest_places(
        *Tables(spark, data_dir).open("addresses", "gazetteer")
    )


def nearest_labelled_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a k-NN baseline: each unlabelled cell's five nearest labelled cells and their mean cost of living."""
    return nearest.find_nearest_labelled_cells(
        *Tables(spark, data_dir).open("test_cells", "train_cells")
    )


def cost_spread_to_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate cost-of-living labels from the labelled cells to the test cells and cells with pings."""
    pings, train_cells, test_cells = Tables(spark, data_dir).open(
        "pings", "train_cells", "test_cells"
    )
    return propagate_labels(
        with_cells(pings).select("hex_id").union(test_cells.select("hex_id")),
        train_cells,
    )


def cost_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label's spatial autocorrelation, which indicates how much random folds would inflate CV scores."""
    return compute_label_autocorrelation(Tables(spark, data_dir)["train_cells"])


def cell_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train and test cell with its centre and WKT boundary, for map rendering."""
    cells = filter_grid_cells(
        get_validated_cells(Tables(spark, data_dir), RESOLUTION, "equal_area"),
        RESOLUTION,
    )
    return with_cell_geometry(cells, RESOLUTION).drop("q", "r")


def busy_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-activity cells into zones that outline built-up areas."""
    return zones.find_busy_zones(with_cells(Tables(spark, data_dir)["pings"]))


def neighbour_ring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mobility features from the neighbours of each train and test cell, including cells without pings."""
    pings, train_cells, test_cells = Tables(spark, data_dir).open(
        "pings", "train_cells", "test_cells"
    )
    pings = with_cells(pings)
    return activity.compute_ring_features(
        union_train_test_cells(train_cells, test_cells), pings, mobility_profile(pings)
    )


def admin_mobility_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ping, active cell and distinct device counts by district, county and province, with a grand total."""
    tables = Tables(spark, data_dir)
    pings, _ = tables.open("pings", "addresses")
    return activity.rollup_by_admin_level(with_cells(pings), census_places(tables))


def city_distance_band_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ping activity by distance band from the closest anchor city."""
    pings, gazetteer = Tables(spark, data_dir).open("pings", "gazetteer")
    return activity.aggregate_by_distance_band(pings, find_anchors(gazetteer))


def top_cells_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most visited cells for each anchor city."""
    tables = Tables(spark, data_dir)
    input_tasks = [
        lambda: pin(mobility_profile(with_cells(tables["pings"]))),
        lambda: pin(
            compute_cell_distances(
                tables["addresses"], find_anchors(tables["gazetteer"])
            )
        ),
        lambda: tables["train_cells"],
    ]
    return activity.get_top_cells(*run_concurrently(spark, input_tasks))
