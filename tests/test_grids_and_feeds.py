"""Tables keyed by H3 cells, grids that don't match, and feeds with their own columns. All rows are made up."""

import pytest

from hexloom import cli
from hexloom.errors import InputError
from hexloom.jobs.end_to_end import run_all_stages
from hexloom.jobs.features import compute_features
from hexloom.jobs.incremental import DailyCounts, ProfileStore
from hexloom.jobs.mobility import profile_feed
from hexloom.operators.pings import with_cells
from hexloom.operators.zones import find_busy_zones
from hexloom.plans import mobility, streams
from hexloom.sources.feeds import PingFeed
from hexloom.sources.tables import Tables
from hexloom.streaming.pings import HourlyCounter, PingIndexer
from tests import brute_force
from tests.helpers import assert_same_rows, collect_tuples, table
from tests.world import build_test_dataset, write_tables

FEED_SCHEMA = "who string, y double, x double, `at` bigint, batch string"


@pytest.fixture(scope="module")
def h3_world(spark, world, tmp_path_factory) -> str:
    """The same land with cell tables keyed by H3, which also list an id of no cell."""
    tables = build_test_dataset()
    placed = with_cells(
        Tables(spark, world)["addresses"].selectExpr("hex_id AS old", "lat", "lon"),
        grid="h3",
    )
    h3_of = {
        old: new
        for new, old in dict(
            sorted(collect_tuples(placed.select("hex_id", "old")))
        ).items()
    }
    for name in ("train_cells", "test_cells", "addresses"):
        tables[f"h3_{name}"] = [
            (h3_of[hex_id], *rest) for hex_id, *rest in tables[name] if hex_id in h3_of
        ]
    tables["h3_test_cells"].append(("g8:0:0", None))
    return write_tables(tmp_path_factory.mktemp("h3"), tables)


@pytest.fixture(scope="module")
def h3_mobility(spark, h3_world) -> list[tuple]:
    indexed = mobility.h3_cell_index(spark, h3_world).selectExpr(
        "device_id", "unix_seconds(ping_time)", "hex_id"
    )
    profile = {
        hex_id: rest for hex_id, *rest in brute_force.profile(collect_tuples(indexed))
    }
    cells = [
        row.hex_id
        for row in spark.read.parquet(f"{h3_world}/h3_test_cells.parquet").collect()
    ]
    assert sum(hex_id in profile for hex_id in cells) > len(cells) / 3
    return [(hex_id, *profile.get(hex_id, (None, None))) for hex_id in cells]


def test_streamed_pings_bring_the_h3_map_up_to_date(spark, h3_world, h3_mobility):
    refreshed = streams.stream_prediction_refresh(spark, h3_world).collect()
    assert_same_rows([row[:3] for row in refreshed], h3_mobility)
    assert {row.changed for row in refreshed} == {False, True}
    assert all(
        row.first_cost == row.cost_of_living for row in refreshed if not row.changed
    )


def test_a_grid_that_does_not_match_the_cells_is_reported(spark, h3_world, tmp_path):
    tables = Tables(spark, h3_world)
    with pytest.raises(InputError, match="h3 grid at resolution 8"):
        compute_features(tables, grid="h3")
    with pytest.raises(InputError, match="h3 grid at resolution 9"):
        run_all_stages(
            spark,
            h3_world,
            f"{tmp_path}/out",
            resolution=9,
            grid="h3",
            cell_prefix="h3_",
        )
    with pytest.raises(InputError, match="equal_area grid"):
        find_busy_zones(with_cells(tables["pings"], grid="h3"), min_devices=1)
    assert not (tmp_path / "out").exists()


def test_stores_and_streams_use_their_grid_and_keep_to_it(spark, world, tmp_path):
    def jobs(grid):
        yield DailyCounts(spark, f"{tmp_path}/daily", 7, grid)
        yield from (
            job(spark, "unused", f"{tmp_path}/{job.__name__}", 7, grid)
            for job in (PingIndexer, HourlyCounter)
        )

    for job in jobs("h3"):
        job.apply("first", Tables(spark, world)["pings"].filter("device_id = 2"))
        assert {row.hex_id[:2] for row in job.read().collect()} == {"87"}
    ProfileStore(spark, f"{tmp_path}/profile", grid="h3")
    for reopen in (
        lambda: next(jobs("equal_area")),
        lambda: ProfileStore(spark, f"{tmp_path}/profile"),
    ):
        with pytest.raises(InputError, match="were built with"):
            reopen()


def test_a_feed_is_batched_by_its_own_column_and_text_ids_compare_exactly(
    spark, tmp_path
):
    good = [
        ("7", 0.0, 0.0, 0, "a"),
        ("7", 0.0, 0.0, 10, "b"),
        ("07", 0.0, 0.0, 99, "b"),
        ("7", 0.0, 0.0, 50, "c"),
    ]
    bad = [("7", None, 0.0, 1, "a"), ("7", 0.0, 0.0, 2, None)]
    source, output, quarantine = (
        f"{tmp_path}/{name}" for name in ("feed", "profiles", "quarantine")
    )
    table(spark, good + bad, FEED_SCHEMA).write.parquet(source)
    options = (
        "--columns who y x at --text-ids --batch-column batch --values-per-batch 2"
    )
    cli.main(["profile-feed", source, output, quarantine, *options.split()], spark)
    profiles = spark.read.csv(output, header=True, inferSchema=True)
    assert_same_rows(profiles, [("a", "g8:0:0", 2, 10.0), ("c", "g8:0:0", 1, None)])
    assert_same_rows(spark.read.parquet(quarantine), bad)
    for feed, problem in [
        (PingFeed("who", "y", "x", "at"), "who is string"),
        (PingFeed("who", text_ids=True), "lat"),
    ]:
        with pytest.raises(InputError, match=problem):
            profile_feed(spark, source, output, quarantine, feed, "batch")
