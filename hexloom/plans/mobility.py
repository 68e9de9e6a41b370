"""Queries on pings: spatial indexing, mobility profiles, trajectories and approximate aggregates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexloom.functions.grid import with_grid_cells
from hexloom.functions.validity import has_valid_coordinates
from hexloom.jobs import mobility as jobs
from hexloom.jobs.incremental import DailyCounts, ProfileStore
from hexloom.operators import mobility, sketches, trajectories
from hexloom.operators.centrality import compute_flow_centrality
from hexloom.operators.features import union_train_test_cells
from hexloom.operators.joins import with_upsert_outcome
from hexloom.operators.pings import (
    compute_delivery_delays,
    filter_by_cells,
    index_pings,
    with_cells,
)
from hexloom.runtime import new_workspace
from hexloom.sources.feeds import PingFeed
from hexloom.sources.tables import Tables


def _read_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["pings"]


def index_pings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save pings that have valid coordinates with their cell and time, quarantine the rest, and return the saved rows."""
    output_dir = new_workspace(spark, "indexed-pings")
    source_path = Tables(spark, data_dir).path("pings")
    return jobs.save_indexed_pings(
        spark,
        source_path,
        f"{output_dir}/indexed_pings",
        f"{output_dir}/unlocated_pings",
    )


def h3_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pings that have valid coordinates with their time and standard H3 cell, for joins with H3-keyed tables."""
    return index_pings(_read_pings(spark, data_dir), grid="h3")


def pings_in_target_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pings that fall in a train or test cell."""
    pings, train_cells, test_cells = Tables(spark, data_dir).open(
        "pings", "train_cells", "test_cells"
    )
    target_pings = filter_by_cells(
        with_cells(pings), union_train_test_cells(train_cells, test_cells)
    )
    return target_pings.select("hex_id", "device_id", "lat", "lon", "timestamp_s")


def ping_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late and how often pings are delivered, to help choose a streaming watermark."""
    return compute_delivery_delays(_read_pings(spark, data_dir))


def mobility_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the pings, then save each cell's distinct device count and median dwell time."""
    return jobs.profile_pings(
        spark, Tables(spark, data_dir).path("pings"), new_workspace(spark, "profile")
    )


def h3_mobility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the pings by H3 cell, then save each cell's distinct device count and median dwell time."""
    return jobs.profile_pings(
        spark,
        Tables(spark, data_dir).path("pings"),
        new_workspace(spark, "profile"),
        grid="h3",
    )


def mobility_profile_batched_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cells in isolated batches of 50, appending each to the output so progress survives an interruption."""
    source_path = Tables(spark, data_dir).path("pings")
    profile = jobs.profile_in_batches(
        spark, source_path, new_workspace(spark, "batched-profile")
    )
    return profile.select("hex_id", "batch_no", "devices_count", "duration_s")


def ping_feed_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile per app from the worldwide feed, which has its own column names and string device ids."""
    source_path = Tables(spark, data_dir).path("world_pings")
    output_dir = new_workspace(spark, "feed-profile")
    feed_mapping = PingFeed(
        device="ad_id", lat="latitude", lon="longitude", time="epoch_s", text_ids=True
    )
    return jobs.profile_feed(
        spark,
        source_path,
        f"{output_dir}/profiles.csv",
        f"{output_dir}/quarantine",
        feed_mapping,
        "app",
    )


def multi_resolution_profile(
    spark: SparkSession, data_dir: str, resolutions: tuple[int, ...] = (6, 7, 8, 9)
) -> DataFrame:
    """Compute the mobility profile at several grid resolutions in one pass."""
    pings = with_grid_cells(
        _read_pings(spark, data_dir).filter(has_valid_coordinates()), resolutions
    )
    return mobility.mobility_profile(pings, scope=["resolution"])


def mobility_profile_incremental(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[date] = (date(2023, 3, 27), date(2023, 4, 3)),
) -> DataFrame:
    """Build the profile incrementally per delivery, and report each cell's upsert outcome against the first version."""
    store = ProfileStore(spark, new_workspace(spark, "profile-store"))
    for delivery_id, pings in _split_deliveries(_read_pings(spark, data_dir), cuts):
        store.apply(delivery_id, pings)
    initial_profile = store.profile.read(as_of=store.profile.deliveries()[0])
    return with_upsert_outcome(store.profile.read(), initial_profile, ["hex_id"])


def daily_cell_counts_backfill(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = (date(2023, 3, 27),)
) -> DataFrame:
    """Load daily ping and device counts per cell incrementally, backfilling earlier days with late-arriving data."""
    daily_counts = DailyCounts(spark, new_workspace(spark, "daily-counts"))
    for delivery_id, pings in _split_deliveries(_read_pings(spark, data_dir), cuts):
        daily_counts.apply(delivery_id, pings)
    return daily_counts.read()


def _split_deliveries(
    pings: DataFrame, cuts: Sequence[date]
) -> Iterator[tuple[str, DataFrame]]:
    """Split pings into named batches by delivery date: one before the first of ``cuts``, then one starting at each."""
    for start_date, end_date in zip([None, *cuts], [*cuts, None]):
        batch = (
            pings.filter(F.col("delivered_on") >= start_date) if start_date else pings
        )
        yield f"since-{start_date or 'start'}", (
            batch.filter(F.col("delivered_on") < end_date) if end_date else batch
        )


def device_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's visits, numbered in order, with entry time, dwell time and the next cell."""
    return trajectories.visits(with_cells(_read_pings(spark, data_dir)), numbered=True)


def device_travel_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's geodesic path length and longest step."""
    return trajectories.compute_travel_distances(_read_pings(spark, data_dir))


def device_jump_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report devices moving at impossible speeds, which indicate bad positions or ids shared by many handsets."""
    return trajectories.detect_impossible_jumps(_read_pings(spark, data_dir))


def device_home_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each device's home cell from its night-time locations."""
    return mobility.infer_home_cells(with_cells(_read_pings(spark, data_dir)))


def visitor_home_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's resident and visitor counts, and the mean cost of living in its visitors' home cells."""
    pings, train_cells = Tables(spark, data_dir).open("pings", "train_cells")
    return mobility.summarise_visitor_origins(with_cells(pings), train_cells)


def cell_hourly_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dwell time by local hour of day, to distinguish residential cells from workplace cells."""
    return mobility.compute_hourly_presence(
        trajectories.visits(with_cells(_read_pings(spark, data_dir)))
    )


def cell_dwell_distribution(
    spark: SparkSession,
    data_dir: str,
    aggregate: Callable[[DataFrame], DataFrame] = mobility.dwell_percentiles,
) -> DataFrame:
    """Summarise each cell's dwell times with ``aggregate``, which defaults to exact percentiles."""
    return mobility.summarise_dwell(with_cells(_read_pings(spark, data_dir)), aggregate)


def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves and distinct devices for each origin-destination pair of cells."""
    return trajectories.cell_flows(with_cells(_read_pings(spark, data_dir)))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's centrality in the flow graph."""
    return compute_flow_centrality(cell_flows(spark, data_dir))


def approx_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct device count per cell in bounded memory."""
    return sketches.estimate_devices(with_cells(_read_pings(spark, data_dir)))


def approx_median_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 90th-percentile dwell time per cell in bounded memory."""
    return sketches.estimate_dwell(
        trajectories.visits(with_cells(_read_pings(spark, data_dir)))
    )


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct device count per cell over a rolling week from saved daily summaries."""
    source_path = Tables(spark, data_dir).path("pings")
    return sketches.estimate_weekly_reach(
        jobs.save_daily_summaries(
            spark, source_path, new_workspace(spark, "daily-summaries")
        )
    )
