"""Visits, moves and travel distances derived from each device's time-ordered pings.

One device id may be shared by thousands of handsets, so trajectories are sorted with ``RangeSlicer`` to handle
the skew. Results are the same as sorting each trajectory in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexloom.functions.geodesic import with_distance_km
from hexloom.functions.sql import literal, named_columns
from hexloom.functions.validity import HOUR_S, has_valid_coordinates
from hexloom.operators.pings import get_trackable_pings
from hexloom.operators.slices import COPIES_COL, SLICE_COL, RangeSlicer
from hexloom.runtime import prepare_lookup_table, pin, repartition_for_fanout

# Up to this many pings, sorting in one task is faster than merging results across slices.
MIN_SLICE_PINGS = 65_536

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)
_REPEATS_PER_ROW = 10_000


def visits(
    pings: DataFrame, scope: Sequence[str] = (), numbered: bool = False
) -> DataFrame:
    """Sessionise pings with a ``hex_id`` into visits: ``hex_id``, ``start_s``, ``duration_s``, ``next_hex_id``.

    A device's pings are ordered by time, then cell. A ping is a visit boundary if it is the first, enters another
    cell, or has the device's latest timestamp. Each boundary except the last starts a visit that lasts until the
    next boundary, with no inactivity timeout. Trajectories are additionally partitioned by any ``scope`` columns.
    ``numbered`` adds a one-based ``visit_no``.
    """
    group_cols = ["device_id", *scope]
    slicer = _slice_by_time(pings, group_cols, "hex_id")
    boundary_pings = _get_visit_boundary_pings(slicer)
    visit_exprs = [
        "next.timestamp_s - timestamp_s AS duration_s",
        "next.hex_id AS next_hex_id",
        "bigint(next IS NOT NULL) AS repeats",
    ]
    if slicer.has_hot_copies:
        # Pre-aggregated duplicates at the latest timestamp each still count as a zero-duration visit.
        zero_duration_sql = f"0L AS duration_s, hex_id AS next_hex_id, IF(is_final, {COPIES_COL} - 1, 0) AS repeats"
        visit_exprs = [
            f"inline(array(struct({zero_duration_sql}), struct({', '.join(visit_exprs)})))"
        ]
    visits_df = boundary_pings.selectExpr(
        *group_cols, SLICE_COL, "hex_id", "timestamp_s", *visit_exprs
    ).filter("repeats > 0")
    if numbered:
        visits_df = slicer.running(
            visits_df, then_by=["next_hex_id"], visit_no=("sum", "repeats")
        )
    visits_df = (
        _explode_repeats(visits_df)
        if slicer.has_hot_copies
        else visits_df.selectExpr("*", "1L AS repeat")
    )
    visit_no_exprs = ["visit_no - repeats + repeat AS visit_no"] if numbered else []
    return visits_df.selectExpr(
        *group_cols,
        *visit_no_exprs,
        "hex_id",
        "timestamp_s AS start_s",
        "duration_s",
        "next_hex_id",
    )


def _slice_by_time(
    pings: DataFrame, group_cols: Sequence[str], *tie_breakers: str
) -> RangeSlicer:
    return RangeSlicer(
        get_trackable_pings(pings),
        group_cols,
        ["timestamp_s", *tie_breakers],
        min_rows=MIN_SLICE_PINGS,
    )


def _get_visit_boundary_pings(slicer: RangeSlicer) -> DataFrame:
    """Return the pings that start or end a visit, each with the following boundary ping as ``next``."""
    pings = slicer.sliced_keys().select(
        "*",
        F.lag("hex_id").over(slicer.window).alias("previous_cell"),
        F.max("timestamp_s")
        .over(slicer.window.rowsBetween(*_UNBOUNDED_FRAME))
        .alias("last_second"),
    )
    next_boundary = F.lead(F.struct("timestamp_s", "hex_id")).over(slicer.window)
    if slicer.splits_any:
        pings = slicer.attach(pings, _compute_slice_context(slicer)).withColumns(
            {
                "previous_cell": F.coalesce("previous_cell", "cell_before_slice"),
                "last_second": F.coalesce("trajectory_end", "last_second"),
            }
        )
        next_boundary = F.coalesce(next_boundary, "kept_after_slice")
    pings = pings.selectExpr("*", "timestamp_s = last_second AS is_final")
    return pings.filter("is_final OR NOT hex_id <=> previous_cell").withColumn(
        "next", next_boundary
    )


def _compute_slice_context(slicer: RangeSlicer) -> DataFrame:
    """Compute each slice's preceding cell, trajectory end time and next visit boundary without sorting pings."""
    slice_summaries = (
        slicer.in_split_groups(slicer.sliced())
        .groupBy(SLICE_COL)
        .agg(
            *named_columns(
                first="min(struct(timestamp_s, hex_id))",
                last="max(struct(timestamp_s, hex_id))",
                first_move=f"min(IF(hex_id != {slicer.opening('hex_id')}, struct(timestamp_s, hex_id), NULL))",
                first_of_last_second="min_by(struct(timestamp_s, hex_id), struct(-timestamp_s, hex_id))",
            )
        )
    )
    slice_context = slice_summaries.select(
        "*",
        F.lag("last.hex_id")
        .over(slicer.siblings.orderBy(SLICE_COL))
        .alias("cell_before_slice"),
        F.max("last.timestamp_s").over(slicer.siblings).alias("trajectory_end"),
    )
    first_boundary = F.expr(
        """IF(first.hex_id != cell_before_slice, first,
              least(first_move, IF(last.timestamp_s = trajectory_end, first_of_last_second, NULL)))"""
    )
    following_window = slicer.siblings.orderBy(F.desc(SLICE_COL)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_boundary = (
        F.min(first_boundary).over(following_window).alias("kept_after_slice")
    )
    return slice_context.select(
        SLICE_COL, "cell_before_slice", "trajectory_end", next_boundary
    )


def _explode_repeats(visits_df: DataFrame) -> DataFrame:
    """Explode ``repeats`` in two stages with a shuffle in between, to spread a hot row's fan-out across tasks."""
    chunks = visits_df.selectExpr(
        "*", f"explode(sequence(1L, repeats, {_REPEATS_PER_ROW})) AS first_repeat"
    )
    repeats_sql = (
        f"sequence(first_repeat, least(first_repeat + {_REPEATS_PER_ROW - 1}, repeats))"
    )
    return repartition_for_fanout(
        chunks, "device_id", "timestamp_s", "first_repeat"
    ).selectExpr("*", f"explode({repeats_sql}) AS repeat")


def cell_flows(pings: DataFrame) -> DataFrame:
    """Build the origin-destination table from pings with a ``hex_id``.

    A move is two consecutive pings of a device in different cells. ``share`` is a flow's fraction of all moves
    out of its origin.
    """
    slicer = _slice_by_time(pings, ["device_id"], "hex_id")
    steps = slicer.sliced_keys().select(
        "device_id", "hex_id", slicer.lead("hex_id").alias("to_hex_id")
    )
    moves = steps.withColumnRenamed("hex_id", "from_hex_id").filter(
        "from_hex_id != to_hex_id"
    )
    device_flows = moves.groupBy("from_hex_id", "to_hex_id", "device_id").count()
    agg_exprs = named_columns(moves="sum(count)", devices_count="count(*)")
    flows = pin(device_flows.groupBy("from_hex_id", "to_hex_id").agg(*agg_exprs))
    departures = prepare_lookup_table(
        flows.groupBy("from_hex_id").agg(*named_columns(departures="sum(moves)"))
    )
    return flows.join(departures, "from_hex_id").selectExpr(
        *flows.columns, "moves / departures AS share"
    )


def with_step_metrics(pings: DataFrame) -> DataFrame:
    """Return trackable pings with ``step_km`` and ``step_s`` to the device's next ping; both are null for the last."""
    slicer = _slice_by_time(
        pings.filter(has_valid_coordinates()), ["device_id"], "lat", "lon"
    )
    lead_cols = (slicer.lead(name).alias(f"next_{name}") for name in slicer.order)
    steps = (
        slicer.sliced_keys()
        .select("*", *lead_cols)
        .selectExpr("*", "next_timestamp_s - timestamp_s AS step_s")
    )
    return with_distance_km(steps, "step_km", ("lat", "lon"), ("next_lat", "next_lon"))


def compute_travel_distances(pings: DataFrame) -> DataFrame:
    """Compute each device's ping count, time span in seconds, path length and longest step."""
    return (
        with_step_metrics(pings)
        .groupBy("device_id")
        .agg(
            *named_columns(
                ping_count=f"sum({COPIES_COL})",
                span_s="max(timestamp_s) - min(timestamp_s)",
                path_km="coalesce(sum(step_km), 0)",
                longest_step_km="coalesce(max(step_km), 0)",
            )
        )
    )


def detect_impossible_jumps(
    pings: DataFrame, max_speed_kmh: float = 1000.0, position_error_km: float = 1.0
) -> DataFrame:
    """Return devices with ``jumps``: steps that exceed ``max_speed_kmh`` even allowing for ``position_error_km``.

    An id shared by many handsets has a ``jump_share`` (``jumps / moves``) near 1, and its visits are unreliable.
    """
    max_step_km = f"{literal(float(position_error_km))} + {literal(float(max_speed_kmh))} * step_s / {HOUR_S}"
    device_stats = (
        with_step_metrics(pings)
        .groupBy("device_id")
        .agg(
            *named_columns(
                moves="count_if(step_km > 0)",
                jumps=f"count_if(step_km > {max_step_km})",
            )
        )
    )
    return device_stats.filter("jumps > 0").selectExpr(
        "*", "jumps / moves AS jump_share"
    )
