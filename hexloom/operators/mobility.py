"""Per-cell device counts and dwell times. All operators take pings with a ``hex_id``, or visits derived from them.

Pings with a null device id count as a single device. Distinct devices are always aggregated in two stages, by
(cell, device) and then by cell, so a hot cell is distributed across all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom import presets
from hexloom.functions.sql import ident, literal, named_columns
from hexloom.functions.validity import DAY_S, HOUR_S
from hexloom.operators.pings import get_trackable_pings
from hexloom.operators.trajectories import visits
from hexloom.runtime import prepare_lookup_table, materialise_with_metrics

NIGHT_START_HOUR = 21
NIGHT_HOURS = 9

_VISIT_HOURS_PER_TASK = 500_000


def distinct_cell_devices(pings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct (cell, device) pairs."""
    return pings.select(*scope, "hex_id", "device_id").distinct()


def build_dwell_histogram(
    visits_df: DataFrame, scope: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count ``visits`` per cell and ``duration_s``, where each input row represents ``weight`` visits.

    ``visits_up_to`` and ``cell_visits`` are the cell's cumulative and total counts, which ``histogram_percentile_sql`` uses
    for exact percentiles. A cell has at most one row per second of the observed period, regardless of its visit count.
    """
    counts = (
        visits_df.groupBy(*scope, "hex_id", "duration_s")
        .agg(*named_columns(visits=f"sum({weight})"))
        .filter("visits > 0")
    )
    window_sql = (
        f"PARTITION BY {', '.join([*map(ident, scope), 'hex_id'])} ORDER BY duration_s"
    )
    return counts.selectExpr(
        "*",
        f"sum(visits) OVER ({window_sql} ROWS UNBOUNDED PRECEDING) AS visits_up_to",
        f"sum(visits) OVER ({window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS cell_visits",
    )


def histogram_percentile_sql(quantile: float) -> str:
    """Build a SQL aggregate for a linearly interpolated percentile of one cell's ``build_dwell_histogram`` rows."""
    rank_sql = f"({literal(quantile)} * (cell_visits - 1))"
    lower, upper = (
        f"min(IF(visits_up_to > {round_fn}({rank_sql}), duration_s, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({rank_sql} - floor({rank_sql}))"


def mobility_profile(pings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute each cell's distinct device count (``devices_count``) and exact median visit duration (``duration_s``).

    If ``scope`` columns are given, each group they define is profiled independently.
    """
    return summarise_cells(
        distinct_cell_devices(pings, scope),
        build_dwell_histogram(visits(pings, scope), scope),
        scope,
    )


def summarise_cells(
    cell_devices: DataFrame, histogram: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the mobility profile from the outputs of ``distinct_cell_devices`` and ``build_dwell_histogram``."""
    key_cols = [*scope, "hex_id"]
    device_counts = cell_devices.groupBy(*key_cols).agg(
        *named_columns(devices_count="count(*)")
    )
    medians = histogram.groupBy(*key_cols).agg(
        *named_columns(duration_s=histogram_percentile_sql(0.5))
    )
    return device_counts.join(medians, key_cols, "left")


def dwell_percentiles(histogram: DataFrame) -> DataFrame:
    """Compute each cell's visit count and the total, maximum, quartiles and 95th percentile of its dwell times."""
    return histogram.groupBy("hex_id").agg(
        *named_columns(
            visits="sum(visits)",
            total_s="sum(visits * duration_s)",
            max_s="max(duration_s)",
        ),
        *named_columns(
            **{
                f"p{percent}_s": histogram_percentile_sql(percent / 100)
                for percent in (25, 50, 75, 95)
            }
        ),
    )


def summarise_dwell(
    pings: DataFrame, aggregate: Callable[[DataFrame], DataFrame] = dwell_percentiles
) -> DataFrame:
    """Summarise each cell's dwell times by applying ``aggregate`` to the output of ``build_dwell_histogram``."""
    return build_dwell_histogram(visits(pings)).transform(aggregate)


def compute_hourly_presence(
    visits_df: DataFrame, utc_offset_hours: int = presets.UTC_OFFSET_HOURS
) -> DataFrame:
    """Compute total dwell seconds and distinct devices per cell and local hour of the day.

    A visit explodes into at most 24 rows, even if it lasts for weeks. Visits are first repartitioned by cell and device, with
    the partition count based on the exploded row count. A device has at most one visit per second of the observed period.
    """

    def cumulative_seconds_sql(time_col: str) -> str:
        partial_day_sql = f"least(greatest({time_col} % {DAY_S} - local_hour * {HOUR_S}, 0), {HOUR_S})"
        return f"({time_col} DIV {DAY_S} * {HOUR_S} + {partial_day_sql})"

    # Adding a day keeps local timestamps positive without changing the hour.
    offset_s = DAY_S + utc_offset_hours * HOUR_S
    intervals = visits_df.filter("duration_s > 0").selectExpr(
        "hex_id",
        "device_id",
        f"start_s + {offset_s} AS since",
        f"start_s + duration_s + {offset_s} AS until",
    )
    first_hour = f"since DIV {HOUR_S}"
    last_hour = f"least((until - 1) DIV {HOUR_S}, since DIV {HOUR_S} + 23)"
    intervals, metrics = materialise_with_metrics(
        intervals, hours=f"coalesce(sum({last_hour} - {first_hour} + 1), 1)"
    )
    intervals = intervals.repartition(
        math.ceil(metrics["hours"] / _VISIT_HOURS_PER_TASK), "hex_id", "device_id"
    )
    hours_sql = f"sequence({first_hour}, {last_hour})"
    visit_hours = intervals.selectExpr("*", f"explode({hours_sql}) AS hour").selectExpr(
        "*", "int(hour % 24) AS local_hour"
    )
    per_device = visit_hours.groupBy("hex_id", "local_hour", "device_id").agg(
        *named_columns(
            seconds=f"sum({cumulative_seconds_sql('until')} - {cumulative_seconds_sql('since')})"
        )
    )
    return per_device.groupBy("hex_id", "local_hour").agg(
        *named_columns(presence_s="sum(seconds)", devices_count="count(*)")
    )


def infer_home_cells(
    pings: DataFrame, utc_offset_hours: int = presets.UTC_OFFSET_HOURS
) -> DataFrame:
    """Find the cell where each device was seen on the most nights. Break ties by most night pings, then lowest cell id."""
    night_time_sql = (
        f"(timestamp_s + {2 * DAY_S + (utc_offset_hours - NIGHT_START_HOUR) * HOUR_S})"
    )
    nightly_counts = (
        get_trackable_pings(pings)
        .filter(f"{night_time_sql} % {DAY_S} < {NIGHT_HOURS * HOUR_S}")
        .groupBy(
            "device_id", "hex_id", F.expr(f"{night_time_sql} DIV {DAY_S} AS night")
        )
        .count()
    )
    # Aggregate by (device, cell) and by (device, night) in one pass. The (device, night) rows have a null hex_id.
    grouped = nightly_counts.groupingSets(
        [("device_id", "hex_id"), ("device_id", "night")],
        "device_id",
        "hex_id",
        "night",
    )
    homes = (
        grouped.agg(*named_columns(nights="count(*)", pings="sum(count)"))
        .groupBy("device_id")
        .agg(
            *named_columns(
                home="min(struct(-nights AS nights, -pings AS pings, hex_id)) FILTER (WHERE hex_id IS NOT NULL)",
                all_nights="count(night)",
            )
        )
    )
    return homes.selectExpr(
        "device_id",
        "home.hex_id AS home_hex_id",
        "-home.nights AS nights",
        "-home.pings AS night_pings",
        "all_nights",
    )


def summarise_visitor_origins(pings: DataFrame, labelled: DataFrame) -> DataFrame:
    """Count each cell's residents, visitors and devices with no inferred home, and average the label of the visitors'
    home cells. A cell's own label is excluded from its row, so the result can be used as a feature without target leakage.
    """
    home_costs = prepare_lookup_table(
        labelled.selectExpr("hex_id AS home_hex_id", f"{presets.LABEL} AS home_cost")
    )
    homes = (
        infer_home_cells(pings)
        .select("device_id", "home_hex_id")
        .join(home_costs, "home_hex_id", "left")
    )
    cell_devices = distinct_cell_devices(pings.filter("device_id IS NOT NULL")).join(
        prepare_lookup_table(homes), "device_id", "left"
    )
    return cell_devices.groupBy("hex_id").agg(
        *named_columns(
            residents="count_if(home_hex_id = hex_id)",
            visitors="count_if(home_hex_id != hex_id)",
            unplaced="count_if(home_hex_id IS NULL)",
            labelled_visitors="count(home_cost) FILTER (WHERE home_hex_id != hex_id)",
            mean_home_cost="avg(home_cost) FILTER (WHERE home_hex_id != hex_id)",
        )
    )
