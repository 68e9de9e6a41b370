"""Jobs that index raw pings by cell and build the mobility profile."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hexloom import presets
from hexloom.errors import InputError
from hexloom.functions.sql import ident, named_columns
from hexloom.functions.validity import is_not_true, has_valid_coordinates
from hexloom.operators import sketches
from hexloom.operators.lookup import Lookup
from hexloom.operators.mobility import mobility_profile
from hexloom.operators.pings import (
    materialise_cell_pings,
    index_pings,
    join_cells,
    get_unlocated_pings,
    with_cells,
    with_epoch_seconds,
)
from hexloom.operators.slices import RangeSlicer
from hexloom.runtime import (
    run_concurrently,
    prepare_lookup_table,
    new_workspace,
    pin,
    pin_and_measure,
)
from hexloom.sources import files
from hexloom.sources.feeds import PingFeed
from hexloom.sources.formats import (
    csv_writer,
    read_csv_with_schema,
    write_csv,
    write_parquet,
)
from hexloom.sources.stored import INITIAL_LOAD, AppendTable
from hexloom.sources.tables import read_table

# Takes pings with a ``hex_id`` and the batch key columns; the result must retain those columns.
BatchAggregation = Callable[[DataFrame, Sequence[str]], DataFrame]


def save_indexed_pings(
    spark: SparkSession,
    pings_path: str,
    output_path: str,
    quarantine_path: str,
    resolution: int = presets.RESOLUTION,
    grid: str = "equal_area",
) -> DataFrame:
    """Write pings with their cell and timestamp, quarantining invalid coordinates. Overwrites existing output."""
    pings = read_table(spark, "pings", pings_path)
    indexed_pings = index_pings(pings, resolution, grid)
    saved_pings, _ = run_concurrently(
        spark,
        [
            lambda: write_parquet(indexed_pings, output_path),
            lambda: write_parquet(get_unlocated_pings(pings), quarantine_path),
        ],
    )
    return saved_pings


def save_profile(indexed_pings: DataFrame, output_path: str) -> DataFrame:
    """Write the mobility profile of the indexed pings to CSV, overwriting existing output."""
    return write_csv(mobility_profile(with_epoch_seconds(indexed_pings)), output_path)


def profile_pings(
    spark: SparkSession,
    pings_path: str,
    output_folder: str,
    resolution: int = presets.RESOLUTION,
    grid: str = "equal_area",
) -> DataFrame:
    """Write ``indexed_pings``, ``unlocated_pings`` and, from the former, ``mobility_profile.csv``."""
    indexed_pings = save_indexed_pings(
        spark,
        pings_path,
        f"{output_folder}/indexed_pings",
        f"{output_folder}/unlocated_pings",
        resolution,
        grid,
    )
    return save_profile(indexed_pings, f"{output_folder}/mobility_profile.csv")


def profile_in_batches(
    spark: SparkSession,
    pings_path: str,
    output_path: str,
    batch_size: int = 50,
    aggregate: BatchAggregation = mobility_profile,
    instalments: int = 2,
    resume: bool = False,
    resolution: int = presets.RESOLUTION,
    grid: str = "equal_area",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Sort the cells, split them into batches of ``batch_size``, and aggregate each batch independently.

    Batches are written to CSV in at most ``instalments`` instalments, each a single Spark job over many batches. The
    first overwrites existing output and the rest are appended. With ``resume``, an interrupted run skips its completed
    instalments; resuming fails if the batches have changed.

    The raw pings are read once. Device, timestamp, cell and the ``keep`` columns are staged, partitioned by instalment.
    """
    if batch_size < 1 or instalments < 1:
        raise ValueError("batch_size and instalments must be at least 1")
    raw_pings = read_table(spark, "pings", pings_path)
    files.require_safe_overwrite(spark, output_path, raw_pings)
    pings = materialise_cell_pings(raw_pings, resolution, grid, keep)
    cells, cell_stats = pin_and_measure(
        pings.select("hex_id").distinct(),
        rows="count(*)",
        ids="bit_xor(xxhash64(hex_id))",
    )
    cells_per_instalment = (
        max(math.ceil(cell_stats["rows"] / (batch_size * instalments)), 1) * batch_size
    )
    plan = {
        "cells": cell_stats["ids"],
        "batch_size": batch_size,
        "cells_per_instalment": cells_per_instalment,
    }

    progress_path = f"{output_path}/_progress.json"
    progress = {"plan": plan, "done": 0}
    if resume:
        progress = files.read_json(spark, progress_path, default=progress)
        if progress["plan"] != plan:
            raise InputError(
                f"can't resume {output_path}: its cells or batch sizes were different"
            )
    files.write_json(spark, progress_path, progress)

    numbered_cells = RangeSlicer(cells, [], ["hex_id"], cell_stats["rows"]).numbered(
        "row_no"
    )
    batch_columns = named_columns(
        batch_no=f"row_no DIV {batch_size}",
        instalment=f"row_no DIV {cells_per_instalment}",
    )
    batch_lookup = prepare_lookup_table(
        numbered_cells.select("hex_id", *batch_columns).filter(
            f"instalment >= {progress['done']}"
        )
    )
    staging_table = AppendTable(
        spark, new_workspace(spark, "instalments"), part_by="instalment"
    )
    staging_table.append(INITIAL_LOAD, join_cells(pings, batch_lookup))
    for instalment in range(
        progress["done"], max(math.ceil(cell_stats["rows"] / cells_per_instalment), 1)
    ):
        result = aggregate(
            staging_table.read(parts=[instalment]).drop("instalment"), ["batch_no"]
        )
        writer = csv_writer(
            result.selectExpr("*", f"{instalment} AS instalment")
        ).partitionBy("instalment")
        # Static overwrite replaces the whole table; dynamic replaces only this instalment's partial output, if any.
        writer.option(
            "partitionOverwriteMode", "dynamic" if instalment else "static"
        ).csv(output_path, mode="overwrite")
        progress |= {"done": instalment + 1, "columns": result.dtypes}
        files.write_json(spark, progress_path, progress)
    return read_csv_with_schema(spark, [output_path], progress["columns"]).drop(
        "instalment"
    )


def profile_feed(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    quarantine_path: str,
    feed: PingFeed,
    batch_column: str,
    batch_size: int = 1,
    batch_type: str = "string",
    resolution: int = presets.RESOLUTION,
    grid: str = "equal_area",
) -> DataFrame:
    """Build a mobility profile for each batch of ``batch_column`` values in a feed, and write the profiles to CSV.

    Distinct values are sorted and split into batches of ``batch_size``, each identified by its first value. Rows with
    invalid coordinates or a null batch value are quarantined unchanged. Both outputs are overwritten.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    raw_feed = feed.read(spark, feed_path, **{batch_column: batch_type})
    pings = feed.as_pings(raw_feed, batch=ident(batch_column), raw="struct(*)")
    is_valid = has_valid_coordinates() & pings["batch"].isNotNull()
    cell_pings, _ = run_concurrently(
        spark,
        [
            lambda: materialise_cell_pings(
                pings.filter(is_valid), resolution, grid, keep=["batch"]
            ),
            lambda: write_parquet(
                pings.filter(is_not_true(is_valid)).select("raw.*"), quarantine_path
            ),
        ],
    )
    if batch_size > 1:
        numbered_values = RangeSlicer(
            pin(cell_pings.select("batch").distinct()), [], ["batch"]
        ).numbered("row_no")
        batch_id_expr = f"min(batch) OVER (PARTITION BY row_no DIV {batch_size})"
        cell_pings = Lookup(
            numbered_values.select(*named_columns(key="batch", value=batch_id_expr))
        ).add_to(cell_pings, first="batch")
        cell_pings = cell_pings.drop("batch").withColumnRenamed("first", "batch")
    return write_csv(
        mobility_profile(cell_pings, ["batch"]).withColumnRenamed(
            "batch", batch_column
        ),
        output_path,
    )


def save_daily_summaries(
    spark: SparkSession, pings_path: str, output_path: str
) -> DataFrame:
    """Write one mergeable device sketch per cell and day, for estimating reach over any date range."""
    return write_parquet(
        sketches.build_daily_summaries(
            with_cells(read_table(spark, "pings", pings_path))
        ),
        output_path,
    )
