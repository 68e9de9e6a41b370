"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from hexloom import presets
from hexloom.errors import InputError
from hexloom.functions.grid import RESOLUTIONS
from hexloom.jobs.addresses import save_city_distances
from hexloom.jobs.end_to_end import run_all_stages
from hexloom.jobs.features import save_feature_table
from hexloom.jobs.mobility import (
    profile_feed,
    profile_in_batches,
    profile_pings,
    save_indexed_pings,
)
from hexloom.jobs.training import train_and_predict
from hexloom.jobs.tuning import save_best_parameters, tune
from hexloom.ml.folds import FOLDS
from hexloom.ml.preprocessing import TEXT_ENCODINGS
from hexloom.ml.regressors import MODELS
from hexloom.operators.pings import GRIDS
from hexloom.plans import features, mobility, models, places, spatial, streams, tuning
from hexloom.session import build_session
from hexloom.sources.feeds import PingFeed
from hexloom.sources.formats import write_parquet
from hexloom.sources.tables import Tables
from hexloom.streaming.pings import HourlyCounter, PingIndexer, PingJob, ProfileUpdater
from hexloom.streaming.trials import BestTrialTracker

QUERIES = {
    name: query
    for module in (mobility, spatial, places, features, models, tuning, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(query).parameters
}
STREAMS = {
    "index": PingIndexer,
    "hourly": HourlyCounter,
    "profile": ProfileUpdater,
    "trials": BestTrialTracker,
}

_OPTIONS = {
    "resolution": {
        "type": int,
        "choices": RESOLUTIONS,
        "default": presets.RESOLUTION,
        "help": "0 is the coarsest",
    },
    "grid": {
        "choices": list(GRIDS),
        "default": "equal_area",
        "help": "must match the ids in the cell tables",
    },
    "seed": {"type": int, "default": presets.SEED},
    "batch-size": {"type": int, "default": 50, "help": "cells per batch"},
    "instalments": {
        "type": int,
        "default": 2,
        "help": "how often to commit; a stop loses at most one instalment",
    },
    "columns": {
        "nargs": 4,
        "required": True,
        "metavar": ("DEVICE", "LAT", "LON", "TIME"),
        "help": "the feed's names",
    },
    "text-ids": {"action": "store_true", "help": "device ids are text"},
    "batch-column": {
        "required": True,
        "help": "a text column whose values are profiled apart",
    },
    "values-per-batch": {"type": int, "default": 1, "dest": "batch_size"},
    "cell-prefix": {
        "default": "",
        "help": "comes before the names train_cells, test_cells and addresses",
    },
    "text-encoding": {
        "choices": TEXT_ENCODINGS,
        "default": "one_hot",
        "help": "category_means suits very large maps",
    },
    "parallel-folds": {
        "type": int,
        "default": FOLDS + 1,
        "help": "how many folds to fit, and so to cache, at once",
    },
    "model": {"choices": MODELS, "required": True},
    "resume": {"action": "store_true", "help": "go on with a run that was stopped"},
    "anchor-names": {
        "nargs": "+",
        "default": presets.ANCHOR_CITIES,
        "help": "gazetteer names; earlier ones win ties",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on an unknown province code or an unreadable price",
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "required": True,
        "help": "one of %(choices)s",
    },
    "kind": {"choices": list(STREAMS), "required": True},
    "interval": {
        "help": "keep looking for files this often, such as '1 minute'; by default catch up and stop"
    },
    "models": {"nargs": "+", "choices": MODELS, "required": True, "dest": "tuned"},
    "trials": {
        "type": int,
        "help": "the number of trials that each study should reach; by default until Ctrl-C",
    },
}


def _validate(spark: SparkSession, input_folder: str) -> None:
    """Count the input rows that a run would reject, drop or leave unmatched."""
    features.input_validation_report(spark, input_folder).show(truncate=False)


def _run_features(spark: SparkSession, input_folder: str, **arguments) -> None:
    """Join the input tables to the saved profile and distances, and save the feature table."""
    save_feature_table(Tables(spark, input_folder), **arguments)


def _profile_feed(
    spark: SparkSession, columns: Sequence[str], text_ids: bool, **arguments
) -> None:
    """Profile a ping feed that has its own column names, separately for the values of one column."""
    profile_feed(spark, feed=PingFeed(*columns, text_ids), **arguments)


def _save_best_params(
    spark: SparkSession, model: str, journal_path: str, params_path: str
) -> None:
    """Put the best trial of a model's study in a parameter file, keeping the other models' entries."""
    save_best_parameters(spark, model, journal_path, params_path)


def _run_tuning(
    spark: SparkSession, tuned: Sequence[str], trials: int | None, **arguments
) -> None:
    """Start or resume parameter searches, and save the best parameters."""
    tune(spark, trials=dict.fromkeys(tuned, trials), **arguments)


def _run_query(
    spark: SparkSession, name: str, input_folder: str, output_path: str
) -> None:
    """Run a ready-made query and save its result as Parquet."""
    write_parquet(QUERIES[name](spark, input_folder), output_path)


def _run_stream(
    spark: SparkSession,
    kind: str,
    landing_path: str,
    output_path: str,
    interval: str | None,
    **cells,
) -> None:
    """Follow the ping or journal files that arrive in a folder."""
    job = STREAMS[kind](
        spark,
        landing_path,
        output_path,
        **(cells if issubclass(STREAMS[kind], PingJob) else {}),
    )
    if interval:
        job.start(interval)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hexloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, paths: str, options: str = "") -> None:
        summary = job.__doc__.partition("\n\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for path in paths.split():
            subparser.add_argument(path)
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])

    grid_opts = "resolution grid"
    fit_opts = "seed text-encoding"
    add_command("validate", _validate, "input_folder")
    add_command(
        "index", save_indexed_pings, "pings_path output_path quarantine_path", grid_opts
    )
    add_command("profile", profile_pings, "pings_path output_folder", grid_opts)
    add_command(
        "profile-batches",
        profile_in_batches,
        "pings_path output_path",
        f"batch-size instalments resume {grid_opts}",
    )
    feed_opts = "columns text-ids batch-column values-per-batch"
    add_command(
        "profile-feed",
        _profile_feed,
        "feed_path output_path quarantine_path",
        f"{feed_opts} {grid_opts}",
    )
    add_command(
        "distances",
        save_city_distances,
        "addresses_path gazetteer_path output_path",
        "anchor-names",
    )
    saved_paths = "profile_path distances_path"
    add_command(
        "features",
        _run_features,
        f"input_folder {saved_paths} output_path rejects_folder",
        f"strict {grid_opts}",
    )
    add_command(
        "tune",
        _run_tuning,
        "features_path journal_path params_path",
        f"models trials {fit_opts} parallel-folds",
    )
    add_command("save-best", _save_best_params, "journal_path params_path", "model")
    add_command(
        "train",
        train_and_predict,
        "features_path params_path output_folder",
        f"{fit_opts} parallel-folds",
    )
    add_command(
        "all",
        run_all_stages,
        "input_folder output_folder",
        f"{grid_opts} cell-prefix {fit_opts}",
    )
    add_command("query", _run_query, "input_folder output_path", "name")
    add_command(
        "stream", _run_stream, "landing_path output_path", f"kind interval {grid_opts}"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hexloom").setLevel(logging.INFO)
    try:
        arguments.pop("job")(spark or build_session(), **arguments)
    except InputError as error:
        raise SystemExit(f"hexloom: {error}") from error
    except KeyboardInterrupt:
        print("hexloom: interrupted", file=sys.stderr)
        raise SystemExit(130) from None
