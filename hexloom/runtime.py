"""Runtime helpers for checkpointing, broadcast sizing, bounded collects and concurrent jobs."""

from __future__ import annotations

import math
import pickle
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from hexloom.errors import InputError
from hexloom.functions.sql import ident, named_columns

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 18
_FIELD_BYTES = 16


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory accessible to all executors, set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hexloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique workspace path under the shared directory."""
    return f"{get_shared_folder(spark)}/hexloom-{label}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Estimate the number of tasks needed for ``row_count`` rows, capped at the shuffle partition count."""
    return min(
        max(math.ceil(row_count / rows_per_task), 1), get_shuffle_partitions(spark)
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before a fan-out step.

    AQE sizes tasks by their input, so it would otherwise run the step with too little parallelism.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def pin_and_measure(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate SQL aggregates over all its rows in the same pass."""
    observation = Observation()
    checkpointed_df = pin(df.observe(observation, *named_columns(**aggregates)))
    return checkpointed_df, observation.get


def store(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet. Prefer this to ``pin`` for large tables: it is columnar and much more compact."""
    path = new_workspace(df.sparkSession, "stage")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise ``df`` as Parquet and evaluate SQL aggregates over all its rows in the same pass."""
    observation = Observation()
    return store(df.observe(observation, *named_columns(**aggregates))), observation.get


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare a lookup table for a join whose other side may have skewed keys.

    The table is checkpointed and its size estimated. If it is within the session's broadcast threshold, it is
    broadcast to avoid shuffling the other side. Otherwise no hint is added, and a shuffle join reads a plain
    shuffle of the checkpointed rows, which is the plan shape AQE needs to split a skewed partition.
    """
    lookup_df, metrics = pin_and_measure(df, bytes=size_in_bytes_sql(df))
    return (
        F.broadcast(lookup_df)
        if metrics["bytes"] <= get_broadcast_threshold(df.sparkSession)
        else lookup_df
    )


def size_in_bytes_sql(df: DataFrame) -> str:
    """Build a SQL aggregate expression that estimates the size of ``df`` in bytes."""
    size_exprs = [f"{_FIELD_BYTES * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(string({ident(name)})), 0)")
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver. Raise ``InputError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InputError(f"expected at most {limit} rows of {description}")
    return rows


def run_concurrently(
    spark: SparkSession,
    tasks: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent chains of Spark jobs in a thread pool, inheriting the caller's job group and tags."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def register_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so they don't need to be installed on executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


class PrePickledFunction:
    """Caches a function's pickled bytes so Spark doesn't re-serialise it and its dependencies for every job."""

    def __init__(self, func: Callable):
        self._function = func
        self._pickled = cloudpickle.dumps(func)

    def __call__(self, *args: Any) -> Any:
        return self._function(*args)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
