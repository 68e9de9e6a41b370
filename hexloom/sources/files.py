"""I/O helpers for small text files, such as parameters and manifests, on any file system configured in Spark."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any
from urllib.parse import urlsplit

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession

from hexloom.errors import InputError

# Matches part files, partition directories, saved model directories and temporary files from interrupted writes.
_SPARK_OUTPUT_PATTERN = re.compile(
    r"\.?part-|\w+=|metadata$|stages$|_temporary$|\.spark-staging-|_progress\.json$|_draft-"
)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_basenames(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of every path matching a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def has_csv_parts(spark: SparkSession, directory: str) -> bool:
    fs, pattern = _resolve_path(spark, f"{directory}/*.csv")
    return len(fs.globStatus(pattern) or ()) > 0


def require_safe_overwrite(
    spark: SparkSession, path: str, source_df: DataFrame | None = None
) -> None:
    """Raise unless ``path`` is unused or contains only previous output, so a mistyped path can't cause data loss.

    Also raise if ``source_df``, the DataFrame about to be written, reads from ``path``.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    if not fs.isDirectory(hadoop_path):
        raise InputError(f"won't replace {path}: it is a file, and outputs are folders")
    if not exists(spark, f"{path}/_SUCCESS"):
        for child in fs.listStatus(hadoop_path):
            if not _SPARK_OUTPUT_PATTERN.match(name := child.getPath().getName()):
                raise InputError(
                    f"won't replace {path}: it holds {name}, which isn't part of an earlier output"
                )
    output_uri = urlsplit(f"{hadoop_path.toUri().toString().rstrip('/')}/")
    for input_uri in map(urlsplit, [] if source_df is None else source_df.inputFiles()):
        if input_uri[:2] == output_uri[:2] and input_uri.path.startswith(
            output_uri.path
        ):
            raise InputError(f"won't replace {path}: the job reads from it")


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the file's contents, or None if it doesn't exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write to a temporary file and rename it, so readers and restarted jobs never see a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = _get_hadoop_class(spark, "Path")(
        hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    # A plain rename overwrites the target on POSIX file systems. HDFS and object stores need the OVERWRITE option.
    if not fs.rename(temp_path, hadoop_path):
        rename_enum = _get_hadoop_class(spark, "Options$Rename")
        rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        _get_hadoop_class(spark, "FileUtil").rename(
            fs, temp_path, hadoop_path, rename_options
        )


def read_json(spark: SparkSession, path: str, default: Any) -> Any:
    content = read_bytes(spark, path)
    return default if content is None else json.loads(content)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_text(spark, path, json.dumps(value, indent=2) + "\n")


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        # Bypass checksum sidecar files, which would make a file unreadable after a manual edit.
        fs = fs.getRawFileSystem()
    return fs, fs.makeQualified(hadoop_path)
