"""Parse and validate raw CSV address deliveries, given as one ``csv_text`` record per ``line_no``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.sql import (
    array_of,
    literal,
    named_columns,
    with_optimizer_barrier,
)
from hexloom.functions.text import csv_fields, is_integer, is_plain_number
from hexloom.operators.joins import latest_per_key
from hexloom.sources.schemas import SCHEMAS

ADDRESS_COLUMNS = SCHEMAS["addresses"].types
_VALUE_TYPES = ("empty", "integer", "decimal", "text")


def parse_records(delivery: DataFrame) -> DataFrame:
    """Assign each record a ``status`` and parse the ``ok`` records into typed address columns.

    The other statuses, in order of precedence, are ``malformed``, ``header``, ``no_key``
    and ``bad_number``. ``csv_text`` is kept so that invalid records can be quarantined.
    """
    cast_exprs = (
        f"IF(status = 'ok', try_cast(fields[{index}] AS {data_type}), NULL) AS {name}"
        for index, (name, data_type) in enumerate(ADDRESS_COLUMNS.items())
    )
    return _split_records(delivery).selectExpr(
        "line_no", "status", *cast_exprs, "csv_text"
    )


def get_valid_records(records: DataFrame) -> DataFrame:
    """Return the ``ok`` records from ``parse_records`` as typed addresses with their ``line_no``."""
    return records.filter("status = 'ok'").select("line_no", *ADDRESS_COLUMNS)


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records rejected by ``parse_records``, with their status and original text."""
    return records.filter("status != 'ok'").select("line_no", "status", "csv_text")


def get_latest_addresses(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each cell. An invalid record never supersedes an earlier valid one."""
    return latest_per_key(get_valid_records(records), "hex_id", "line_no")


def infer_column_types(delivery: DataFrame) -> DataFrame:
    """Count each column's empty, integer, decimal and text values over all records, and infer its data type."""
    records = _split_records(delivery).filter("status NOT IN ('malformed', 'header')")
    value = F.col("value")
    value_type = (
        F.when(value.isNull() | (value == ""), "empty")
        .when(is_integer(value), "integer")
        .when(is_plain_number(value), "decimal")
        .otherwise("text")
    )
    value_types = records.selectExpr("posexplode(fields) AS (position, value)").select(
        "position", value_type.alias("kind")
    )
    all_positions = delivery.sparkSession.range(
        len(ADDRESS_COLUMNS), numPartitions=1
    ).selectExpr("int(id)", "NULL")
    count_exprs = {
        f"{name}_values": f"count_if(kind = '{name}')" for name in _VALUE_TYPES
    }
    return (
        value_types.union(all_positions)
        .groupBy("position")
        .agg(*named_columns(**count_exprs))
        .selectExpr(
            "position + 1 AS column_no",
            f"get({array_of(map(literal, ADDRESS_COLUMNS))}, position) AS column_name",
            *count_exprs,
            """CASE WHEN text_values > 0 THEN 'string' WHEN decimal_values > 0 THEN 'double'
                    WHEN integer_values > 0 THEN 'bigint' ELSE 'string' END AS inferred_type""",
        )
    )


def _split_records(delivery: DataFrame) -> DataFrame:
    parsed = with_optimizer_barrier(
        delivery.withColumn(
            "fields", csv_fields(F.col("csv_text"), len(ADDRESS_COLUMNS))
        ),
        "fields",
    )
    key, lat, lon = (
        F.expr(f"fields[{list(ADDRESS_COLUMNS).index(name)}]")
        for name in ("hex_id", "lat", "lon")
    )
    status = (
        F.when(F.isnull("fields"), "malformed")
        .when(key == "hex_id", "header")
        .when(key.isNull() | (key == ""), "no_key")
        .when(~is_plain_number(lat) | ~is_plain_number(lon), "bad_number")
        .otherwise("ok")
    )
    return parsed.withColumn("status", status)
