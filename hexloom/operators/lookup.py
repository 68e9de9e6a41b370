"""Lookup joins that handle skewed and null keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexloom.functions.sql import array_of, named_columns
from hexloom.runtime import (
    get_broadcast_threshold,
    pin,
    pin_and_measure,
    get_shuffle_partitions,
    size_in_bytes_sql,
)


class Lookup:
    """A lookup table from unique ``key`` to ``value``, pinned and sized once. Null fields in struct keys compare equal.

    The table is broadcast if it fits within the session's broadcast threshold. Otherwise, each input row is salted with
    a hash of its content, and each lookup entry is replicated only for the salts that reference it. This distributes
    hot and null keys evenly across tasks without relying on adaptive query execution (AQE).
    """

    def __init__(self, table: DataFrame):
        self.table, metrics = pin_and_measure(table, bytes=size_in_bytes_sql(table))
        self.is_small = metrics["bytes"] <= get_broadcast_threshold(table.sparkSession)

    def add_to(self, rows: DataFrame, **keys: str) -> DataFrame:
        """For each ``name="SQL key expression"``, add a column with the lookup value, or null if there is no match."""
        lookup_df = self.table.selectExpr("key AS _key", "value AS _value")
        join_template = "_key = {}"
        if self.is_small:
            lookup_df = F.broadcast(lookup_df)
        elif keys and not rows.isStreaming:
            rows = rows.select(
                "*",
                *named_columns(
                    _salt=f"pmod(xxhash64(*), {8 * get_shuffle_partitions(rows.sparkSession)})"
                ),
            )
            salted_keys = rows.select(
                *named_columns(
                    _key=f"explode({array_of(keys.values())})", _for_salt="_salt"
                )
            ).distinct()
            lookup_df = pin(salted_keys.join(lookup_df, "_key"))
            join_template = "_key = {} AND _for_salt = _salt"
        for name, key_sql in keys.items():
            rows = rows.join(lookup_df, F.expr(join_template.format(key_sql)), "left")
            rows = rows.drop("_key", "_for_salt").withColumnRenamed("_value", name)
        return rows.drop("_salt")
